"""Builders of small raw rows for tests (all ids, names and texts are made up)."""

from __future__ import annotations

import datetime as dt
import json

from jobpulse.sources.schemas import RAW_POSTINGS

T0 = dt.datetime(2026, 6, 10, 8, 0, tzinfo=dt.timezone.utc)


def raw_row(feed: str, job_id: str, payload, raw_id: str | None = None, batch: str = "b1", request: str = "r1",
            scope: str = "s1", ingested: dt.datetime = T0) -> tuple:
    text = payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    return (raw_id or f"{feed}-{job_id}-{batch}", batch, request, feed, job_id, f"{feed}:{job_id}", scope, text,
            "0" * 64, ingested, ingested)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_POSTINGS)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
