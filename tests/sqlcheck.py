"""Compare a job's rows with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from jobpulse.operators.sql_statements import statement


def _norm(v):
    if v is None or type(v).__name__ in ("NAType", "NaTType"):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if type(v).__module__ == "numpy":
        return v.item()
    return v


def duck_rows(base: str, sql: str, columns: list[str]) -> set:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    df = con.execute(sql).df()
    return {tuple(_norm(x) for x in r) for r in df[columns].itertuples(index=False)}


def spark_rows(df) -> set:
    pdf = df.toPandas()
    return {tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)}


def assert_matches_statement(df, base: str, name: str) -> None:
    got = spark_rows(df)
    want = duck_rows(base, statement(name), df.columns)
    assert len(got) == df.count()
    assert got == want, (sorted(got - want)[:3], sorted(want - got)[:3])
