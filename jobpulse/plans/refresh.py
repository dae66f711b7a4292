"""The daily job: ingest the landed pages of both feeds, rebuild every layer and
mart, run the quality gate and publish the weekly summary last.

Ingested rows and the observation history are kept in the output folder and only
grow (see `history`), so a run reads and stages the raw data that is new. Tables made
from the history are written to a folder of the run (one Parquet table each) and read
back, so each layer is computed once and later layers start from stored data.
Raw ids of ingested records are their request id and record position, and
every timestamp written comes from the input, so a rerun over the same input
and `as_of` writes the same tables.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.operators import fit
from jobpulse.plans.daily import grown_tables
from jobpulse.plans.gate import published_marts, quality_gate
from jobpulse.plans.history import History
from jobpulse.plans.incremental import ingest_pages
from jobpulse.plans.layers import Layers
from jobpulse.plans.materialize import cut_lineage
from jobpulse.sources.tables import RawTables


PUBLISHED = ["snapshots", "current_postings", "scored_postings", "relevant_jobs", "relevant_jobs_flat",
             "market_overview", "skill_demand", "missing_skills", "location_demand", "location_activity",
             "company_demand", "company_activity", "weekly_summary", "data_freshness", "feed_health"]


#: Staged columns that the quality checks read.
CHECKED = ["raw_job_posting_id", "batch_id", "request_id", "source_job_key", "work_mode", "seniority_level"]


class StoredLayers(Layers):
    """Layers over a stored history, whose other main tables are written to `out_dir` once and read back."""

    def __init__(self, raw: RawTables, history: History, out_dir: str, as_of=None):
        super().__init__(raw, as_of)
        self.history, self.out_dir = history, out_dir.rstrip("/")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.out_dir}/{name}"
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    def build(self) -> None:
        self.__dict__["snapshots"] = self.history.table("snapshots")
        # What the checks compare the history with: several of them read it, and none needs the texts.
        self.__dict__["staged"] = cut_lineage(Layers.staged.func(self).select(CHECKED), "staged-keys")
        self.__dict__["current"] = self.store("current_postings", self.history.current(self.raw.load_batches, self.raw.api_requests))
        self.__dict__["scored"] = self.store("scored_postings", Layers.scored.func(self))
        self.__dict__["jobs"] = self.store("relevant_jobs", fit.build_relevant_jobs(self.scored))


def full_refresh(spark: SparkSession, raw: RawTables, out_dir: str, as_of=None, strict: bool = False) -> DataFrame:
    """Run the daily job over the history in `out_dir` and return the row count of each published table.

    Each run adds what is new to the history, writes the other tables to
    `out_dir/run=<id>` and never replaces earlier output. Pages that the request log has
    already are not loaded. When a feed can't be loaded, the other one and the build go on.

    The run status (`passed` or `failed`, with the violation count and the feeds that
    could not be loaded) is written to `_run_status.json` of the run; violations go to `quality_violations`.
    With `strict`, a failed run raises after the weekly summary is published.
    """
    store, errors = out_dir.rstrip("/"), {}
    pages = raw.landed_pages.join(raw.api_requests.select("request_id"), "request_id", "left_anti").select(*raw.landed_pages.columns)
    for feed in R.FEEDS:
        try:
            ingest_pages(spark, pages.where(F.col("source_name") == feed), raw.load_batches, f"{store}/{feed}")
        except Exception as e:  # whatever stops one feed must not stop the others
            errors[feed] = str(e)
    history = History(spark, f"{store}/history")
    history.add_tables(raw)
    history.add_loads(store)
    L = StoredLayers(grown_tables(spark, raw, store), history, f"{store}/run={uuid.uuid4().hex}", as_of)
    L.build()
    counts = {"snapshots": L.snapshots.count(), "current_postings": L.current.count(),
              "scored_postings": L.scored.count(), "relevant_jobs": L.jobs.count()}
    counts["relevant_jobs_flat"] = L.store("relevant_jobs_flat", fit.relevant_jobs_flat(L.jobs)).count()
    m = published_marts(L)
    stored = {name: L.store(name, df) for name, df in m.items() if name != "weekly_summary"}
    stored["weekly_summary"] = m["weekly_summary"]
    violations = L.store("quality_violations", quality_gate(L, stored))
    n_bad = violations.count()
    stored["weekly_summary"] = L.store("weekly_summary", m["weekly_summary"])
    for name, df in stored.items():
        counts[name] = df.count()
    status = {"status": "failed" if n_bad or errors else "passed", "violations": n_bad, "feeds_not_loaded": errors}
    spark.createDataFrame([(json.dumps(status),)], "value string").coalesce(1).write.text(
        f"{L.out_dir}/_run_status.json")
    if strict and (n_bad or errors):
        raise RuntimeError(f"{n_bad} quality violations; feeds not loaded: {errors or 'none'}")
    return spark.createDataFrame([(t, int(counts[t])) for t in PUBLISHED], "table_name string, row_count bigint")
