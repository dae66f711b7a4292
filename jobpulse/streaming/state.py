"""Continuous posting state from a stream of raw feed rows.

Raw rows are staged per micro-batch and folded into a per-posting rollup held
in Spark's state store (winner by business time, last sighting, first and
last retrieval, count, seen scopes and batches); the aggregation is keyed by
`source_job_key` and checkpointed, so a restart resumes without double
counting. The postings that a micro-batch changed are written under `epoch=<id>`, as
committed attempts that are never deleted; a posting's latest epoch holds its
state. The current state is that, joined to the scope timelines of the ledger and request log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobpulse.operators import lifecycle, staging
from jobpulse.plans import commits
from jobpulse.sources.schemas import RAW_POSTINGS

#: Files of a feed that a micro-batch takes together, in bytes. Each micro-batch writes its changed postings and commits all state.
BATCH_BYTES = 2 << 30


def _staged_rows(raw: DataFrame) -> DataFrame:
    # Repeated raw rows are copies; rather than keeping every raw id of the
    # stream in a de-duplication state, the rollup counts distinct ids per posting.
    parsed = raw.select("*", staging.object_payload(F.col("raw_payload_json")))
    ft = staging.stage_ft_parsed(parsed.where(F.col("_feed") == "france_travail"))
    az = staging.stage_az_parsed(parsed.where(F.col("_feed") == "adzuna"))
    return ft.unionByName(az)


def start_state_stream(spark: SparkSession, ft_dir: str, az_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    def feed(path: str, name: str) -> DataFrame:
        return (spark.readStream.schema(RAW_POSTINGS).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
                .withColumn("_feed", F.lit(name)))

    raw = feed(ft_dir, "france_travail").unionByName(feed(az_dir, "adzuna"))
    snaps = lifecycle.build_snapshots(_staged_rows(raw))
    rollup = lifecycle.posting_rollup_distinct(snaps)
    table = table_dir.rstrip("/")

    def changed(batch: DataFrame, epoch: int) -> None:
        commits.write_attempt(batch, f"{table}/epoch={epoch}")

    w = rollup.writeStream.outputMode("update").foreachBatch(changed).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def current_state(spark: SparkSession, table_dir: str, ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Current postings from the stored rollup and the ledger as it stands."""
    table = table_dir.rstrip("/")
    epochs = [spark.read.parquet(path).withColumn("_epoch", F.lit(int(epoch))) for epoch, path in commits.committed_keys(spark, table, "epoch=").items()]
    rows = reduce(DataFrame.unionByName, epochs)
    state = F.max_by(F.struct(*[c for c in rows.columns if c not in ("source_job_key", "_epoch")]), "_epoch").alias("state")
    rollup = rows.groupBy("source_job_key").agg(state).select("source_job_key", "state.*")
    return lifecycle.current_from_rollup(rollup, lifecycle.scope_timelines(lifecycle.scope_batches(ledger, requests)))
