"""Pipeline freshness and health per feed, from the ledger, request log and layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.functions.timefn import as_of_literal, elapsed_minutes, round_half_away


def _latest_by_finish(batches: DataFrame, status: str, cols: list[str]) -> DataFrame:
    order = F.struct(F.col("finished_at").isNotNull(), F.col("finished_at"), F.col("started_at"), F.col("batch_id"))
    row = F.struct(*cols)
    return (batches.where(F.col("status") == status).groupBy("source_name")
            .agg(F.max_by(row, order).alias("b")).select("source_name", "b.*"))


def latest_successful_batch(batches: DataFrame) -> DataFrame:
    return _latest_by_finish(batches, "success",
                             ["batch_id", "started_at", "finished_at", "records_loaded", "requests_made"])


def last_failure_per_feed(batches: DataFrame) -> DataFrame:
    return (_latest_by_finish(batches, "failed", ["batch_id", "finished_at", "error_message"])
            .select("source_name", "batch_id", "finished_at",
                    F.substring("error_message", 1, R.FAILURE_TEXT_LIMIT).alias("last_error_message")))


def batch_history(batches: DataFrame) -> DataFrame:
    st = F.col("status")
    return batches.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("total_batches_all_time"),
        F.count_if(st == "success").alias("successful_batches_all_time"),
        F.count_if(st == "failed").alias("failed_batches_all_time"),
        F.count_if(st == "running").alias("running_batches_all_time"),
        F.max(F.when(st == "failed", F.col("finished_at"))).alias("last_failed_at"))


def layer_counts(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    c = current.groupBy("source_name").agg(
        F.count_if(F.coalesce("is_active", F.lit(True))).alias("current_job_count"),
        F.count(F.lit(1)).alias("current_row_count"),
        F.max("last_seen_at").alias("latest_current_last_seen_at"))
    s = snapshots.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("snapshot_row_count"),
        F.max("retrieved_at").alias("latest_snapshot_retrieved_at"))
    return c.join(s, "source_name", "full").select(
        "source_name", "current_job_count", "current_row_count", "latest_current_last_seen_at",
        "snapshot_row_count", "latest_snapshot_retrieved_at")


def data_freshness(batches: DataFrame, requests: DataFrame, current: DataFrame, snapshots: DataFrame) -> DataFrame:
    b = latest_successful_batch(batches)
    r = (requests.groupBy("batch_id", "source_name")
         .agg(F.count(F.lit(1)).alias("latest_requests_recorded"),
              F.max("finished_at").alias("latest_request_finished_at")))
    br = b.join(r, ["batch_id", "source_name"], "left")
    lc = layer_counts(current, snapshots)
    j = br.join(lc, "source_name", "full")
    return j.select(
        "source_name",
        F.col("batch_id").alias("latest_successful_batch_id"),
        F.col("started_at").alias("latest_successful_batch_started_at"),
        F.col("finished_at").alias("latest_successful_batch_finished_at"),
        F.col("records_loaded").alias("latest_records_loaded"),
        F.coalesce(F.col("requests_made").cast("bigint"), F.col("latest_requests_recorded")).alias("latest_requests_made"),
        "latest_requests_recorded", "current_job_count", "current_row_count", "snapshot_row_count",
        F.greatest("finished_at", "latest_request_finished_at", "latest_current_last_seen_at",
                   "latest_snapshot_retrieved_at").alias("freshest_data_timestamp"))


def _ladder(ts: Column, now: Column) -> Column:
    return (F.when(ts.isNull(), "no_data")
            .when(ts < now - F.expr(f"INTERVAL {R.STALE_AFTER_DAYS} DAYS"), "stale")
            .when(ts < now - F.expr(f"INTERVAL {R.WARNING_AFTER_HOURS} HOURS"), "warning")
            .otherwise("healthy"))


def feed_health(freshness: DataFrame, history: DataFrame, last_failure: DataFrame, as_of=None) -> DataFrame:
    now = as_of_literal(as_of)
    j = (freshness.join(history, "source_name", "full")
         .join(last_failure.select("source_name", "last_error_message"), "source_name", "left"))
    s = F.col("latest_successful_batch_finished_at")
    minutes = elapsed_minutes(s, now)
    failed_after = F.coalesce(F.col("last_failed_at") > s, F.lit(False))
    health = F.when(_ladder(s, now) == "healthy", F.when(failed_after, "warning").otherwise("healthy")) \
        .otherwise(_ladder(s, now))
    feed = F.col("source_name")

    def whole(x: Column) -> Column:
        return round_half_away(x, 0).cast("bigint").cast("string")

    msg = (F.when(F.col("source_health_status") == "no_data", F.concat(feed, F.lit(": no successful load recorded")))
           .when(F.col("source_health_status") == "stale",
                 F.concat(feed, F.lit(": stale data, last success "), whole(F.col("_m") / 1440), F.lit(" days ago")))
           .when(F.col("source_health_status") == "warning",
                 F.when(F.col("_failed_after"),
                        F.concat(feed, F.lit(": latest pipeline attempt failed after last successful load")))
                  .otherwise(F.concat(feed, F.lit(": data is aging, last success "), whole(F.col("_m") / 60),
                                      F.lit(" hours ago"))))
           .otherwise(F.concat(feed, F.lit(": OK, last loaded "), whole(F.col("_m")), F.lit(" min ago"))))
    return (j.select(
        "source_name", minutes.alias("_m"), failed_after.alias("_failed_after"),
        round_half_away(minutes, 1).alias("minutes_since_last_success"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("total_batches_all_time", "successful_batches_all_time", "failed_batches_all_time",
           "running_batches_all_time")],
        "last_failed_at", "last_error_message",
        _ladder(F.col("freshest_data_timestamp"), now).alias("freshness_status"),
        health.alias("source_health_status"))
        .withColumn("monitoring_message", msg)
        .drop("_m", "_failed_after"))
