"""History analyses: how records change, and what each batch did to the market.

`active_postings_by_batch` replays the lifecycle rules at every successful
batch without recomputing the current state once per batch. A posting's
liveness can only change at batch start times, so each posting contributes a
few (+1, -1) events at those times: when its winning version changes, and when
a newer successful batch of the winner's scope arrives. Events are summed per
(feed, time) first, which leaves at most one row per batch start time, and a
running sum over that small table gives the counts at each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.lifecycle import scope_batches, scope_timelines


def payload_version_history(snapshots: DataFrame) -> DataFrame:
    w = Window.partitionBy("source_job_key").orderBy("retrieved_at", "raw_job_posting_id")
    s = snapshots.select("source_job_key", "raw_job_posting_id", "retrieved_at", "payload_hash", "updated_at",
                         F.lag("payload_hash").over(w).alias("_prev_hash"),
                         F.lag("updated_at").over(w).alias("_prev_upd"))
    changed = F.col("_prev_hash").isNotNull() & (F.col("payload_hash") != F.col("_prev_hash"))
    backward = F.col("_prev_upd").isNotNull() & F.col("updated_at").isNotNull() & (F.col("updated_at") < F.col("_prev_upd"))
    order = F.struct("retrieved_at", "raw_job_posting_id")
    return s.groupBy("source_job_key").agg(
        F.count_distinct("payload_hash").alias("distinct_versions"),
        F.count_if(changed).alias("version_changes"),
        F.count_if(backward).alias("backward_updates"),
        F.min_by("retrieved_at", order).alias("first_version_at"),
        F.coalesce(F.max_by(F.when(changed, F.col("retrieved_at")), F.when(changed, order)),
                   F.min_by("retrieved_at", order)).alias("last_version_at"))


def _success(batches: DataFrame) -> DataFrame:
    return batches.where(F.col("status") == "success").select("batch_id", "source_name", "started_at")


def posting_churn_by_batch(snapshots: DataFrame, batches: DataFrame, current: DataFrame) -> DataFrame:
    starts = batches.select("batch_id", F.col("started_at").alias("_bs"))
    sb = snapshots.select("source_job_key", "batch_id").distinct().join(starts, "batch_id", "left")
    first = sb.groupBy("source_job_key").agg(F.min("_bs").alias("_first"))
    per_batch = (sb.join(first, "source_job_key")
                 .groupBy("batch_id").agg(
                     F.count(F.lit(1)).alias("seen_postings"),
                     F.count_if(F.col("_bs").isNotNull() & (F.col("_bs") <= F.col("_first"))).alias("new_postings")))
    closed = (current.where(F.col("missing_since_batch_id").isNotNull())
              .groupBy(F.col("missing_since_batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("closed_postings")))
    return (_success(batches).join(per_batch, "batch_id", "left").join(closed, "batch_id", "left")
            .select("batch_id", "source_name", "started_at",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("seen_postings", "new_postings", "closed_postings")]))


def active_postings_by_batch(snapshots: DataFrame, batches: DataFrame, requests: DataFrame) -> DataFrame:
    """Open and closed postings of each feed right after each successful batch."""
    starts = batches.select("batch_id", F.col("started_at").alias("bt"))
    # Snapshots of ledger batches only (a batch outside the ledger has no start time). Copies of raw
    # rows may be present: every step below is a maximum or a presence test, which copies do not change.
    # The per-time maxima and the running window share one shuffle on the posting key.
    s = (snapshots.select("source_job_key", "source_name", "batch_id", "search_scope_key", "raw_job_posting_id",
                          "retrieved_at", "updated_at", "published_at")
         .join(starts, "batch_id").repartition("source_job_key"))
    vt = F.coalesce("updated_at", "published_at", "retrieved_at")
    order = F.struct(vt.isNotNull(), vt, F.col("retrieved_at").isNotNull(), F.col("retrieved_at"),
                     F.col("raw_job_posting_id"))
    cand = F.struct("batch_id", "search_scope_key")
    # Best version per posting and batch time, then the running winner over time.
    per_time = (s.groupBy("source_job_key", "source_name", "bt")
                .agg(F.max_by(F.struct(order.alias("o"), cand.alias("c")), order).alias("best")))
    w = Window.partitionBy("source_job_key").orderBy("bt")
    running = F.max_by(F.col("best"), F.col("best.o")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    seg = (per_time.select("source_job_key", "source_name", "bt", running.alias("win"),
                           F.lead("bt").over(w).alias("next_bt"),
                           F.row_number().over(w).alias("k")))
    tl = scope_timelines(scope_batches(batches, requests)).select(
        F.col("source_name").alias("_f"), F.col("search_scope_key").alias("_s"), "timeline_ids", "timeline_times")
    seg = seg.join(tl, (F.col("source_name") == F.col("_f")) & (F.col("win.c.search_scope_key") == F.col("_s")), "left")
    # The winner's place in its scope's ordered successful batches (0 when it is not one of them):
    # the next one closes the posting; a winner from any other batch is open only until the first.
    pos = F.coalesce(F.array_position(F.col("timeline_ids"), F.col("win.c.batch_id")), F.lit(0))
    close_at = F.try_element_at(F.col("timeline_times"), (pos + 1).cast("int"))
    end = F.least(F.col("next_bt"), close_at)  # least skips nulls; null means open to the end
    seg = seg.select("source_name", "bt", "k", end.alias("end"))
    open_seg = F.col("end").isNull() | (F.col("end") > F.col("bt"))

    def event(t, d_active, d_seen):
        return F.struct(t.alias("t"), F.lit(d_active).alias("d_active"), F.lit(d_seen).alias("d_seen"))

    # Each segment yields its events from one generator: opens at its start, closes at its end,
    # and the posting's first sighting counts it as seen from then on.
    events = seg.select("source_name", F.inline(F.array_compact(F.array(
        F.when(open_seg, event(F.col("bt"), 1, 0)),
        F.when(open_seg & F.col("end").isNotNull(), event(F.col("end"), -1, 0)),
        F.when(F.col("k") == 1, event(F.col("bt"), 0, 1))))))
    ok = _success(batches)
    points = ok.select("source_name", F.col("started_at").alias("t"), F.lit(0).alias("d_active"), F.lit(0).alias("d_seen"))
    per_t = events.unionByName(points).groupBy("source_name", "t").agg(
        F.sum("d_active").alias("d_active"), F.sum("d_seen").alias("d_seen"))
    cw = Window.partitionBy("source_name").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_t.select("source_name", "t", F.sum("d_active").over(cw).alias("active"),
                       F.sum("d_seen").over(cw).alias("seen"))
    return (ok.join(cum, (ok["source_name"] == cum["source_name"]) & (ok["started_at"] == cum["t"]))
            .select("batch_id", ok["source_name"], "started_at", F.col("active").cast("bigint").alias("active_postings"),
                    (F.col("seen") - F.col("active")).cast("bigint").alias("closed_postings")))


def posting_lifetimes(current: DataFrame, as_of=None) -> DataFrame:
    """How long postings stay open, per feed and search scope of their winning version.

    A closed posting with a missing-since batch lived from its first sighting to
    the start of that batch; an open posting's age runs to `as_of`. Days are
    fractional; the median is approximate (rank error about 1/10,000).
    """
    from jobpulse.functions.timefn import as_of_literal
    now = as_of_literal(as_of)
    days = F.lit(86_400_000_000.0)
    lived = (F.unix_micros("missing_since_started_at") - F.unix_micros("first_seen_at")) / days
    age = (F.unix_micros(now) - F.unix_micros("first_seen_at")) / days
    closed = F.col("missing_since_batch_id").isNotNull()
    is_open = F.coalesce("is_active", F.lit(True))
    return (current.groupBy("source_name", F.col("latest_search_scope_key").alias("search_scope_key")).agg(
        F.count_if(closed).alias("closed_postings"),
        F.avg(F.when(closed, lived)).alias("avg_days_open"),
        F.percentile_approx(F.when(closed, lived), 0.5, 10000).alias("median_days_open"),
        F.max(F.when(closed, lived)).alias("max_days_open"),
        F.count_if(is_open).alias("open_postings"),
        F.avg(F.when(is_open, age)).alias("avg_open_age_days")))
