"""Observation history and the current state of every posting.

The history (snapshots) keeps every sighting. Current state is derived from it
with one aggregation keyed by `source_job_key`, which computes in a single
shuffle (with map-side partial aggregation, so a hot key costs no more than a
cold one):

* the winning version, by business time (updated, else published, else
  retrieved time), then retrieved time, then raw id, all descending;
* the last sighting, by retrieved time then raw id;
* first and last retrieval time and the observation count;
* the (scope, batch) pairs the posting was seen in.

Liveness compares the winner's batch with the latest successful batch of the
winner's scope. The missing-since batch is the first successful batch of the
last sighting's scope that started after that sighting and did not contain the
posting. A scope's successful batches form a short, time-ordered array (one
entry per ingestion run, so its length follows the run schedule, not the data
volume); each posting scans that array instead of being paired with every
later batch as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.text import normalize_title, slug
from jobpulse.operators.staging import STAGED_COLUMNS, stage_postings

SNAPSHOT_EXTRA = ["snapshot_id", "job_snapshot_id", "canonical_job_key", "normalized_title",
                  "company_key", "location_key", "is_seen_in_batch", "snapshot_loaded_at"]

#: What orders a posting's winning versions and places them in a batch and scope.
WINNER_KEYS = ["source_name", "raw_job_posting_id", "batch_id", "request_id", "search_scope_key", "retrieved_at", "version_time"]


def build_snapshots(staged: DataFrame) -> DataFrame:
    """Observation history: one row per staged row with snapshot ids and slug keys."""
    return staged.select(
        F.col("raw_job_posting_id").alias("snapshot_id"),
        F.col("raw_job_posting_id").alias("job_snapshot_id"),
        F.col("source_job_key").alias("canonical_job_key"),
        *STAGED_COLUMNS,
        normalize_title(F.col("job_title")).alias("normalized_title"),
        F.coalesce(slug(F.col("company_name")), F.lit("unknown_company")).alias("company_key"),
        F.coalesce(slug(F.col("city")), slug(F.col("location_raw")), F.lit("unknown_location")).alias("location_key"),
        F.lit(True).alias("is_seen_in_batch"),
        F.col("retrieved_at").alias("snapshot_loaded_at"),
    )


def snapshots_from_raw(ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    return build_snapshots(stage_postings(ft_raw, az_raw))


def scope_batches(load_batches: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Successful batches that requested each scope, with their start times.

    The request log is reduced to distinct (feed, scope, batch) first, so the
    join to the ledger sees one row per scope and batch.
    """
    req = api_requests.select("source_name", "search_scope_key", "batch_id").distinct()
    ok = (load_batches.where(F.col("status") == "success")
          .select("batch_id", F.col("started_at").alias("batch_started_at")))
    return req.join(ok, "batch_id").select("source_name", "search_scope_key", "batch_id", "batch_started_at")


def scope_latest_batch(scope_batch_rows: DataFrame) -> DataFrame:
    """Latest successful batch per scope: latest start, then greater batch id."""
    best = F.max(F.struct("batch_started_at", "batch_id"))
    return (scope_batch_rows.groupBy("source_name", "search_scope_key").agg(best.alias("b"))
            .select("source_name", "search_scope_key", F.col("b.batch_id").alias("latest_batch_id"),
                    F.col("b.batch_started_at").alias("latest_batch_started_at")))


def scope_timelines(scope_batch_rows: DataFrame) -> DataFrame:
    """Per scope: its successful batches as an array ordered by start then id (also as parallel
    arrays of ids and start times, for lookups by position), and the latest one."""
    arr = F.array_sort(F.collect_list(F.struct(F.col("batch_started_at").alias("t"), F.col("batch_id").alias("b"))))
    return (scope_batch_rows.groupBy("source_name", "search_scope_key").agg(arr.alias("timeline"))
            .select("source_name", "search_scope_key", "timeline",
                    F.col("timeline.b").alias("timeline_ids"), F.col("timeline.t").alias("timeline_times"),
                    F.element_at("timeline", -1)["b"].alias("scope_latest_batch_id"),
                    F.element_at("timeline", -1)["t"].alias("scope_latest_batch_started_at")))


def _version_time():
    return F.coalesce("updated_at", "published_at", "retrieved_at")


def win_order():
    """What the winning version of a posting has most of."""
    vt = _version_time()
    return F.struct(vt.isNotNull(), vt, F.col("retrieved_at").isNotNull(), F.col("retrieved_at"), F.col("raw_job_posting_id"))


def posting_rollup(snapshots: DataFrame, distinct_ids: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per posting: winner (all columns), last sighting, seen range, count, seen batches.

    `by` names columns that cut the history into parts: then each part has its own row for a posting.

    With `distinct_ids`, the count is of distinct raw ids (for inputs that may
    hold copies of raw rows, such as a stream), kept as a per-posting set.
    """
    vt = _version_time()
    sight_order = F.struct(F.col("retrieved_at").isNotNull(), F.col("retrieved_at"), F.col("raw_job_posting_id"))
    row = F.struct(*[F.col(c) for c in snapshots.columns], vt.alias("version_time"))
    sighting = F.struct("raw_job_posting_id", "batch_id", "search_scope_key", "retrieved_at")
    return (snapshots.groupBy(*by, "source_job_key").agg(
        F.max_by(row, win_order()).alias("w"),
        F.max_by(sighting, sight_order).alias("s"),
        F.min("retrieved_at").alias("first_seen_at"),
        F.max("retrieved_at").alias("last_seen_at"),
        (F.collect_set("raw_job_posting_id").alias("_ids") if distinct_ids
         else F.count(F.lit(1)).alias("observation_count")),
        F.collect_set(F.struct("search_scope_key", "batch_id")).alias("seen_in"),
    ))


def posting_rollup_distinct(snapshots: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The rollup for snapshots that may repeat raw rows (a stream, or raw rows not de-duplicated)."""
    r = posting_rollup(snapshots, distinct_ids=True, by=by)
    return r.select(*by, "source_job_key", "w", "s", "first_seen_at", "last_seen_at",
                    F.size("_ids").cast("long").alias("observation_count"), "seen_in")


def merged_rollups(parts: DataFrame) -> DataFrame:
    """The rollup over a whole history from rollups over parts of it that share no snapshot."""
    time = lambda c: F.struct(c.isNotNull(), c)
    best = F.struct(time(F.col("w.version_time")), time(F.col("w.retrieved_at")), F.col("w.raw_job_posting_id"))
    sight_order = F.struct(time(F.col("s.retrieved_at")), F.col("s.raw_job_posting_id"))
    return parts.groupBy("source_job_key").agg(
        F.max_by("w", best).alias("w"),
        F.max_by("s", sight_order).alias("s"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("observation_count").alias("observation_count"),
        F.array_distinct(F.flatten(F.collect_list("seen_in"))).alias("seen_in"))


def posting_latest_version(snapshots: DataFrame) -> DataFrame:
    vt = _version_time()
    w = F.struct("raw_job_posting_id", "batch_id", "search_scope_key", vt.alias("version_time"))
    return (snapshots.groupBy("source_job_key").agg(F.max_by(w, win_order()).alias("w"))
            .select("source_job_key", "w.*"))


def posting_observation_stats(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("source_job_key").agg(
        F.min("retrieved_at").alias("first_seen_at"),
        F.max("retrieved_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("observation_count"))


def posting_last_sighting(snapshots: DataFrame) -> DataFrame:
    order = F.struct(F.col("retrieved_at").isNotNull(), F.col("retrieved_at"), F.col("raw_job_posting_id"))
    s = F.struct("raw_job_posting_id", "batch_id", "search_scope_key", "retrieved_at")
    return (snapshots.groupBy("source_job_key").agg(F.max_by(s, order).alias("s"))
            .select("source_job_key", "s.*"))


def _seen_batches(seen_in, scope):
    """Batches in which the posting was seen within `scope`."""
    return F.transform(F.filter(seen_in, lambda x: x["search_scope_key"] == scope), lambda x: x["batch_id"])


def _missing_since(ids, times, seen, t):
    """First batch of the ordered timeline that started after `t` and did not see the posting.

    One pass over the timeline keeps the later batches; `array_except` (order kept) removes
    those that saw the posting, and the start time is looked up by position.
    """
    later = F.filter(ids, lambda b, i: times[i] > t)
    first = F.try_element_at(F.array_except(later, F.coalesce(seen, F.array().cast("array<string>"))), F.lit(1))
    at = F.try_element_at(times, F.coalesce(F.array_position(ids, first), F.lit(0)).cast("int"))
    return F.struct(first.alias("b"), F.when(first.isNotNull(), at).alias("t"))


def current_from_rollup(rollup: DataFrame, timelines: DataFrame) -> DataFrame:
    """Join the per-posting rollup to the scope timelines of its sighting and winner scopes."""
    sight_tl = timelines.select(
        F.col("source_name").alias("_sf"), F.col("search_scope_key").alias("_ss"),
        F.col("timeline_ids").alias("_ids"), F.col("timeline_times").alias("_times"))
    win_tl = timelines.select(
        F.col("source_name").alias("_wf"), F.col("search_scope_key").alias("_ws"),
        F.col("scope_latest_batch_id").alias("_latest"))
    r = rollup.select("*", F.col("w.source_name").alias("_feed"))
    j = (r.join(sight_tl, (F.col("_feed") == F.col("_sf")) & (F.col("s.search_scope_key") == F.col("_ss")), "left")
         .join(win_tl, (F.col("_feed") == F.col("_wf")) & (F.col("w.search_scope_key") == F.col("_ws")), "left"))
    j = j.withColumn("_seen", _seen_batches(F.col("seen_in"), F.col("s.search_scope_key")))
    miss = _missing_since(F.coalesce(F.col("_ids"), F.array().cast("array<string>")),
                          F.coalesce(F.col("_times"), F.array().cast("array<timestamp>")),
                          F.col("_seen"), F.col("s.retrieved_at"))
    w_cols = [c for c in rollup.schema["w"].dataType.fieldNames()
              if c not in ("source_job_key", "raw_job_posting_id", "batch_id", "search_scope_key",
                           "request_id")]
    return j.select(
        "source_job_key",
        F.col("w.raw_job_posting_id").alias("latest_raw_job_posting_id"),
        F.col("w.batch_id").alias("latest_batch_id"),
        F.col("w.request_id").alias("latest_request_id"),
        F.col("w.search_scope_key").alias("latest_search_scope_key"),
        *[F.col(f"w.{c}").alias(c) for c in w_cols],
        "first_seen_at", "last_seen_at", "observation_count",
        (F.col("_latest").isNull() | (F.col("w.batch_id") == F.col("_latest"))).alias("is_active"),
        miss.alias("_miss"),
    ).select("*", F.col("_miss.b").alias("missing_since_batch_id"),
             F.col("_miss.t").alias("missing_since_started_at")).drop("_miss")


def derive_current_postings(snapshots: DataFrame, load_batches: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Current state of every posting: winner, liveness, seen range and missing-since batch.

    `snapshots` may hold copies of raw rows; observation counts use distinct raw ids.
    """
    timelines = scope_timelines(scope_batches(load_batches, api_requests))
    return current_from_rollup(posting_rollup_distinct(snapshots), timelines)


CURRENT_COLUMNS = ["source_job_key", "source_name", "latest_raw_job_posting_id", "latest_batch_id",
                   "latest_search_scope_key", "job_title", "company_name", "city", "first_seen_at",
                   "last_seen_at", "observation_count", "is_active", "missing_since_batch_id"]


def posting_missing_since(snapshots: DataFrame, load_batches: DataFrame, api_requests: DataFrame) -> DataFrame:
    cur = derive_current_postings(snapshots, load_batches, api_requests)
    return (cur.where(F.col("missing_since_batch_id").isNotNull())
            .select("source_job_key", "missing_since_batch_id", "missing_since_started_at"))
