"""Data-quality checks. Each returns violation rows (table_name, row_key, detail);
an empty result is a pass.

Row-level checks evaluate all their rules in one pass over a table: the
failing rules of a row are gathered into an array and exploded, instead of one
scan per rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.functions.jsonfn import is_object_text, parse

VIOLATION_COLUMNS = ["table_name", "row_key", "detail"]


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, row_key string, detail string")


def row_rules(df: DataFrame, table: str, key: Column, rules: Sequence[tuple[Column, Column | str]],
              first_only: bool = False) -> DataFrame:
    """Evaluate (failure predicate, detail) rules on each row; a null predicate passes."""
    details = [F.when(F.coalesce(fail, F.lit(False)), d if isinstance(d, Column) else F.lit(d))
               for fail, d in rules]
    found = F.array(F.coalesce(*details)) if first_only else F.array(*details)
    # Exploding the compacted array yields one row per failure with no filter on
    # the rule expressions, so the optimizer never copies them below the projections.
    out = df.select(key.cast("string").alias("row_key"), F.explode(F.array_compact(found)).alias("detail"))
    return out.select(F.lit(table).alias("table_name"), "row_key", "detail")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _null_rules(cols: Sequence[str]):
    return [(F.col(c).isNull(), c) for c in cols]


def _raw_rules() -> dict[str, list[tuple[Column, Column | str]]]:
    """Rules for single rows of the feeds' raw tables, by the check that reports them."""
    payload = F.col("raw_payload_json")
    return {
        "check_not_null": _null_rules(["raw_job_posting_id", "batch_id", "request_id", "source_job_key", "raw_payload_json",
                                       "payload_hash", "ingested_at"]),
        "check_accepted_values": [_accepted("source_name", R.FEEDS)],
        "check_raw_constraints": [(payload.isNotNull() & ~is_object_text(payload, parse(payload)), "payload_not_object")],
    }


def _raw_violations(check: str, ft_raw: DataFrame | None, az_raw: DataFrame | None) -> list[DataFrame]:
    """One check's violations in the raw tables that are given."""
    return [row_rules(raw, name, F.col("raw_job_posting_id"), _raw_rules()[check])
            for raw, name in ((ft_raw, "ft_raw_postings"), (az_raw, "az_raw_postings")) if raw is not None]


def raw_row_checks(ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    """All checks' rules for single raw rows, in one pass over each table, with the name of the check."""
    def violations(raw: DataFrame, name: str) -> DataFrame:
        found = [F.when(F.coalesce(fail, F.lit(False)), F.struct(F.lit(check).alias("check_name"), (d if isinstance(d, Column) else F.lit(d)).alias("detail")))
                 for check, rules in _raw_rules().items() for fail, d in rules]
        rows = raw.select(F.col("raw_job_posting_id").alias("row_key"), F.inline(F.array_compact(F.array(*found))))
        return rows.select("check_name", F.lit(name).alias("table_name"), "row_key", "detail")
    return violations(ft_raw, "ft_raw_postings").unionByName(violations(az_raw, "az_raw_postings"))


def check_not_null(batches: DataFrame, requests: DataFrame, ft_raw: DataFrame | None, az_raw: DataFrame | None,
                   snapshots: DataFrame | None = None, current: DataFrame | None = None) -> DataFrame:
    frames = [
        row_rules(batches, "load_batches", F.col("batch_id"),
                  _null_rules(["batch_id", "source_name", "status", "started_at", "records_loaded", "requests_made"])),
        row_rules(requests, "api_requests", F.col("request_id"),
                  _null_rules(["request_id", "batch_id", "search_scope_key", "started_at"])),
        *_raw_violations("check_not_null", ft_raw, az_raw),
    ]
    if snapshots is not None:
        frames.append(row_rules(snapshots, "build_snapshots", F.col("snapshot_id"), _null_rules(["snapshot_id"])))
    if current is not None:
        frames.append(row_rules(current, "derive_current_postings", F.col("source_job_key"), _null_rules(["source_job_key"])))
    return union_all(frames)


def _repeated(df: DataFrame, table: str, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                    F.col("count").cast("string").alias("detail")))


def check_unique_keys(batches: DataFrame, requests: DataFrame, ft_raw: DataFrame, az_raw: DataFrame,
                      current: DataFrame | None = None) -> DataFrame:
    frames = [_repeated(batches, "load_batches", "batch_id"), _repeated(requests, "api_requests", "request_id"),
              _repeated(ft_raw, "ft_raw_postings", "raw_job_posting_id"),
              _repeated(az_raw, "az_raw_postings", "raw_job_posting_id")]
    if current is not None:
        frames.append(_repeated(current, "derive_current_postings", "source_job_key"))
    return union_all(frames)


def _accepted(col: str, values: Sequence[str]):
    c = F.col(col)
    return (c.isNotNull() & ~c.isin(*values), F.concat(F.lit(f"{col}="), c))


def check_accepted_values(batches: DataFrame, requests: DataFrame, ft_raw: DataFrame | None, az_raw: DataFrame | None,
                          staged: DataFrame) -> DataFrame:
    feeds = _accepted("source_name", R.FEEDS)
    return union_all([
        row_rules(batches, "load_batches", F.col("batch_id"), [_accepted("status", R.BATCH_STATES), feeds]),
        row_rules(requests, "api_requests", F.col("request_id"), [feeds, _accepted("http_method", R.HTTP_METHODS)]),
        *_raw_violations("check_accepted_values", ft_raw, az_raw),
        row_rules(staged, "stage_postings", F.col("raw_job_posting_id"),
                  [_accepted("work_mode", R.WORK_MODES), _accepted("seniority_level", R.SENIORITY_LEVELS)]),
    ])


def _orphans(child: DataFrame, table: str, key: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    p = parent.select(F.col(parent_col).alias(col)).distinct()
    return (child.where(F.col(col).isNotNull()).join(p, col, "left_anti")
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                    F.concat(F.lit(f"{col}="), F.col(col)).alias("detail")))


def check_relationships(batches: DataFrame, requests: DataFrame, ft_raw: DataFrame, az_raw: DataFrame,
                        landed: DataFrame | None = None) -> DataFrame:
    frames = [_orphans(requests, "api_requests", "request_id", "batch_id", batches, "batch_id")]
    for raw, name in ((ft_raw, "ft_raw_postings"), (az_raw, "az_raw_postings")):
        frames.append(_orphans(raw, name, "raw_job_posting_id", "batch_id", batches, "batch_id"))
        frames.append(_orphans(raw, name, "raw_job_posting_id", "request_id", requests, "request_id"))
    if landed is not None:
        frames.append(_orphans(landed, "landed_pages", "page_path", "batch_id", batches, "batch_id"))
    return union_all(frames)


def check_raw_constraints(batches: DataFrame, requests: DataFrame, ft_raw: DataFrame | None, az_raw: DataFrame | None) -> DataFrame:
    c = F.col
    return union_all([
        row_rules(batches, "load_batches", c("batch_id"), [
            (~c("status").isin(*R.BATCH_STATES), "bad_status"),
            ((c("records_loaded") < 0) | (c("requests_made") < 0), "negative_counter"),
            (c("finished_at") < c("started_at"), "finish_before_start")]),
        row_rules(requests, "api_requests", c("request_id"), [
            (~c("http_method").isin(*R.HTTP_METHODS), "bad_method"),
            (c("page_number") < 0, "bad_page"),
            (c("page_size") <= 0, "bad_page_size"),
            (c("response_time_ms") < 0, "negative_latency"),
            ((c("response_status_code") < 100) | (c("response_status_code") > 599), "bad_status_code"),
            (c("finished_at") < c("started_at"), "finish_before_start")]),
        *_raw_violations("check_raw_constraints", ft_raw, az_raw),
    ])


def check_source_keys(ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    c = F.col
    bad = (c("source_name").isNull() | c("source_job_id").isNull() | c("source_job_key").isNull()
           | (c("source_job_key") != F.concat(c("source_name"), F.lit(":"), c("source_job_id"))))
    frames = []
    for raw, name in ((ft_raw, "ft_raw_postings"), (az_raw, "az_raw_postings")):
        frames.append(raw.where(bad).select(F.lit(name).alias("table_name"),
                                            c("raw_job_posting_id").alias("row_key"),
                                            c("source_job_key").alias("detail")).distinct())
    return union_all(frames)


def check_latest_batch_loaded(batches: DataFrame) -> DataFrame:
    ok = batches.where(F.col("status") == "success")
    latest = ok.agg(F.max_by(F.struct("batch_id", "records_loaded"), F.struct("started_at", "batch_id")).alias("b"))
    b = F.col("b")
    return (latest.select(
        F.lit("load_batches").alias("table_name"),
        b["batch_id"].alias("row_key"),
        F.when(b.isNull(), "no_successful_batch").when(b["records_loaded"] == 0, "latest_batch_empty").alias("detail"))
        .where(F.col("detail").isNotNull())
        .select("table_name", F.when(F.col("detail") == "no_successful_batch", F.lit(None).cast("string"))
                .otherwise(F.col("row_key")).alias("row_key"), "detail"))


def check_staging_lineage(staged: DataFrame, ft_raw: DataFrame, az_raw: DataFrame) -> DataFrame:
    keys = ["raw_job_posting_id", "batch_id", "request_id", "source_job_key"]
    raw = ft_raw.select(*keys).unionByName(az_raw.select(*keys)).distinct()
    return (staged.select(*keys).join(raw, keys, "left_anti")
            .select(F.lit("stage_postings").alias("table_name"), F.col("raw_job_posting_id").alias("row_key"),
                    F.lit(None).cast("string").alias("detail")))


def check_snapshot_lineage(snapshots: DataFrame, staged: DataFrame) -> DataFrame:
    keys = ["raw_job_posting_id", "batch_id", "source_job_key"]
    return (snapshots.select("snapshot_id", *keys).join(staged.select(*keys).distinct(), keys, "left_anti")
            .select(F.lit("build_snapshots").alias("table_name"), F.col("snapshot_id").alias("row_key"),
                    F.lit(None).cast("string").alias("detail")))


def check_seen_order(current: DataFrame) -> DataFrame:
    f, l = F.col("first_seen_at"), F.col("last_seen_at")
    return row_rules(current, "derive_current_postings", F.col("source_job_key"),
                     [(f.isNull() | l.isNull(), "missing"), (f > l, "reversed")], first_only=True)


def check_no_stale_active(scored: DataFrame, scope_latest: DataFrame) -> DataFrame:
    sl = scope_latest.select(F.col("source_name").alias("_f"), F.col("search_scope_key").alias("_s"),
                             F.col("latest_batch_id").alias("_latest"))
    j = scored.where(F.col("is_active").eqNullSafe(True)).join(
        sl, (F.col("source_name") == F.col("_f")) & (F.col("latest_search_scope_key") == F.col("_s")))
    return (j.where(F.col("latest_batch_id") != F.col("_latest"))
            .select(F.lit("score_postings").alias("table_name"), F.col("source_job_key").alias("row_key"),
                    F.col("_latest").alias("detail")))


RELEVANCE_COMPONENTS = ["skill_match_score", "title_domain_score", "seniority_fit_score", "work_context_score",
                        "recency_score", "data_quality_score"]
SKILL_COUNTS = ["detected_skills_count", "matched_candidate_skills_count", "missing_growth_skills_count"]


def check_relevance_ranges(scored: DataFrame) -> DataFrame:
    s = F.col("relevance_score")
    rules = [((s < 0) | (s > 100), "relevance_score")]
    rules += [(F.col(c) < 0, c) for c in RELEVANCE_COMPONENTS + ["hard_penalty_score"] + SKILL_COUNTS]
    return row_rules(scored, "score_postings", F.col("source_job_key"), rules, first_only=True)


FIT_BOUNDS = [("candidate_fit_score", 100), ("role_fit_score", 25), ("skill_fit_score", 30),
              ("fit_seniority_score", 20), ("contract_fit_score", 10), ("location_fit_score", 5),
              ("growth_value_score", 10), ("negative_signal_penalty", 30)]


def check_fit_contract(jobs: DataFrame) -> DataFrame:
    rules = [(~F.col(c).between(0, hi), c) for c, hi in FIT_BOUNDS]
    rules += [(F.col("candidate_fit_band").isNull() | ~F.col("candidate_fit_band").isin(*R.FIT_BAND_VALUES),
               "candidate_fit_band"),
              (F.col("application_priority").isNull() | ~F.col("application_priority").isin(*R.PRIORITIES),
               "application_priority"),
              (F.col("candidate_fit_reason").isNull() | (F.trim("candidate_fit_reason") == ""), "candidate_fit_reason")]
    return row_rules(jobs, "build_relevant_jobs", F.col("source_job_key"), rules, first_only=True)


def _neg(cols):
    return [(F.col(c) < 0, c) for c in cols]


def _share_rule(c):
    return ((F.col(c) < 0) | (F.col(c) > 1), c)


def check_demand_bounds(skills: DataFrame, locations: DataFrame, companies: DataFrame, missing: DataFrame) -> DataFrame:
    c = F.col
    return union_all([
        row_rules(skills, "skill_demand", c("skill_name"),
                  _neg(["matching_job_count", "total_job_count"]) + [_share_rule("share_of_jobs"),
                  (c("matching_job_count") > c("total_job_count"), "matching_job_count")], first_only=True),
        row_rules(locations, "location_demand", c("location_name"),
                  _neg(["job_count", "distinct_companies", "junior_friendly_job_count"]) + [_share_rule("share_of_jobs"),
                  (c("junior_friendly_job_count") > c("job_count"), "junior_friendly_job_count"),
                  (c("distinct_companies") > c("job_count"), "distinct_companies")], first_only=True),
        row_rules(companies, "company_demand", c("company_name"),
                  _neg(["job_count", "distinct_locations", "relevant_job_count", "junior_friendly_job_count"]) + [
                  (c("relevant_job_count") > c("job_count"), "relevant_job_count"),
                  (c("junior_friendly_job_count") > c("job_count"), "junior_friendly_job_count"),
                  (c("distinct_locations") > c("job_count"), "distinct_locations")], first_only=True),
        row_rules(missing, "missing_skills", c("skill_name"),
                  _neg(["job_count"]) + [_share_rule("share_of_relevant_jobs")], first_only=True),
    ])


OVERVIEW_COUNTS = ["total_current_job_postings", "active_job_count", "inactive_job_count", "distinct_companies",
                   "distinct_locations", "jobs_with_company_present", "jobs_with_location_present",
                   "jobs_with_contract_type_present", "jobs_with_work_mode_present", "relevant_job_count",
                   "high_match_job_count", "junior_friendly_job_count"]
FRESHNESS_COUNTS = ["latest_records_loaded", "latest_requests_made", "latest_requests_recorded",
                    "current_job_count", "current_row_count", "snapshot_row_count"]
WEEKLY_COUNTS = ["total_active_jobs", "new_jobs", "closed_or_missing_jobs", "relevant_job_count",
                 "high_match_job_count", "junior_friendly_jobs"]


def check_summary_counts(overview: DataFrame, freshness: DataFrame, weekly: DataFrame) -> DataFrame:
    return union_all([
        row_rules(overview, "market_overview", F.col("overview_key"), _neg(OVERVIEW_COUNTS)),
        row_rules(freshness, "data_freshness", F.col("source_name"), _neg(FRESHNESS_COUNTS)),
        row_rules(weekly, "weekly_summary", F.col("week_start_date"), _neg(WEEKLY_COUNTS)),
    ])


def check_weekly_reconciles(weekly: DataFrame, overview: DataFrame) -> DataFrame:
    o = overview.select("total_current_job_postings")
    j = weekly.crossJoin(F.broadcast(o))
    a, t = F.col("total_active_jobs"), F.col("total_current_job_postings")
    return row_rules(j, "weekly_summary", F.col("week_start_date"), [
        (a > t, "active_exceeds_total"), (a + F.col("closed_or_missing_jobs") != t, "does_not_add_up")],
        first_only=True)
