"""Ranked reports and dashboard filters over the published marts.

Rankings end every ordering with a unique key and expose a 1-based position.
Top-k reports use `orderBy().limit(k)`, which Spark plans as a per-partition
top-k followed by one small merge (no full sort of the input).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.plans.materialize import cut_lineage


def ranked(df: DataFrame, order: list[Column], limit: int | None = None) -> DataFrame:
    """Add `position` (1-based) in the given order; keep the first `limit` rows if set.

    With a limit, the top rows are taken first (a bounded top-k) and only those
    are numbered. Without one, the numbering window runs over the whole input
    in one ordered partition, which suits the small marts it is used on.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


BEST_MATCH_COLUMNS = ["position", "source_job_key", "job_title", "company_name", "city", "contract_type",
                      "work_mode", "seniority_level", "relevance_score", "relevance_bucket",
                      "relevance_reason", "job_url"]


def best_matches(jobs: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("relevance_score").desc(), F.col("last_seen_at").desc_nulls_last(), F.col("source_job_key").asc()]
    return ranked(jobs.where(F.col("is_active").eqNullSafe(True)), order, n).select(*BEST_MATCH_COLUMNS)


def positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """1-based position of every row in a total order, without gathering the input in one task.

    The sorted rows are stored once, each with its partition and its place there.
    A small table of rows per partition gives the places before each partition.
    Sorting again could cut the partitions elsewhere, so both read what is stored.
    """
    part, place = F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_place")
    stored = cut_lineage(df.orderBy(*order).select("*", part, place), "positions")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (stored.join(F.broadcast(offsets), "_part")
            .withColumn("position", (F.col("_before") + F.col("_place") + 1).cast("int"))
            .drop("_part", "_place", "_before"))


JUNIOR_COLUMNS = ["position", "source_job_key", "job_title", "company_name", "city", "relevance_score",
                  "relevance_reason", "job_url"]


def junior_opportunities(jobs: DataFrame, n: int = 20) -> DataFrame:
    order = [F.col("relevance_score").desc(), F.col("last_seen_at").desc_nulls_last(), F.col("source_job_key").asc()]
    rows = jobs.where(F.col("is_active").eqNullSafe(True) & F.col("is_junior_friendly").eqNullSafe(True))
    return ranked(rows, order, n).select(*JUNIOR_COLUMNS)


def top_skills(skills: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("matching_job_count").desc(), F.col("skill_name").asc()]
    return ranked(skills.where(F.col("matching_job_count") > 0), order, n).select(
        "position", "skill_name", "skill_category", "matching_job_count", "share_of_jobs")


def ranked_missing_skills(missing: DataFrame) -> DataFrame:
    order = [F.col("job_count").desc(), F.col("share_of_relevant_jobs").desc(), F.col("skill_name").asc()]
    return ranked(missing, order).select("position", "skill_name", "job_count", "share_of_relevant_jobs",
                                         "priority_level")


def ranked_locations(locations: DataFrame) -> DataFrame:
    order = [F.col("job_count").desc(), F.col("avg_relevance_score").desc_nulls_last(), F.col("location_name").asc()]
    return positions(locations, order).select("position", "location_name", "job_count", "share_of_jobs",
                                              "avg_relevance_score")


def ranked_companies(companies: DataFrame) -> DataFrame:
    order = [F.col("job_count").desc(), F.col("relevant_job_count").desc(), F.col("company_name").asc()]
    return positions(companies, order).select("position", "company_name", "job_count", "relevant_job_count",
                                              "avg_relevance_score")


SORT_MODES = {
    "fit": ("candidate_fit_score", "desc"),
    "relevance": ("relevance_score", "desc"),
    "published": ("published_at", "desc"),
    "last_seen": ("last_seen_at", "desc"),
    "company": ("company_name", "asc"),
}
SORT_COLUMNS = ["position", "source_job_key", "candidate_fit_score", "relevance_score", "published_at",
                "last_seen_at", "company_name"]


def sort_jobs(jobs: DataFrame, mode: str = "fit") -> DataFrame:
    """The shortlist in a chosen order; an unknown mode keeps all rows with no position."""
    if mode not in SORT_MODES:
        return jobs.withColumn("position", F.lit(None).cast("int")).select(*SORT_COLUMNS)
    col, direction = SORT_MODES[mode]
    key = F.col(col).desc_nulls_last() if direction == "desc" else F.col(col).asc_nulls_last()
    return positions(jobs, [key, F.col("source_job_key").asc()]).select(*SORT_COLUMNS)


MART_LABELS = {"skill_demand": "skill_name", "missing_skills": "skill_name", "location_demand": "location_name",
               "company_demand": "company_name"}


def top_n_by_metric(mart: DataFrame, label: str, metric: str, n: int = 10) -> DataFrame:
    rows = mart.where(F.col(label).isNotNull() & F.col(metric).isNotNull())
    order = [F.col(metric).desc(), F.col(label).asc()]
    return ranked(rows, order, n).select("position", F.col(label).alias("label"),
                                         F.col(metric).cast("double").alias("metric_value"))


FACET_COLUMNS = ("application_priority", "candidate_fit_band", "city", "work_mode", "seniority_level",
                 "contract_type", "source_name")


def job_facet_filter(jobs: DataFrame, facets: dict[str, list[str]] | None = None, min_score: float = 0,
                     junior_only: bool = False) -> DataFrame:
    """Shortlist rows that pass every non-empty facet list, the minimum score and the junior switch."""
    out = jobs
    for col, values in (facets or {}).items():
        if col not in FACET_COLUMNS:
            raise ValueError(f"unknown facet {col}")
        if values:
            out = out.where(F.coalesce(F.col(col).isin(*values), F.lit(False)))
    score = F.coalesce(F.col("candidate_fit_score"), F.col("relevance_score"), F.lit(0))
    out = out.where(score >= F.lit(min_score))
    if junior_only:
        out = out.where(F.col("is_junior_friendly").eqNullSafe(True))
    return out


def job_skill_search(jobs: DataFrame, needle: str = "") -> DataFrame:
    n = F.lit(needle.lower())
    hit = (F.lower(F.array_join("matched_candidate_skills", " ")).contains(n)
           | F.lower(F.array_join("missing_growth_skills", " ")).contains(n))
    return jobs.where(hit).select("source_job_key", "matched_candidate_skills", "missing_growth_skills")


def company_filter(companies: DataFrame, pattern: str = "", min_avg: float = 0) -> DataFrame:
    out = companies
    if pattern:
        out = out.where(F.col("company_name").rlike(f"(?iu){pattern}"))
    return (out.where(F.coalesce("avg_relevance_score", F.lit(0.0)) >= F.lit(float(min_avg)))
            .select("company_name", "job_count", "avg_relevance_score"))


def mart_facet_filter(mart: DataFrame, label: str, column: str, values: list[str] | None = None) -> DataFrame:
    """Mart rows whose facet column is in the list; all rows when the list is empty or the column is absent."""
    has = column in mart.columns
    out = mart
    if has and values:
        out = out.where(F.col(column).isin(*values))
    facet = F.col(column).cast("string") if has else F.lit(None).cast("string")
    return out.select(F.col(label).alias("label"), facet.alias("facet_value"))


def _display(code: Column, known: dict[str, str]) -> Column:
    other = F.initcap(F.regexp_replace(code, "_", " "))
    out = F.when(code.isNull(), F.lit(""))
    for k, v in known.items():
        out = out.when(code == k, F.lit(v))
    return out.otherwise(other)


def enum_labels(jobs: DataFrame) -> DataFrame:
    from jobpulse.functions.rules import BAND_LABELS, PRIORITY_LABELS
    return jobs.select("source_job_key",
                       _display(F.col("application_priority"), PRIORITY_LABELS).alias("application_priority_label"),
                       _display(F.col("candidate_fit_band"), BAND_LABELS).alias("candidate_fit_band_label"))


def shortlist_metrics(filtered: DataFrame) -> DataFrame:
    return filtered.agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg("candidate_fit_score").alias("avg_candidate_fit_score"),
        F.count_if(F.col("application_priority") == "apply_now").alias("apply_now_count"),
        F.count_if(F.coalesce("is_stretch_opportunity", F.lit(False))).alias("stretch_flag_count"),
        F.count_if(F.coalesce("is_learning_signal", F.lit(False))).alias("learning_flag_count"))


def facet_values(jobs: DataFrame, column: str, preferred: list[str] | None = None,
                 facets: dict[str, list[str]] | None = None) -> DataFrame:
    """Selectable values of one facet: preferred ones first in list order, the rest in binary order."""
    earlier = {k: v for k, v in (facets or {}).items() if k != column}
    vals = (job_facet_filter(jobs, earlier).select(F.col(column).alias("value"))
            .where(F.col("value").isNotNull() & (F.trim("value") != "")).distinct())
    pref = F.array(*[F.lit(p) for p in (preferred or [])]) if preferred else F.array().cast("array<string>")
    rank = F.array_position(pref, F.col("value"))
    order = [F.when(rank > 0, rank).otherwise(F.lit(None)).asc_nulls_last(), F.col("value").asc()]
    return positions(vals, order).select("position", "value")


def location_total(locations: DataFrame, names: list[str] | None = None) -> DataFrame:
    rows = locations.where(F.col("location_name").isin(*names)) if names else locations
    return rows.agg(F.coalesce(F.sum("job_count"), F.lit(0)).cast("bigint").alias("total_active_postings"))


OVERVIEW_KPIS = ["total_current_job_postings", "active_job_count", "relevant_job_count", "high_match_job_count",
                 "junior_friendly_job_count", "distinct_companies", "distinct_locations", "avg_relevance_score",
                 "latest_last_seen_at"]


def overview_kpis(overview: DataFrame) -> DataFrame:
    return overview.select(*OVERVIEW_KPIS)


def freshness_by_source(freshness: DataFrame) -> DataFrame:
    return ranked(freshness, [F.col("source_name").asc_nulls_last()]).select(
        "position", "source_name", "latest_successful_batch_id", "latest_successful_batch_finished_at",
        "latest_records_loaded", "latest_requests_made", "current_job_count", "current_row_count",
        "snapshot_row_count", "freshest_data_timestamp")


def freshness_totals(freshness: DataFrame) -> DataFrame:
    return freshness.agg(
        F.count_distinct("source_name").alias("feed_count"),
        F.coalesce(F.sum("latest_records_loaded"), F.lit(0)).cast("bigint").alias("total_latest_records"),
        F.coalesce(F.sum("current_job_count"), F.lit(0)).cast("bigint").alias("total_active_postings"),
        F.max("freshest_data_timestamp").alias("newest_data_timestamp"))


def latest_weekly_summary(weekly: DataFrame) -> DataFrame:
    return weekly.orderBy(F.col("week_start_date").desc()).limit(1).select(
        "week_start_date", "week_end_date", "total_active_jobs", "relevant_job_count", "junior_friendly_jobs",
        "top_skills", "summary_text")


def approx_distinct_companies_by_location(scored: DataFrame) -> DataFrame:
    """Open postings per city with an HyperLogLog++ estimate of distinct companies (1% target error)."""
    op = scored.where(F.coalesce("is_active", F.lit(True)))
    company = F.when(F.col("company_name") != "unknown", F.col("company_name"))
    return op.groupBy(F.col("city").alias("location_name")).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.approx_count_distinct(company, 0.01).alias("approx_companies"))


def request_failures_by_scope(requests: DataFrame) -> DataFrame:
    from jobpulse.operators.ingest import request_failed
    return requests.groupBy("source_name", "search_scope_key", "response_status_code").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(request_failed()).alias("failed_count"),
        F.count_distinct("batch_id").alias("batches"),
        F.max("started_at").alias("last_started_at"))


def approx_request_latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p95 and p99 latency per feed and endpoint family (rank error about 1/accuracy)."""
    ok = requests.where(F.col("response_time_ms") >= 0)
    family = F.regexp_replace("endpoint", r"/[0-9]+\z", "")
    q = F.percentile_approx("response_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (ok.groupBy("source_name", family.alias("endpoint_family"))
            .agg(F.count(F.lit(1)).alias("request_count"), q.alias("_q"))
            .select("source_name", "endpoint_family", "request_count",
                    F.col("_q")[0].cast("int").alias("p50_ms"), F.col("_q")[1].cast("int").alias("p95_ms"),
                    F.col("_q")[2].cast("int").alias("p99_ms")))


def search_scope_coverage(requests: DataFrame, scope_batch_rows: DataFrame, snapshots: DataFrame,
                          current: DataFrame) -> DataFrame:
    from jobpulse.operators.lifecycle import scope_latest_batch
    scopes = requests.select("source_name", "search_scope_key").distinct()
    sb = scope_batch_rows.groupBy("source_name", "search_scope_key").agg(F.count(F.lit(1)).alias("successful_batches"))
    latest = scope_latest_batch(scope_batch_rows).select("source_name", "search_scope_key", "latest_batch_id")
    seen = (snapshots.groupBy("source_name", "search_scope_key")
            .agg(F.count_distinct("source_job_key").alias("postings_seen")))
    state = (current.groupBy("source_name", F.col("latest_search_scope_key").alias("search_scope_key"))
             .agg(F.count_if(F.col("is_active").eqNullSafe(True)).alias("active_postings"),
                  F.count_if(F.col("is_active").eqNullSafe(False)).alias("closed_postings")))
    keys = ["source_name", "search_scope_key"]
    return (scopes.join(sb, keys, "left").join(latest, keys, "left").join(seen, keys, "left").join(state, keys, "left")
            .select(*keys, F.coalesce("successful_batches", F.lit(0)).cast("bigint").alias("successful_batches"),
                    "latest_batch_id", F.coalesce("postings_seen", F.lit(0)).cast("bigint").alias("postings_seen"),
                    F.coalesce("active_postings", F.lit(0)).cast("bigint").alias("active_postings"),
                    F.coalesce("closed_postings", F.lit(0)).cast("bigint").alias("closed_postings")))
