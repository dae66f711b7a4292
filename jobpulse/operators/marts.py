"""Market marts: overview, skill, location and company demand, missing skills,
top lists and the weekly summary.

Open postings are scored rows whose `is_active` is true or null. Shares divide
by a one-row total that is attached with a cross join of exactly one row (a
global aggregate), so the broadcast side has a fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.functions.timefn import as_of_literal


def open_postings(scored: DataFrame) -> DataFrame:
    return scored.where(F.coalesce("is_active", F.lit(True)))


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def _share(n: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(n.cast("double") / total)


def market_overview(scored: DataFrame) -> DataFrame:
    is_open = F.coalesce("is_active", F.lit(True))
    rel = F.col("relevance_score")
    return scored.agg(
        F.count(F.lit(1)).alias("total_current_job_postings"),
        F.count_if(is_open).alias("active_job_count"),
        F.count_if(F.col("is_active") == F.lit(False)).alias("inactive_job_count"),
        F.count_distinct(F.when(F.col("company_name") != "unknown", F.col("company_name"))).alias("distinct_companies"),
        F.count_distinct(F.when(F.col("city") != "unknown", F.col("city"))).alias("distinct_locations"),
        F.min("first_seen_at").alias("earliest_first_seen_at"),
        F.max("last_seen_at").alias("latest_last_seen_at"),
        _count_if(F.col("company_name") != "unknown").alias("jobs_with_company_present"),
        _count_if(F.col("city") != "unknown").alias("jobs_with_location_present"),
        F.count_if(F.col("contract_type").isNotNull()).alias("jobs_with_contract_type_present"),
        _count_if(F.col("work_mode").isNotNull() & (F.col("work_mode") != "unknown")).alias("jobs_with_work_mode_present"),
        _count_if(is_open & (rel >= R.RELEVANT_MIN)).alias("relevant_job_count"),
        _count_if(is_open & (rel >= R.HIGH_MATCH_MIN)).alias("high_match_job_count"),
        _count_if(is_open & F.col("is_junior_friendly")).alias("junior_friendly_job_count"),
        F.avg(F.when(is_open, rel)).alias("avg_relevance_score"),
    ).select(F.lit("current_market_snapshot").alias("overview_key"), "*")


def skill_demand(scored: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every dictionary skill with its open-posting count, share and newest sighting."""
    op = open_postings(scored)
    total = op.agg(F.count(F.lit(1)).alias("total_job_count"))
    per_skill = (op.select("source_job_key", "last_seen_at", F.explode("detected_skills").alias("skill_name"))
                 .groupBy("skill_name")
                 .agg(F.count("source_job_key").alias("matching_job_count"),
                      F.max("last_seen_at").alias("last_seen_at")))
    d = dictionary.select("skill_name", "skill_category")
    return (F.broadcast(d).join(per_skill, "skill_name", "left").crossJoin(F.broadcast(total))
            .select("skill_name", "skill_category",
                    F.coalesce("matching_job_count", F.lit(0)).cast("bigint").alias("matching_job_count"),
                    F.col("total_job_count").cast("bigint").alias("total_job_count"),
                    _share(F.coalesce("matching_job_count", F.lit(0)), F.col("total_job_count")).alias("share_of_jobs"),
                    "last_seen_at"))


def location_demand(scored: DataFrame) -> DataFrame:
    op = open_postings(scored)
    total = op.agg(F.count(F.lit(1)).alias("_total"))
    g = op.groupBy(F.col("city").alias("location_name")).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct(F.when(F.col("company_name") != "unknown", F.col("company_name"))).alias("distinct_companies"),
        F.avg("relevance_score").alias("avg_relevance_score"),
        _count_if(F.col("is_junior_friendly")).alias("junior_friendly_job_count"),
        F.max("last_seen_at").alias("last_seen_at"))
    return (g.crossJoin(F.broadcast(total))
            .select("location_name", "job_count", _share(F.col("job_count"), F.col("_total")).alias("share_of_jobs"),
                    "distinct_companies", "avg_relevance_score", "junior_friendly_job_count", "last_seen_at",
                    F.col("location_name").rlike(r"^[0-9]+\z").alias("is_numeric_location_code"),
                    (F.col("location_name") == "unknown").alias("is_unknown_location")))


def company_demand(scored: DataFrame) -> DataFrame:
    op = open_postings(scored)
    return op.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("city").alias("distinct_locations"),
        F.avg("relevance_score").alias("avg_relevance_score"),
        _count_if(F.col("relevance_score") >= R.RELEVANT_MIN).alias("relevant_job_count"),
        _count_if(F.col("is_junior_friendly")).alias("junior_friendly_job_count"),
        F.max("last_seen_at").alias("last_seen_at"))


def _growth_category(name: Column) -> Column:
    out = F.lit("other")
    for skill, cat in R.GROWTH_SKILL_CATEGORY.items():
        out = F.when(name == skill, F.lit(cat)).otherwise(out)
    return out


def missing_skills(jobs: DataFrame) -> DataFrame:
    """Growth skills among relevant shortlisted postings, with a learning priority."""
    rel = jobs.where(F.col("relevance_score") >= R.RELEVANT_MIN)
    total = rel.agg(F.count(F.lit(1)).alias("_total"))
    g = (rel.select("source_job_key", "relevance_score", "last_seen_at",
                    F.explode("missing_growth_skills").alias("skill_name"))
         .groupBy("skill_name")
         .agg(F.count("source_job_key").alias("job_count"),
              F.avg("relevance_score").alias("avg_relevance_score"),
              F.max("last_seen_at").alias("last_seen_at")))
    n = F.col("job_count")
    return (g.crossJoin(F.broadcast(total))
            .select("skill_name", F.lit("current").alias("market_period"),
                    _growth_category(F.col("skill_name")).alias("skill_category"),
                    "job_count", _share(n, F.col("_total")).alias("share_of_relevant_jobs"),
                    "avg_relevance_score",
                    F.when(n >= R.LEARN_NEXT_MIN, "learn_next").when(n >= R.IMPORTANT_MIN, "important")
                     .otherwise("monitor").alias("priority_level"),
                    "last_seen_at"))


def location_activity(locations: DataFrame) -> DataFrame:
    return locations.select(
        "location_name", F.lit("current").alias("market_period"), F.col("job_count").alias("active_job_count"),
        F.col("job_count").alias("new_job_count"), "share_of_jobs", "distinct_companies", "avg_relevance_score",
        "junior_friendly_job_count", "last_seen_at")


def company_activity(companies: DataFrame) -> DataFrame:
    return companies.select(
        "company_name", F.lit("current").alias("market_period"), F.col("job_count").alias("active_job_count"),
        F.col("job_count").alias("new_job_count"), "distinct_locations", "avg_relevance_score",
        "relevant_job_count", "junior_friendly_job_count", "last_seen_at")


def top_names(df: DataFrame, name: str, count: str, alias: str, n: int = 5) -> DataFrame:
    """One row with the first `n` names by count descending, then name (binary order).

    The top rows are chosen with a bounded top-k before they are gathered, so
    only `n` rows ever reach the single collecting group.
    """
    top = df.where(F.col(count) > 0).orderBy(F.col(count).desc(), F.col(name).asc()).limit(n)
    items = F.array_sort(F.collect_list(F.struct((-F.col(count)).alias("k"), F.col(name).alias("n"))))
    return top.agg(F.transform(items, lambda x: x["n"]).alias(alias))


def top_lists(skills: DataFrame, missing: DataFrame, locations: DataFrame, companies: DataFrame) -> DataFrame:
    return (top_names(skills, "skill_name", "matching_job_count", "top_skills")
            .crossJoin(top_names(missing, "skill_name", "job_count", "top_missing_skills"))
            .crossJoin(top_names(locations, "location_name", "job_count", "top_locations"))
            .crossJoin(top_names(companies.where(F.col("company_name") != "unknown"), "company_name",
                                 "job_count", "top_companies")))


def weekly_summary(overview: DataFrame, tops: DataFrame, as_of=None) -> DataFrame:
    now = as_of_literal(as_of)
    start = F.to_date(F.date_trunc("week", now))
    text = F.concat(
        F.lit("Current market snapshot contains "), F.col("active_job_count").cast("string"),
        F.lit(" active job postings, including "), F.col("relevant_job_count").cast("string"),
        F.lit(" relevant jobs and "), F.col("junior_friendly_job_count").cast("string"),
        F.lit(" junior-friendly opportunities. Weekly comparison will become available after more history is collected."))
    return overview.crossJoin(tops).select(
        start.alias("week_start_date"), F.date_add(start, 6).alias("week_end_date"),
        F.col("active_job_count").alias("total_active_jobs"), F.lit(None).cast("int").alias("new_jobs"),
        F.col("inactive_job_count").alias("closed_or_missing_jobs"), "relevant_job_count", "high_match_job_count",
        F.col("junior_friendly_job_count").alias("junior_friendly_jobs"), "avg_relevance_score",
        "top_skills", "top_missing_skills", "top_locations", "top_companies",
        F.lit(False).alias("has_enough_history"), text.alias("summary_text"))
