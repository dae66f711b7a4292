"""Relevance scoring of current postings: six rewards, a penalty, a bucket and a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.functions.text import clamp, contains_any, matches_any
from jobpulse.functions.timefn import as_of_literal
from jobpulse.operators.skills import Skill, search_text, with_skills


def _bucket(score: Column) -> Column:
    out = None
    for lo, name in R.RELEVANCE_BUCKETS:
        out = F.when(score >= lo, name) if out is None else out.when(score >= lo, name)
    return out.otherwise(R.RELEVANCE_FLOOR_BUCKET)


#: What a score is made of, before penalties.
POINTS = ["skill_match_score", "title_domain_score", "seniority_fit_score", "work_context_score", "recency_score", "data_quality_score"]


def recency_points(today: Column) -> Column:
    """Points for a posting published, else seen, in the last week, two weeks or month before `today`."""
    ref_date = F.coalesce(F.to_date("published_at"), F.to_date("last_seen_at"), F.to_date("first_seen_at"))
    return (F.when(ref_date >= F.date_sub(today, 7), 10).when(ref_date >= F.date_sub(today, 14), 7)
            .when(ref_date >= F.date_sub(today, 30), 4).otherwise(0))


def score_postings(current: DataFrame, skills: list[Skill], as_of=None) -> DataFrame:
    """Every current posting with skills, relevance components, score, bucket, flag and reason.

    Company and city that are null or blank become `unknown` only after scoring.
    """
    now = as_of_literal(as_of)
    df = current.withColumn("_t", search_text(current))
    df = with_skills(df, skills, F.col("_t"))
    t = F.col("_t")
    level = F.coalesce("seniority_level", F.lit("unknown"))
    mode = F.coalesce("work_mode", F.lit("unknown"))
    has_data = contains_any(t, R.DATA_WORDS)
    senior = contains_any(t, R.SENIOR_WORDS)
    df = df.select(
        "*",
        F.least(F.lit(R.SKILL_MATCH_CAP), F.col("matched_candidate_skills_count") * R.SKILL_MATCH_POINTS).alias("skill_match_score"),
        F.when(contains_any(t, R.TITLE_DOMAIN_25), 25)
         .when(contains_any(t, R.TITLE_DOMAIN_15), 15)
         .when(has_data & contains_any(t, R.TITLE_DOMAIN_8), 8).otherwise(0).alias("title_domain_score"),
        F.when(level == "junior", 15).when(level == "unknown", 8).when(level == "senior", 0)
         .otherwise(5).alias("seniority_fit_score"),
        F.when(mode.isin("remote", "hybrid"), 5).when(mode.isin("onsite", "unknown"), 3)
         .otherwise(0).alias("work_context_score"),
        recency_points(F.to_date(now)).alias("recency_score"),
        F.when(F.col("job_title").isNotNull() & F.col("company_name").isNotNull()
               & F.coalesce("city", "location_raw").isNotNull() & F.col("source_url").isNotNull(), 10)
         .when(F.col("job_title").isNotNull() & F.col("company_name").isNotNull(), 7)
         .when(F.col("job_title").isNotNull(), 4).otherwise(0).alias("data_quality_score"),
        F.when(senior | contains_any(t, R.PENALTY_MANAGER), 20)
         .when(~has_data & contains_any(t, R.PENALTY_OFF_DOMAIN), 30).otherwise(0).alias("hard_penalty_score"),
        (~senior & ((level == "junior") | matches_any(t, R.JUNIOR_PATTERNS))).alias("is_junior_friendly"),
    )
    rewards = sum((F.col(c) for c in POINTS[1:]), F.col(POINTS[0]))
    df = df.withColumn("relevance_score", clamp(rewards - F.col("hard_penalty_score"), 0, 100).cast("int"))
    reason = F.concat_ws(
        "; ",
        F.when(F.col("matched_candidate_skills_count") > 0,
               F.concat(F.lit("Matches candidate skills: "), F.array_join("matched_candidate_skills", ", ")))
         .otherwise(F.lit("No candidate skills detected")),
        F.when(F.col("missing_growth_skills_count") > 0,
               F.concat(F.lit("Growth skills mentioned: "), F.array_join("missing_growth_skills", ", "))),
        F.when(F.col("is_junior_friendly"), F.lit("Junior-friendly signal found")),
        F.when(F.col("hard_penalty_score") > 0, F.lit("Seniority or domain penalty applied")),
    )
    for c in (*POINTS, "hard_penalty_score"):
        df = df.withColumn(c, F.col(c).cast("int"))
    return (df.withColumn("relevance_bucket", _bucket(F.col("relevance_score")))
            .withColumn("relevance_reason", reason)
            .withColumn("job_url", F.col("source_url"))
            .withColumn("company_name_raw", F.col("company_name"))
            .withColumn("city_raw", F.col("city"))
            .withColumn("company_name", F.coalesce(F.nullif("company_name", F.lit("")), F.lit("unknown")))
            .withColumn("city", F.coalesce(F.nullif("city", F.lit("")), F.lit("unknown")))
            .drop("_t"))
