"""Candidate-fit scoring of open postings: role and profile signals, six rewards,
a capped penalty, a band, an application priority, reason codes and a sentence.

The fit text deliberately includes the relevance explanation, so its words
("Seniority or domain penalty applied", "Junior-friendly signal found") act as
signals: any relevance penalty becomes a seniority risk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.functions.text import clamp, contains_any, joined_lower, label_array, matches_any


def fit_text() -> Column:
    return joined_lower(
        F.col("job_title"), F.col("normalized_title"), F.col("contract_type"), F.col("work_mode"),
        F.col("city"), F.col("region"), F.col("country"), F.col("seniority_level"),
        F.col("relevance_reason"), F.array_join("detected_skills", " "),
        F.array_join("matched_candidate_skills", " "), F.array_join("missing_growth_skills", " "))


def with_fit_signals(scored_open: DataFrame) -> DataFrame:
    f = F.col("_f")
    off = matches_any(f, R.OFF_PATTERNS)
    contract = F.lower(F.coalesce("contract_type", F.lit("")))
    return (scored_open.withColumn("_f", fit_text())
            .withColumn("has_wide_data_signal", matches_any(f, R.WIDE_PATTERNS))
            .withColumn("is_strong_role", matches_any(f, R.STRONG_ROLE)
                        & ~off & ~matches_any(f, R.STRONG_VETO_EXTRA))
            .withColumn("is_adjacent_role", matches_any(f, R.ADJACENT_ROLE) & ~off)
            .withColumn("is_low_role_fit", matches_any(f, R.LOW_ROLE) & ~F.col("has_wide_data_signal"))
            .withColumn("has_junior_signal", matches_any(f, R.FIT_JUNIOR))
            .withColumn("is_seniority_risk", (F.coalesce("seniority_level", F.lit("unknown")) == "senior")
                        | contains_any(f, R.RISK_WORDS))
            .withColumn("is_friendly_contract", matches_any(contract, R.FRIENDLY_CONTRACT))
            .withColumn("is_freelance_contract", matches_any(contract, R.FREELANCE_CONTRACT))
            .drop("_f"))


def _band(score: Column) -> Column:
    out = None
    for lo, name in R.FIT_BANDS:
        out = F.when(score >= lo, name) if out is None else out.when(score >= lo, name)
    return out.otherwise(R.FIT_FLOOR_BAND)


def with_fit_scores(df: DataFrame) -> DataFrame:
    m = F.col("matched_candidate_skills_count")
    g = F.col("missing_growth_skills_count")
    strong, adjacent = F.col("is_strong_role"), F.col("is_adjacent_role")
    risk, wide = F.col("is_seniority_risk"), F.col("has_wide_data_signal")
    junior_any = F.col("has_junior_signal") | F.coalesce("is_junior_friendly", F.lit(False))
    level = F.coalesce("seniority_level", F.lit("unknown"))
    ct = F.col("contract_type")
    not_target = ~strong & ~adjacent
    df = df.select(
        "*",
        F.when(strong, 25).when(adjacent, 16).when(wide & (m >= 3), 10).when(wide, 6).otherwise(0)
         .cast("int").alias("role_fit_score"),
        F.least(F.lit(30), m * 5).cast("int").alias("skill_fit_score"),
        F.when(risk, 0).when(junior_any, 20).when(level == "junior", 18).when(level == "unknown", 14)
         .otherwise(10).cast("int").alias("fit_seniority_score"),
        F.when(F.col("is_freelance_contract"), 0).when(F.col("is_friendly_contract"), 10)
         .when(ct.isNull() | (ct == "") | (ct == "unknown"), 6).otherwise(5).cast("int").alias("contract_fit_score"),
        F.lit(5).cast("int").alias("location_fit_score"),
        F.least(F.lit(10), g * 3).cast("int").alias("growth_value_score"),
        F.least(F.lit(30),
                F.when(risk, 15).otherwise(0) + F.when(F.col("is_low_role_fit"), 12).otherwise(0)
                + F.when(F.col("is_freelance_contract"), 6).otherwise(0)
                + F.when(not_target & (m < 2), 8).otherwise(0)).cast("int").alias("negative_signal_penalty"),
    )
    total = (F.col("role_fit_score") + F.col("skill_fit_score") + F.col("fit_seniority_score")
             + F.col("contract_fit_score") + F.col("location_fit_score") + F.col("growth_value_score")
             - F.col("negative_signal_penalty"))
    df = df.withColumn("candidate_fit_score", clamp(total, 0, 100).cast("int"))
    s = F.col("candidate_fit_score")
    df = (df.withColumn("candidate_fit_band", _band(s))
          .withColumn("is_stretch_opportunity", (s >= 50) & (risk | (g >= 2)) & (strong | adjacent | (m >= 2)))
          .withColumn("is_learning_signal", (g > 0) & ((s < 65) | risk | not_target)))
    df = df.withColumn(
        "application_priority",
        F.when((s >= 80) & strong & ~risk, "apply_now").when(s >= 65, "good_candidate")
         .when(F.col("is_stretch_opportunity"), "stretch_opportunity")
         .when(F.col("is_learning_signal"), "learning_signal").otherwise("low_priority"))
    df = df.withColumn("positive_reason_codes", label_array([
        (strong, "target_role"), (adjacent, "acceptable_adjacent_role"), (m > 0, "candidate_skill_match"),
        (junior_any, "junior_friendly"), (F.lit(True), "remote_or_france_location"),
        (g > 0, "growth_skill_signal"), (F.col("is_friendly_contract"), "candidate_friendly_contract")]))
    df = df.withColumn("negative_reason_codes", label_array([
        (risk, "seniority_risk"), (F.col("is_low_role_fit"), "low_role_fit"), (m == 0, "missing_core_skills"),
        (F.col("is_freelance_contract"), "freelance_or_expert_contract"), (not_target, "not_target_role")]))
    prio = F.col("application_priority")
    first = F.lit(R.PRIORITY_SENTENCES["low_priority"])
    for code in ("learning_signal", "stretch_opportunity", "good_candidate", "apply_now"):
        first = F.when(prio == code, F.lit(R.PRIORITY_SENTENCES[code])).otherwise(first)
    reason = F.concat_ws(
        "; ", first,
        F.when(m > 0, F.concat(F.lit("Matched candidate skills: "), F.array_join("matched_candidate_skills", ", "))),
        F.when(g > 0, F.concat(F.lit("Growth skills mentioned: "), F.array_join("missing_growth_skills", ", "))),
        F.when(risk, F.lit("Seniority risk detected")))
    return df.withColumn("candidate_fit_reason", reason)


def build_relevant_jobs(scored: DataFrame) -> DataFrame:
    """The shortlist: every open posting (no relevance threshold) with its candidate fit."""
    open_rows = scored.where(F.coalesce("is_active", F.lit(True)))
    return (with_fit_scores(with_fit_signals(open_rows))
            .withColumn("required_skills_count", F.col("detected_skills_count"))
            .withColumn("matched_skills_count", F.col("matched_candidate_skills_count")))


FLAT_ARRAYS = ["detected_skills", "matched_candidate_skills", "missing_growth_skills",
               "positive_reason_codes", "negative_reason_codes"]


def relevant_jobs_flat(jobs: DataFrame) -> DataFrame:
    """Array columns as comma-and-space text for tools that cannot read arrays."""
    out = jobs
    for c in FLAT_ARRAYS:
        out = out.withColumn(c, F.array_join(c, ", "))
    return out


FIT_COMPONENTS = ["relevance_score", "candidate_fit_score", "role_fit_score", "skill_fit_score",
                  "fit_seniority_score", "contract_fit_score", "growth_value_score", "negative_signal_penalty"]
FIT_FLAGS = ["is_strong_role", "is_adjacent_role", "has_junior_signal", "is_seniority_risk",
             "is_friendly_contract", "is_freelance_contract"]


def fit_breakdown(jobs: DataFrame) -> DataFrame:
    """Long form: one row per posting and score or flag (flags as 1 or 0)."""
    cols = [F.col(c).cast("int").alias(c) for c in FIT_COMPONENTS]
    cols += [F.when(F.col(c), 1).otherwise(0).cast("int").alias(c) for c in FIT_FLAGS]
    wide = jobs.select("source_job_key", *cols)
    return wide.unpivot("source_job_key", FIT_COMPONENTS + FIT_FLAGS, "component", "value")
