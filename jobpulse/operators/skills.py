"""Skill detection against the skill dictionary.

The dictionary is configuration: a list that people keep, whatever the size of
the data. It is read once on the driver and compiled
into literal expressions, so every pattern is compiled once per task, tried once
per text and evaluated inside whole-stage code generation. Joining postings to the
dictionary with a non-literal pattern would instead recompile a regex per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.text import joined_lower, matches


@dataclass(frozen=True)
class Skill:
    order: int
    name: str
    category: str
    role: str
    pattern: str


def load_skills(dictionary: DataFrame) -> list[Skill]:
    """Read the dictionary, which is configuration, in skill order."""
    rows = dictionary.select("skill_order", "skill_name", "skill_category", "skill_role", "pattern").collect()
    rows = sorted(rows, key=lambda r: (r.skill_order is None, r.skill_order, r.skill_name))
    return [Skill(r.skill_order, r.skill_name, r.skill_category, r.skill_role, r.pattern) for r in rows]


def search_text(df: DataFrame) -> Column:
    """Title, normalised title and description, nulls empty, space-joined and lowercased."""
    return joined_lower(F.col("job_title"), F.col("normalized_title"), F.col("description_text"))


def with_skills(postings: DataFrame, skills: list[Skill], text: Column | None = None) -> DataFrame:
    """Add detected, candidate and growth skill arrays (dictionary order) and their sizes."""
    t = text if text is not None else search_text(postings)
    # The text is joined once and each pattern is tried once; the three lists are read from what was found.
    found = F.array_compact(F.array(*[F.when(matches(F.col("_text"), s.pattern), F.struct(F.lit(s.name).alias("name"), F.lit(s.role).cast("string").alias("role")))
                                      for s in skills if s.name is not None]).cast("array<struct<name:string,role:string>>"))

    def names(role: str | None = None) -> Column:
        own = F.filter("_found", lambda s: s["role"] == role) if role else F.col("_found")
        return F.transform(own, lambda s: s["name"])

    return (postings.withColumn("_text", t).withColumn("_found", found)
            .withColumns({"detected_skills": names(), "matched_candidate_skills": names("candidate"), "missing_growth_skills": names("growth")}).drop("_text", "_found")
            .withColumn("detected_skills_count", F.size("detected_skills"))
            .withColumn("matched_candidate_skills_count", F.size("matched_candidate_skills"))
            .withColumn("missing_growth_skills_count", F.size("missing_growth_skills")))


def skill_matches(scored: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per open posting and detected skill, with the skill's category and role.

    Exploding the detected array (at most one row per dictionary skill) replaces
    a theta join of postings against patterns; the dictionary side of the
    equi-join is the bounded configuration table.
    """
    open_rows = scored.where(F.coalesce("is_active", F.lit(True)))
    pairs = open_rows.select("source_job_key", F.explode("detected_skills").alias("skill_name"))
    d = dictionary.select("skill_name", "skill_category", "skill_role")
    return pairs.join(F.broadcast(d), "skill_name").select("source_job_key", "skill_name", "skill_category", "skill_role")
