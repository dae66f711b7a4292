"""Open postings ranked for many candidate profiles at once.

A profile is a set of skills. Only the part of a posting's relevance that counts
matched skills depends on it, so postings with the same detected skills and the same
other points score alike for everybody, and only the best few of each such class can make
anybody's list. Profiles with the same skills are ranked once.

Profiles and classes meet in blocks of bounded size. A block counts the matches of its pairs as a
product of two matrices and keeps the best few classes of each profile, so the pairs
themselves are never rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions import rules as R
from jobpulse.functions.text import clamp
from jobpulse.plans.materialize import cut_lineage

OTHER_POINTS = ["title_domain_score", "seniority_fit_score", "work_context_score", "recency_score", "data_quality_score"]

#: Classes and profiles in a block, about, and pairs that a task looks at together.
CLASSES, PROFILES, PAIRS = 50_000, 5_000, 5_000_000


def _score(matched: Column) -> Column:
    return clamp(F.least(F.lit(R.SKILL_MATCH_CAP), matched * R.SKILL_MATCH_POINTS) + F.col("other_points"), 0, 100).cast("int")


def _known(lists: pa.ChunkedArray, names: pa.Array) -> np.ndarray:
    """For each list (row), which names (column) it has."""
    lists = lists.combine_chunks()
    has = np.zeros((len(lists), len(names)), np.float32)
    at = pc.index_in(lists.flatten(), names)
    own = at.is_valid()
    has[pc.list_parent_indices(lists).filter(own).to_numpy(), at.filter(own).to_numpy()] = 1
    return has


def _best_classes(n: int):
    """The `n` classes of a block whose best posting comes first for each profile."""
    def of(classes: pa.Table, profiles: pa.Table) -> pa.Table:
        # In the order among equal scores, so that a smaller place wins.
        classes = classes.sort_by([("seen", "descending"), ("source_job_key", "ascending")])
        names = pc.unique(pc.list_flatten(profiles["skills"]).combine_chunks())
        has, knows = _known(classes["detected_skills"], names), _known(profiles["skills"], names)
        other, most = classes["other_points"].to_numpy(), min(n, len(classes))
        step, chosen = max(1, PAIRS // max(1, len(classes))), [np.zeros((0, most), np.int64)]
        for start in range(0, len(profiles) if most else 0, step):
            points = np.minimum(R.SKILL_MATCH_CAP, (knows[start:start + step] @ has.T).astype(np.int64) * R.SKILL_MATCH_POINTS)
            order = np.arange(len(classes)) - np.clip(points + other, 0, 100) * len(classes)
            chosen.append(np.argpartition(order, most - 1, axis=1)[:, :most])
        chosen = np.concatenate(chosen)
        found = classes.select(["detected_skills", "other_points", "seen", "source_job_key"]).take(pa.array(chosen.ravel()))
        return found.add_column(0, "skills", profiles["skills"].take(pa.array(np.repeat(np.arange(len(chosen)), most))))

    return of


def rank_jobs_for_profiles(scored: DataFrame, profiles: DataFrame, n: int = 20) -> DataFrame:
    """The `n` best open postings of each profile of (config_id, skills), rescored with the skills that it knows.

    Higher scores come first, then later sightings, then smaller keys. Skills that the
    dictionary lacks never match; a profile without skills is ranked by the other points.
    """
    latest = [F.col("last_seen_at").desc_nulls_last(), F.col("source_job_key").asc()]
    other = sum((F.col(c) for c in OTHER_POINTS), -F.col("hard_penalty_score"))
    alike = Window.partitionBy("detected_skills", "other_points").orderBy(*latest)
    best = cut_lineage(
        scored.where(F.coalesce("is_active", F.lit(True))).select("source_job_key", "last_seen_at", "detected_skills", other.cast("long").alias("other_points"))
        .withColumn("_place", F.row_number().over(alike)).where(F.col("_place") <= n), "best-of-each-class")
    skill_sets = cut_lineage(profiles.select(F.array_sort(F.array_distinct("skills")).alias("skills")).where("skills is not null").distinct(), "skill-sets")

    first = best.where("_place = 1").select("detected_skills", "other_points", F.coalesce(F.unix_micros("last_seen_at"), F.lit(-2**63)).alias("seen"),
                                            F.coalesce("source_job_key", F.lit("")).alias("source_job_key"))
    class_blocks, profile_blocks = 1 + first.count() // CLASSES, 1 + skill_sets.count() // PROFILES
    first = (first.withColumn("class_block", F.pmod(F.xxhash64("source_job_key"), F.lit(class_blocks)))
             .withColumn("profile_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(profile_blocks - 1).cast("long")))))
    sets = (skill_sets.withColumn("profile_block", F.pmod(F.xxhash64("skills"), F.lit(profile_blocks)))
            .withColumn("class_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(class_blocks - 1).cast("long")))))
    block = ["class_block", "profile_block"]
    classes = first.groupBy(*block).cogroup(sets.groupBy(*block)).applyInArrow(
        _best_classes(n), "skills array<string>, detected_skills array<string>, other_points long, seen long, source_job_key string")

    matched = F.size(F.array_intersect("detected_skills", "skills"))
    ahead = Window.partitionBy("skills").orderBy(_score(matched).desc(), F.col("seen").desc(), F.col("source_job_key").asc())
    classes = classes.withColumn("_class", F.row_number().over(ahead)).where(F.col("_class") <= n).select("skills", "detected_skills", "other_points")
    ranked = (classes.join(best, ["detected_skills", "other_points"])
              .withColumn("matched_skills", F.array_intersect("detected_skills", "skills")).withColumn("profile_score", _score(F.size("matched_skills"))))
    order = Window.partitionBy("skills").orderBy(F.col("profile_score").desc(), *latest)
    ranked = ranked.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= n)
    return (profiles.select("config_id", F.array_sort(F.array_distinct("skills")).alias("skills")).join(ranked, "skills")
            .select("config_id", "position", "source_job_key", "profile_score", "matched_skills"))
