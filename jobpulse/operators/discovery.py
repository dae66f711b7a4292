"""Skills that the dictionary lacks, found next to known ones.

Postings list skills: "Python, dbt, Airflow and Kafka". An unknown item of such a
list that stands beside a known skill in many postings is likely a skill too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.operators.explore import positions
from jobpulse.operators.skills import Skill
from jobpulse.plans.materialize import cut_lineage

#: Where a list is cut: punctuation, a full stop at a word's end, and words that join items.
CUTS = r"[\r\n,;:()•]|\.(?!\S)|(?<!\S)(?:et|ou|and|or)(?!\S)"
MOST_WORDS = 3


def _pieces(text: Column) -> Column:
    """The text's parts in order, lower-cased, with single spaces; empty ones are left out."""
    parts = F.transform(F.split(F.lower(text), CUTS), lambda p: F.trim(F.regexp_replace(p, r"\s+", " ")))
    return F.filter(parts, lambda p: p != "")


def suggest_new_skills(scored: DataFrame, skills: list[Skill]) -> DataFrame:
    """Unknown items of one to three words beside a known one, by the number of open postings that have them so.

    closest_skill matches such a neighbour in most postings; of ties, the first of the
    dictionary. Longer pieces are no items, but they keep their neighbours apart.
    """
    listed = cut_lineage(scored.where(F.coalesce("is_active", F.lit(True))).where("description_text is not null")
                         .select("source_job_key", _pieces(F.col("description_text")).alias("pieces")), "list-items")
    following = F.slice("pieces", F.lit(2), F.greatest(F.size("pieces"), F.lit(1)))
    pairs = cut_lineage(listed.select("source_job_key", F.inline(F.arrays_zip(F.col("pieces").alias("a"), following.alias("b"))))
                        .where("b is not null").where(_is_item("a") & _is_item("b")), "neighbours")
    # Each different item is matched against the dictionary once.
    items = pairs.select(F.col("a").alias("item")).union(pairs.select("b")).distinct()
    known = F.array_compact(F.array(*[F.when(F.col("item").rlike(s.pattern), F.struct(F.lit(i).alias("place"), F.lit(s.name).alias("name"))) for i, s in enumerate(skills)]))
    items = cut_lineage(items.select("item", known.alias("skills")), "items")
    beside = (pairs.select("source_job_key", F.col("a").alias("term"), F.col("b").alias("item"))
              .union(pairs.select("source_job_key", F.col("b"), F.col("a"))).distinct())
    beside = (beside.join(items.where(F.size("skills") > 0), "item")
              .join(items.where(F.size("skills") == 0).select(F.col("item").alias("term")), "term", "left_semi"))
    counts = beside.groupBy("term").agg(F.count_distinct("source_job_key").alias("posting_count"))
    by_skill = (beside.select("source_job_key", "term", F.explode("skills").alias("skill")).distinct()
                .groupBy("term", "skill").agg(F.count("*").alias("n"))
                .groupBy("term").agg(F.max_by("skill.name", F.struct("n", -F.col("skill.place"))).alias("closest_skill")))
    found = counts.join(by_skill, "term")
    return positions(found, [F.col("posting_count").desc(), F.col("term").asc()]).select("term", "posting_count", "closest_skill", F.col("position").alias("suggestion_rank"))


def _is_item(name: str) -> Column:
    return F.size(F.split(F.col(name), " ")) <= MOST_WORDS
