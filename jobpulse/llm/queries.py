"""The corpus operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm import clusters, decontaminate, exact_dedup, language_model, licenses, lines, mixing, passages, quality, simhash, toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(parts: int, held: int) -> Column:
    """Whether a document belongs to the fold that is held out: one of `parts` by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == held, F.lit(False))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of equal texts stays."""
    return exact_dedup.exact_groups(_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.sampled_copies(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality; a third of the documents is held out from learning."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.quality_scores(_table(spark, sf_dir, "documents"), labels, ~fold(3, 1))
    return scored.select("doc_id", fold(3, 1).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the documents is held out from learning."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.toxicity_scores(_table(spark, sf_dir, "documents"), labels, ~fold(4, 2))
    return scored.select("doc_id", fold(4, 2).alias("held_out"), F.col("toxicity").alias("score"), F.col("toxic").alias("predicted"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat passages of benchmark items, and of which."""
    found = decontaminate.contamination(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.col("words").alias("n_words"), F.col("hit_words").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("hit_words") > 0).alias("contaminated"), "spans")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licenses each document names or quotes, and where the first and last name stand."""
    found = licenses.license_matches(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    starts = F.transform(F.filter("matches", lambda m: m["phrase"]), lambda m: m["start"].cast("long"))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id", F.col("words").alias("n_words"), F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.filter("matches", lambda m: m["phrase"])).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches.share")), F.lit(0.0)).alias("score"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the rest."""
    found = passages.without_repeats(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is to a language model; a tenth of the documents is held out from learning."""
    found = language_model.text_scores(_table(spark, sf_dir, "documents"), ~fold(10, 0))
    return found.withColumn("held_out", fold(10, 0))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of each document stand in an earlier one, and a digest of the rest."""
    found = lines.without_repeated_lines(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each vector, how far its centroid is, and how tight the clusters are."""
    found = clusters.centroid_clusters(_table(spark, sf_dir, "embeddings"), k=40, rounds=5, seed="2")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
