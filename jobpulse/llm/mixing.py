"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: its source's
target over its source's size. The expected copies are summed along the source,
one random offset is added, and a document is emitted once for each integer
that its share of the sum crosses. Documents stand by size, up through one half
of the source and down through the other: what the offset takes too much of on
the way up it takes too little of on the way down, so a source comes close to
its target in words, not only in documents.

The sum along a source is taken in two steps, inside small strata and over the
strata's totals, so a source that holds most of the corpus is still shared out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.text import word_count
from jobpulse.plans.materialize import cut_lineage

STRATUM_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target size of each source from (source, source_size): one row each, null included.

    Sources in order of their names, null last, take the weights in turn. They
    share the total by weight, but none takes over `most` times its own size: the
    excess goes to the others by weight. With the sources sorted by how soon they
    reach their limit, the level at which the sharing ends follows from sums over
    those before.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, onward = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(named) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "source", "level"))).over(everything)["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
        .select("source", "source_size", "target"))


def sampled_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of (doc_id, text, source).

    Returns one row per input row: doc_id, source, size (words), source_size,
    target, copies and taken (words, repeats counted). Reruns agree. A null text
    has no words, null is a source of its own, a source without words gives
    nothing, and an empty table gives no rows.
    """
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    strata = max(1, -(-sized.count() // STRATUM_ROWS))
    way = F.when(F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(2)) == 0, 1).otherwise(-1)
    sized = (sized.withColumn("way", way)
             .withColumn("class", F.col("way") * (F.floor(F.log2(F.col("size") + F.lit(1.0)) * 8).cast("int") - 1000))
             .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(strata)).cast("int")))
    stratum = ["source", "class", "part"]
    counts = sized.groupBy(*stratum).agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
    targets = source_targets(counts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    ahead = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*stratum, F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("rows_ahead")).alias("c")
    targets = targets.alias("t")
    plan = counts.join(targets, F.col("c.source").eqNullSafe(F.col("t.source"))).select("c.*", "source_size", "target").alias("p")
    place = F.row_number().over(Window.partitionBy(*stratum).orderBy(F.col("way") * F.col("size"), F.xxhash64("doc_id", F.lit(seed)), "doc_id"))
    placed = sized.withColumn("place", place).alias("d")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("d.source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    upto = F.col("rows_ahead") + F.col("place")
    return (
        placed.join(plan, F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.class") == F.col("p.class")) & (F.col("d.part") == F.col("p.part")))
        .select("d.doc_id", "d.source", "d.size", "source_size", "target",
                (F.floor(upto * rate + offset) - F.floor((upto - 1) * rate + offset)).cast("int").alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as it is taken, with its number as `copy`.

    Rows that share a doc_id are all taken as often as the one of them that is
    taken most. Takes the options of `sampled_copies`.
    """
    copies = (sampled_copies(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
              .filter("copies > 0").select(F.col("doc_id").alias("taken_id"), F.sequence(F.lit(1), "copies").alias("taken_copies")))
    kept = [docs[c] for c in docs.columns if c != "copy"]
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"])).select(*kept, F.explode("taken_copies").alias("copy"))
