"""Exact duplicates through an extendible-hash index on shared files.

Each text is known by a 64-bit key of its normalised form. A directory maps the
leading bits of a key to a bucket; it doubles until no bucket holds more entries
than fit, and only overfull buckets split. Tasks own ranges of buckets and write
their entries as files. Texts whose keys collide are told apart by comparing all
their bytes and stand in a chain under the key. Each document then finds its text's entry
in the bucket that the directory names for its key.

Copies are counted where they are read, before any data moves, so a text that a
third of all documents share reaches its owner as one entry from each task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.groups import join_groups
from jobpulse.llm.text import lower_ascii
from jobpulse.plans.materialize import cut_lineage
from jobpulse.session import checkpoint_root

BUCKET_ENTRIES = 50_000
#: The directory never has over 2**16 places; beyond that, buckets grow.
MOST_BITS = 16


def directory_places(counts: dict[int, int], bucket_entries: int, most_bits: int) -> tuple[int, list[tuple[int, int]]]:
    """Double the directory until every bucket fits: its bits, and (place, bucket) pairs.

    `counts` has the entries for each value of the leading `most_bits` bits. A
    bucket is named by its first place in a directory of full size.
    """
    bits, full, done = 0, [(0, 0)], []
    while full:
        splits = []
        for first, depth in full:
            width = 1 << (most_bits - depth)
            if depth < most_bits and sum(counts.get(i, 0) for i in range(first, first + width)) > bucket_entries:
                splits += [(first, depth + 1), (first + width // 2, depth + 1)]
            else:
                done.append((first, depth))
        bits, full = max([bits, *(depth for _, depth in splits)]), splits
    bits = max(bits, 1)  # a shift by all 64 bits is none
    return bits, [(place, first) for first, depth in done
                  for place in range(first >> (most_bits - bits), (first + (1 << (most_bits - depth)) - 1 >> (most_bits - bits)) + 1)]


class Directory:
    """Which bucket holds a key."""

    def __init__(self, keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES):
        lead = F.shiftrightunsigned("key", 64 - MOST_BITS).cast("int")
        counts = {r[0]: r[1] for r in keys.select("key").distinct().groupBy(lead).count().collect()}
        self.bits, places = directory_places(counts, bucket_entries, MOST_BITS)
        self.places = keys.sparkSession.createDataFrame(places, "place int, bucket int")

    def placed(self, rows: DataFrame) -> DataFrame:
        """Rows with a `key`, and the `bucket` that it belongs to; the directory has a bounded number of places."""
        place = F.shiftrightunsigned("key", 64 - self.bits).cast("int")
        return rows.withColumn("place", place).join(F.broadcast(self.places), "place").drop("place")


def build_index(docs: DataFrame, directory: Directory) -> DataFrame:
    """Write the index of `docs` (doc_id, text) and return its entries.

    One entry per different text: bucket, key, chain (its place among texts with
    that key), text_sha256, keep_id (the largest doc_id) and group_size.
    """
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("bytes")).withColumn("key", F.xxhash64("bytes"))
    entries = (directory.placed(texts).groupBy("bucket", "key", "bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("bucket", "key", F.sha2("bytes", 256).alias("text_sha256"), "keep_id", "group_size"))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    path = f"{checkpoint_root(docs.sparkSession)}/text-index-{uuid.uuid4().hex}"
    entries.repartitionByRange("bucket", "key").withColumn("chain", chain).write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(
        "key long, text_sha256 string, keep_id long, group_size long, chain int, bucket int").parquet(path)


def exact_groups(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Which row of equal texts stays, for every row of (doc_id, text).

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input
    row. The largest doc_id of a group stays; rows that repeat that doc_id and
    text all count as kept. In a group without any doc_id, keep_id is null and
    all rows are kept. An empty table gives no rows.
    """
    text = lower_ascii(F.col("text"))
    keys = cut_lineage(docs.select("doc_id", text.alias("bytes")).select(
        "doc_id", F.xxhash64("bytes").alias("key"), F.sha2("bytes", 256).alias("text_sha256")), "text-keys")
    directory = Directory(keys, bucket_entries)
    index = build_index(docs, directory).drop("chain")
    return join_groups(directory.placed(keys), index, ["bucket", "key", "text_sha256"], "group_size").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """`docs` without the rows whose text another row keeps; all columns stay."""
    dropped = exact_groups(docs, bucket_entries).filter("not kept").select(
        F.col("doc_id").alias("copied_id"), F.col("text_sha256").alias("copied_text")).distinct()
    same = docs["doc_id"].eqNullSafe(dropped["copied_id"]) & (F.sha2(lower_ascii(docs["text"]), 256) == dropped["copied_text"])
    return docs.join(dropped, same, "left_anti")
