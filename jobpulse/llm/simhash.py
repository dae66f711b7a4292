"""Near duplicates by SimHash fingerprints and BK-trees.

Fingerprints within a few bits of each other are linked, and linked documents
form components. Two fingerprints that differ in at most d bits agree wholly in
two of d + 2 blocks of bits, so each joins one bucket for every pair of blocks,
and a BK-tree over each bucket finds all links. The trees hold what the corpus
holds, so they are not broadcast: each is built and searched where its bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.bk_tree import BKTrees
from jobpulse.llm.groups import connected, join_groups
from jobpulse.llm.text import LOWER, SPACED, text_slices, word_bounds
from jobpulse.plans.materialize import cut_lineage

SHINGLE, RADIUS, SEED = 4, 4, 42


def fingerprints(column: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """One 64-bit fingerprint for each text: a bit is set where it is in over half of the shingles' hashes."""
    out = [np.zeros(0, np.uint64)]
    for _, _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets, SPACED)
        size, words = ends - starts, np.diff(first)
        begin = np.cumsum(size + 1) - size - 1
        joined = np.full(int((size + 1).sum()), 32, np.uint8)  # the words with one space after each
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        joined[np.repeat(begin, size) + within] = data[np.repeat(starts, size) + within]
        many = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
        text = np.repeat(np.arange(len(words)), many)
        at = np.repeat(first[:-1] - np.cumsum(many) + many, many) + np.arange(len(text))
        last = np.minimum(at + shingle, first[text + 1]) - 1
        joined, hashed = joined.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((hashed(joined[a:b], SEED) for a, b in zip(begin[at].tolist(), (begin[last] + size[last]).tolist(), strict=True)), np.uint64, len(at))
        bits, full = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1), np.flatnonzero(many)
        counts = np.zeros((len(words), 64), np.int64)
        if len(full):
            counts[full] = np.add.reduceat(bits, (np.cumsum(many) - many)[full], axis=0, dtype=np.int64)
        out.append(np.packbits(2 * counts > many[:, None], axis=1).view(">u8")[:, 0].astype(np.uint64))
    return np.concatenate(out)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a text column as a long; null and empty texts have 0."""
    def of(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints(column, shingle).view(np.int64))

    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "long")(text)


def _bucket_keys(prints: Column, radius: int) -> Column:
    """A key for each pair of blocks: the pair's number and the bits of both."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[F.struct(F.lit(i).alias("pair"), prints.bitwiseAND(F.lit(signed(a | b)).cast("long")).alias("bits"))
                     for i, (a, b) in enumerate(combinations(masks, 2))])


def _bucket_links(radius: int):
    """Links within the buckets of a partition that is sorted by bucket, as stars: every print to the smallest it reaches."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)

        def stars(rows: np.ndarray) -> pa.RecordBatch:
            bucket = np.cumsum(np.concatenate(([0], (rows[1:, :2] != rows[:-1, :2]).any(1))))[:len(rows)]
            shared = np.bincount(bucket, minlength=1)[bucket] > 1 if len(rows) else np.zeros(0, bool)
            bucket, prints = bucket[shared], rows[shared, 2]
            root = BKTrees(bucket, prints.view(np.uint64)).components(radius) if len(prints) else np.zeros(0, np.int64)
            own = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(prints[own]), pa.array(prints[root[own]])], ["a", "b"])

        for batch in batches:
            rows = np.concatenate((held, np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(np.int64)))
            # The last bucket may go on in the next batch.
            whole = len(rows) - int(np.argmin(np.append((rows[::-1, :2] == rows[-1, :2]).all(1), False))) if len(rows) else 0
            held = rows[whole:]
            yield stars(rows[:whole])
        yield stars(held)

    return of


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The component of every row of (doc_id, text): doc_id, fingerprint and component_id.

    component_id is the smallest doc_id among all documents that can be reached
    over links, the document's own included; it is null only where none of them has
    one. Texts of fewer words than a shingle are one shingle; null and empty texts
    have fingerprint 0 and are linked like any other.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    each = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows")), "different-fingerprints")
    keyed = each.select(F.explode(_bucket_keys(F.col("fingerprint"), radius)).alias("key"), "fingerprint").select("key.pair", "key.bits", "fingerprint")
    links = keyed.repartition("pair", "bits").sortWithinPartitions("pair", "bits").mapInArrow(_bucket_links(radius), "a long, b long")
    roots = connected(links)
    member = each.join(roots, each["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", "rows", F.coalesce("root", "fingerprint").alias("root"))
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    found = cut_lineage(member.join(least, "root").select("fingerprint", "rows", "component_id"), "components")
    return join_groups(prints, found, ["fingerprint"], "rows").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """`docs` with the document of smallest doc_id from each component; all columns stay."""
    found = near_duplicates(docs, shingle, radius)
    dropped = found.filter("doc_id > component_id").select(F.col("doc_id").alias("near_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["near_id"], "left_anti")
