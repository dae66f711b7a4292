"""Lines that stand in several documents, found through a sharded minimal perfect hash.

Boilerplate such as menus, notices and signatures repeats line by line. Each line
is known by two 64-bit hashes of its key. The lines of several documents form
an index: shards of the hashes, each a minimal perfect hash with one place a line
in three arrays, for fingerprint, number of documents and first document. Documents
send the hashes of their lines to the shards and probe the arrays; line texts
are neither exchanged nor joined.

A shard that holds a very common line is asked more often than others. It is copied,
and each copy answers a part of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.perfect_hash import PerfectHash
from jobpulse.llm.text import LOWER, SPACED, span_hashes, text_slices
from jobpulse.plans.materialize import cut_lineage

LEAST_LENGTH, LEAST_DOCUMENTS = 10, 2
#: Lines that a shard answers for, on average.
SHARD_LINES = 250_000
#: A second order of the bytes, so that the two hashes of a line are independent.
_OTHER = np.random.default_rng(7).permutation(256).astype(np.uint8)


class Lines(NamedTuple):
    """Lines of a run of texts: `data` has a line feed after each text, `keyed` tells which lines are long enough for a key."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    text: np.ndarray
    keyed: np.ndarray
    key: np.ndarray
    print: np.ndarray


def lines_of(data: np.ndarray, offsets: np.ndarray, least_length: int) -> Lines:
    """Cut texts into lines and hash each long one without its outer white space, A-Z lower-cased."""
    data = np.insert(data, offsets[1:], 10)
    stops = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], stops[:-1] + 1))
    text = np.searchsorted(offsets + np.arange(len(offsets)), stops, "right") - 1
    solid, points = np.flatnonzero(SPACED[data]), np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, stops)
    full = np.flatnonzero(high > low)
    begin, end = solid[low[full]], solid[high[full] - 1] + 1
    long = points[end] - points[begin] >= least_length
    keyed, begin, end = full[long], begin[long], end[long]
    folded = LOWER[data]
    return Lines(data, starts, stops, text, keyed, span_hashes(folded, begin, end), span_hashes(_OTHER[folded], begin, end))


def _hashed(least_length: int):
    """(doc_id, key, print) of each different line of each document."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, _, data, offsets in text_slices(batch["text"]):
                found = lines_of(data, offsets, least_length)
                text = found.text[found.keyed]
                order = np.lexsort((found.print, found.key, text))
                rows = np.column_stack((text, found.key.view(np.int64), found.print.view(np.int64)))[order]
                new = np.append(True, (rows[1:] != rows[:-1]).any(1))[:len(rows)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(a + rows[new, 0])), pa.array(rows[new, 1]), pa.array(rows[new, 2])],
                                                 ["doc_id", "key", "print"])
    return of


_INDEX = "shard int, sizes array<bigint>, bits binary, prints binary, documents binary, owners binary"


def _build(group: pa.Table) -> pa.Table:
    """One shard: the perfect hash of its lines, and the arrays that it leads into."""
    key, print_, documents, owner = (group[c].to_numpy() for c in ("key", "print", "documents", "owner"))
    index = PerfectHash.of(key.view(np.uint64), print_.view(np.uint64))
    place = index.places(key.view(np.uint64), print_.view(np.uint64))

    def array(values: np.ndarray, kind: type) -> bytes:
        out = np.zeros(len(values), kind)
        out[place] = values
        return out.tobytes()

    return pa.table({"shard": group["shard"][:1], "sizes": pa.array([index.sizes], pa.list_(pa.int64())), "bits": [index.bits], "prints": [array(print_, np.int64)],
                     "documents": [array(np.minimum(documents, 2**32 - 1), np.uint32)], "owners": [array(owner, np.int64)]})


def _probe(least_documents: int):
    """(doc_id, key) of each line that another document keeps."""
    def of(lines: pa.Table, shard: pa.Table) -> pa.Table:
        drop = np.zeros(len(lines), bool)
        if len(shard) and len(lines):
            bits, prints, documents, owners = (shard[c][0].as_py() for c in ("bits", "prints", "documents", "owners"))
            key, print_ = lines["key"].to_numpy(), lines["print"].to_numpy()
            place = PerfectHash(shard["sizes"][0].as_py(), bits).places(key.view(np.uint64), print_.view(np.uint64))
            known = (place >= 0) & (np.frombuffer(prints, np.int64)[place] == print_) & (np.frombuffer(documents, np.uint32)[place] >= least_documents)
            own = lines["doc_id"].combine_chunks()
            first = own.is_valid().to_numpy(zero_copy_only=False) & (own.fill_null(0).to_numpy() == np.frombuffer(owners, np.int64)[place])
            drop = known & ~first
        return lines.select(["doc_id", "key"]).filter(pa.array(drop))
    return of


def _repeats(docs: DataFrame, least_length: int, least_documents: int) -> DataFrame:
    """(doc_id, dropped): the keys of the lines that each document loses."""
    lines = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_hashed(least_length), "doc_id long, key long, print long"), "lines")
    total = lines.count()
    # Some shards for each task, so that tasks have about the same to do.
    shards = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_LINES))
    shard: Column = F.pmod(F.col("key"), F.lit(shards)).cast("int")
    known = cut_lineage(lines.groupBy("key", "print").agg(F.min("doc_id").alias("owner"), F.count("*").alias("documents"))
                        .where("documents > 1 and owner is not null").withColumn("shard", shard), "repeated-lines")
    # Only shards with twice their share of all lines are copied, so this table has at most half as many rows as there are shards.
    copies = (known.groupBy("shard").agg(F.ceil(F.sum("documents") * shards / (2 * max(total, 1))).cast("int").alias("copies")).where("copies > 1"))
    one = F.coalesce("copies", F.lit(1))
    index = (cut_lineage(known.groupBy("shard").applyInArrow(_build, _INDEX), "line-index").join(F.broadcast(copies), "shard", "left")
             .withColumn("copy", F.explode(F.sequence(F.lit(0), one - 1))).drop("copies"))
    asked = (lines.withColumn("shard", shard).join(F.broadcast(copies), "shard", "left")
             .withColumn("copy", F.pmod(F.xxhash64("doc_id", "print"), one).cast("int")).drop("copies"))
    found = asked.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy")).applyInArrow(_probe(least_documents), "doc_id long, key long")
    return found.groupBy("doc_id").agg(F.collect_set("key").alias("dropped"))


def _kept(least_length: int):
    """The texts without the lines whose keys `dropped` names."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["dropped"]
            for a, b, data, offsets in text_slices(batch["text"]):
                found = lines_of(data, offsets, least_length)
                part = lists.slice(a, b - a)
                gone = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                wanted = np.stack((np.repeat(np.arange(b - a), sizes), gone), 1)
                mine = np.stack((found.text[found.keyed], found.key.view(np.int64)), 1)
                stays = np.ones(len(found.stops), bool)
                stays[found.keyed] = ~_among(mine, wanted)
                # Each line that stays brings its line feed, but for the last one of its text.
                byte = np.repeat(stays, found.stops - found.starts + 1)
                last = np.full(b - a, -1)
                last[found.text[stays]] = found.stops[stays]
                byte[last[last >= 0]] = False
                ends = offsets[1:] + np.arange(1, b - a + 1)
                sizes = np.concatenate(([0], np.cumsum(byte)))[np.concatenate(([0], ends))]
                text = pa.Array.from_buffers(pa.large_string(), b - a, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(found.data[byte].tobytes())])
                n_lines = np.bincount(found.text, minlength=b - a)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(n_lines), pa.array(n_lines - np.bincount(found.text[stays], minlength=b - a)), text.cast(pa.string())],
                    ["doc_id", "n_lines", "n_dropped", "text"])
    return of


def _among(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows of two columns also stand in `others`."""
    both = np.concatenate((others, rows))
    order = np.lexsort((both[:, 1], both[:, 0]))
    group = np.zeros(len(both), np.int64)
    group[order] = np.cumsum(np.append(True, (both[order][1:] != both[order][:-1]).any(1))[:len(both)])
    named = np.zeros(len(both) + 1, bool)
    named[group[:len(others)]] = True
    return named[group[len(others):]]


def without_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Each document of (doc_id, text) without the lines that an earlier one has.

    Texts are cut at line feeds. Lines are equal when they are after stripping white
    space at both ends and lower-casing A-Z. A line of at least `least_length`
    characters that stands in at least `least_documents` documents stays only in
    the one of smallest doc_id, there as often as it stands; all other lines stay
    as they are, in order.

    Returns doc_id, n_lines, n_dropped and text, one row per input row. Null and
    empty texts are one empty line. Rows that share a doc_id are several documents
    that keep their first lines alike; a row without a doc_id comes after all
    others, and lines that only such rows hold stay. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gone = _repeats(docs, least_length, least_documents).withColumnRenamed("doc_id", "_of")
    return (docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_of")), "left").select("doc_id", "text", "dropped")
            .mapInArrow(_kept(least_length), "doc_id long, n_lines long, n_dropped long, text string"))
