"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products, searched as LEMP does. Rows come in buckets of similar
length. A bucket is skipped for an anchor when even its longest row could not reach
the score that the anchor still needs. Otherwise that score limits the angle between
anchor and row, and so the values that a row may have at the anchor's largest
coordinates (its focus). The bucket's sorted list of each such coordinate gives the rows within
the limits; rows in all of the lists are scored exactly. Where the limits let most of
a bucket pass, the whole bucket is scored at once, which costs less than picking rows.

Anchors are a small part of the rows. They pass over the table in blocks of bounded
size, and each task keeps its best rows for every anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.packing import pack, unpack_all
from jobpulse.llm.vectors import complete, matrix, whole
from jobpulse.plans.materialize import cut_lineage

BLOCK_ANCHORS = 32_768
#: Coordinates in an anchor's focus.
FOCUS = 3
#: A list is used when it leaves at most this part of a bucket.
NARROW = 1 / 8
#: Anchors that are scored at once, and anchors whose results are merged in one group.
SLICE, MERGED = 512, 256
#: Beyond any score.
_FAR = 2**62
#: A task's first bucket is small: it gives each anchor a score to beat.
FIRST_ROWS = 512


def first_of_each(keys: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Where the k best rows of each key stand, best first; of equal scores the smaller row."""
    order = np.lexsort((row, -score, keys))
    keys = keys[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return order[np.arange(len(keys)) - np.repeat(start, np.diff(np.append(start, len(keys)))) < k]


class Anchors:
    """A block of anchors with the score ranges that they search, and the best rows found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, least: np.ndarray, most: np.ndarray, same_label: bool, k: int):
        self.ids, self.vectors, self.labels, self.most, self.same_label, self.k = ids, vectors, labels, most, same_label, k
        self.least = least.copy()  # rises to the k-th best score
        self.length = np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.direction = vectors / np.maximum(self.length, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(self.direction), axis=1)[:, :FOCUS]
        self.place, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def search(self, rows: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
        """Look through one bucket."""
        width = max(vectors.shape[1], self.vectors.shape[1])
        mine, vectors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (self.vectors, vectors))
        length = np.sqrt((vectors.astype(float) ** 2).sum(1))
        reach = self.length * length.max(initial=0)
        need = self.least.min(1).astype(float)
        active = (need <= reach * (1 + 1e-9)) & (self.least <= self.most).any(1)
        # Sums below these bounds are exact in the faster number formats.
        kind = next((t for t, bits in ((np.float32, 24), (np.float64, 53)) if reach.max(initial=0) * (1 + 1e-9) < 2**bits), np.int64)
        typed = vectors.astype(kind)
        narrow = self._by_focus(active, need / np.maximum(reach, 1e-300), vectors / np.maximum(length, 1e-300)[:, None])
        found = [(np.full(len(near), a), near, (typed[near] @ mine[a].astype(kind)).astype(np.int64)) for a, near in narrow]
        whole_bucket = np.flatnonzero(active)
        for at in range(0, len(whole_bucket), SLICE):
            part = whole_bucket[at:at + SLICE]
            scores = mine[part].astype(kind) @ typed.T
            hit = np.flatnonzero((scores >= self.least[part].min(1)[:, None].astype(kind)) & (scores <= self.most[part].max(1)[:, None].astype(kind)))
            found.append((part[hit // len(rows)], hit % len(rows), scores.ravel()[hit].astype(np.int64)))
        for anchor, near, score in found if len(found) < 2 else [tuple(np.concatenate(x) for x in zip(*found, strict=True))]:
            fits = ((labels[near] == self.labels[anchor]) == self.same_label) & (rows[near] != self.ids[anchor])
            self._keep(anchor[fits], score[fits], rows[near[fits]])

    def _by_focus(self, active: np.ndarray, cosine: np.ndarray, directions: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Rows that the limits at the focus leave for an anchor, where they leave few; those anchors are no longer active."""
        asks = np.flatnonzero(active & (cosine > 0))
        if not len(asks):
            return []
        own = np.take_along_axis(self.direction[asks], self.focus[asks], 1)
        own, angle = np.arccos(np.clip(own, -1, 1)), np.arccos(np.clip(cosine[asks], -1, 1))[:, None]
        low = np.where(own + angle >= np.pi, -1, np.cos(own + angle)) - 1e-9
        high = np.where(own <= angle, 1, np.cos(own - angle)) + 1e-9
        lists = {f: np.argsort(directions[:, f]) for f in np.unique(self.focus[asks]) if f < directions.shape[1]}
        first, last = np.zeros(low.shape, np.int64), np.zeros(low.shape, np.int64)
        for f, order in lists.items():
            at = self.focus[asks] == f
            first[at] = np.searchsorted(directions[order, f], low[at])
            last[at] = np.searchsorted(directions[order, f], high[at], "right")
        out, best = [], np.argmin(last - first, axis=1)
        few = np.flatnonzero((last - first).min(1) <= NARROW * len(directions))
        for i in few:
            a, b = asks[i], best[i]
            near = lists[self.focus[a, b]][first[i, b]:last[i, b]]
            values = directions[near[:, None], self.focus[a]]
            near = near[((values >= low[i]) & (values <= high[i])).all(1)]
            active[a] = False
            if len(near):
                out.append((a, near))
        return out

    def _keep(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        ranges, new = self.least.shape[1], []
        for j in range(ranges):
            fits = (score >= self.least[anchor, j]) & (score <= self.most[anchor, j])
            new.append((anchor[fits] * ranges + j, score[fits], row[fits]))
        place, score, row = (np.concatenate((old, *more)) for old, more in zip((self.place, self.score, self.row), zip(*new, strict=True), strict=True))
        best = first_of_each(place, score, row, self.k)
        self.place, self.score, self.row = place[best], score[best], row[best]
        full = np.flatnonzero(np.bincount(self.place, minlength=self.least.size) == self.k)
        last = np.searchsorted(self.place, full, "right") - 1
        self.least.ravel()[full] = self.score[last]


_FOUND = "part int, place binary, score binary, row binary"


def _search(anchors: dict):
    """Search all rows of a task for a block of anchors; the result is packed, as one row for some anchors."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, first = Anchors(**anchors), True
        for batch in batches:
            rows, labels, vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"])
            for a, b in ((0, FIRST_ROWS), (FIRST_ROWS, len(rows))) if first else ((0, len(rows)),):
                if len(rows[a:b]):
                    block.search(rows[a:b], vectors[a:b], labels[a:b])
            first = False
        step = MERGED * block.least.shape[1]
        edges = np.searchsorted(block.place, np.arange(0, block.least.size + step, step))
        parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), *(
            pa.array([pack(x[s]) for _, s in parts], pa.binary()) for x in (block.place, block.score, block.row))], ["part", "place", "score", "row"])
    return of


def _merge(ids: np.ndarray, ranges: int, k: int):
    def of(group: pa.Table) -> pa.Table:
        place, score, row = (unpack_all(group[c]) for c in ("place", "score", "row"))
        best = first_of_each(place, score, row, k)
        place, score, row = place[best], score[best], row[best]
        start = np.searchsorted(place, place)
        return pa.table({"anchor_id": ids[place // ranges], "range": pa.array(place % ranges + 1, pa.int32()),
                         "rank": pa.array(np.arange(len(place)) - start + 1, pa.int32()), "row_id": row, "score": score})
    return of


def _best(rows: DataFrame, anchors: DataFrame, ranges: int, k: int, same_label: bool, name: str) -> DataFrame:
    """For each anchor and score range (`least` and `most`, arrays of that length) the k best rows of its label, or of other labels."""
    out = None
    for (block,) in anchors.select("block").distinct().orderBy("block").collect():
        held = anchors.where(F.col("block") == block).toArrow()
        ids = held["vec_id"].to_numpy()
        asked = {"ids": ids, "vectors": matrix(held["vector"]), "labels": held["label"].to_numpy(), "least": matrix(held["least"], ranges),
                 "most": matrix(held["most"], ranges), "same_label": same_label, "k": k}
        found = (rows.mapInArrow(_search(asked), _FOUND).groupBy("part")
                 .applyInArrow(_merge(ids, ranges, k), "anchor_id long, range int, rank int, row_id long, score long"))
        found = cut_lineage(found, name)
        out = found if out is None else out.unionByName(found)
    return out


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score `least` to `most` percent of the positive.

    `vectors` has vec_id, embedding and label. Components are scaled to whole numbers
    and a row's score is its inner product with the anchor. Higher scores come first, of ties the
    smaller vec_id. An anchor's positives are its first `positives` other rows of the same label.
    Rows take part that have a vec_id, a label and a vector of finite components.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. A positive without negatives in its range gives no rows, nor does one
    with a negative score. Vectors of fewer components are followed by zeros. Rows that
    share a vec_id are rows of their own but never serve each other; as anchors the
    first of them, by label and vector, asks for all. An empty table gives no rows.
    """
    data = cut_lineage(vectors.where(complete(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
                       .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole(F.col("embedding")).alias("vector"),
                               is_anchor.alias("is_anchor")), "vectors")
    # Equal rows have equal scores, so only those of smallest vec_id can be among the first; one more, as an anchor isn't its own positive.
    equal = F.row_number().over(Window.partitionBy("vector", "label").orderBy("vec_id"))
    length, parts = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(data.withColumn("_n", equal).where(F.col("_n") <= max(positives + 1, negatives)).select("vec_id", "label", "vector")
                       .withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id"), "rows-by-length")
    anchors = data.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    anchors = cut_lineage(anchors.withColumn("block", block), "anchors")
    found = _best(rows, anchors.withColumn("least", F.array(F.lit(-_FAR))).withColumn("most", F.array(F.lit(_FAR))), 1, positives, True, "positives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if found is None:
        return vectors.sparkSession.createDataFrame([], columns)
    found = found.select(F.col("anchor_id"), F.col("rank").alias("range"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    by_rank = F.array_sort(F.collect_list(F.struct("range", "positive_score")))
    missing = F.array_repeat(F.lit(_FAR), positives)  # an anchor with fewer positives searches no further range
    ranges = found.groupBy("anchor_id").agg(by_rank.alias("p")).select(
        F.col("anchor_id").alias("vec_id"),
        F.slice(F.concat(F.transform("p", lambda p: F.ceil(p["positive_score"] * least / 100)), missing), 1, positives).alias("least"),
        F.transform("p", lambda p: F.floor(p["positive_score"] * most / 100)).alias("most"))
    hard = _best(rows, anchors.join(ranges, "vec_id"), positives, negatives, False, "negatives")
    if hard is None:
        return vectors.sparkSession.createDataFrame([], columns)
    return found.join(hard, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
