"""Clusters around centroids, by Lloyd's rounds with Shallot's search.

Each vector remembers its centroid, the second nearest, and a bound that no other
centroid was nearer than. While its own centroid is nearer than that bound, less
what centroids have moved since, it stays where it is without a search. Otherwise
the search starts from the closer of the two remembered centroids and goes through
that one's neighbours from near to far. By the triangle inequality it ends at the
sum of the distances to the start and to the second nearest found so far, so each
better centroid shrinks the ball that is left. Distances are compared as whole numbers.

Vectors and what they remember stay in a table in the shared folder, written once a
round. The driver sees the sums of each cluster alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.vectors import complete, matrix, whole
from jobpulse.plans.materialize import cut_lineage

#: Room for rounding in bounds, which are kept as floating-point numbers.
_ROOM = 1 + 1e-9
_STATE = "vec_id long, vector array<bigint>, cluster int, second int, others double, distance long"


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    difference = vectors - centroids
    return np.einsum("ij,ij->i", difference, difference)


def nearest_two(vectors: np.ndarray, centroids: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nearest and second nearest centroid of each vector, and their squared distances; of ties the smaller number.

    `one` and `two` are different guesses for each vector.
    """
    d_one, d_two = _squared(vectors, centroids[one]), _squared(vectors, centroids[two])
    swap = (d_two < d_one) | ((d_two == d_one) & (two < one))
    one, two, d_one, d_two = np.where(swap, two, one), np.where(swap, one, two), np.where(swap, d_two, d_one), np.where(swap, d_one, d_two)
    start, from_start, guess = one.copy(), np.sqrt(d_one.astype(float)), two.copy()
    gaps = np.sqrt(np.stack([_squared(centroids, c) for c in centroids]).astype(float))
    gaps[np.diag_indices(len(gaps))] = -1  # each centroid is the first of its own neighbours
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    left = np.arange(len(vectors))
    for step in range(1, len(centroids)):
        near = neighbours[start[left], step]
        left = left[gaps[start[left], near] <= (from_start[left] + np.sqrt(d_two[left].astype(float))) * _ROOM]
        if not len(left):
            break
        at = left[neighbours[start[left], step] != guess[left]]
        near = neighbours[start[at], step]
        d = _squared(vectors[at], centroids[near])
        first = (d < d_one[at]) | ((d == d_one[at]) & (near < one[at]))
        second = ~first & ((d < d_two[at]) | ((d == d_two[at]) & (near < two[at])))
        a, b = at[first], at[second]
        two[a], d_two[a], one[a], d_one[a] = one[a], d_one[a], near[first], d[first]
        two[b], d_two[b] = near[second], d[second]
    return one, two, d_one, d_two


def _assign(centroids: np.ndarray, moved: np.ndarray):
    """Give each vector its nearest centroid; `moved` is how far each one went since the last round."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"])
            cluster, second, others = (batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "second", "others"))
            distance = _squared(vectors, centroids[cluster])
            others -= moved.max() * _ROOM
            if len(centroids) > 1:
                search = np.flatnonzero(np.sqrt(distance.astype(float)) * _ROOM >= others)
                cluster[search], second[search], distance[search], beyond = nearest_two(vectors[search], centroids, cluster[search], second[search])
                others[search] = np.sqrt(beyond.astype(float)) / _ROOM
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(cluster, pa.int32()), pa.array(second, pa.int32()),
                                              pa.array(others), pa.array(distance)], ["vec_id", "vector", "cluster", "second", "others", "distance"])
    return of


def _means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster, rounded down; an empty cluster keeps its centroid."""
    sums = assigned.groupBy("cluster").agg(F.count("*").alias("n"), *[F.sum(F.col("vector")[i]) for i in range(centroids.shape[1])])
    out = centroids.copy()
    for cluster, n, *total in sums.collect():
        out[cluster] = [t // n for t in total]
    return out


def centroid_clusters(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: str = "0") -> DataFrame:
    """Cluster the vectors of (vec_id, embedding), as whole numbers, in `rounds` rounds.

    Vectors take part that have `width` components, all of them finite. The first centroids
    are the k vectors with the smallest SHA-256 of seed, colon and vec_id; a missing
    vec_id counts as empty text, and of rows that share a vec_id the smaller vector goes first.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all), and centroid (the final one's components), one
    row per vector that takes part. With fewer than k vectors each is a centroid, and an
    empty table gives no rows. Components are whole numbers after scaling; their squared
    distances must fit in 63 bits.
    """
    usable = vectors.where(complete(F.col("embedding")) & (F.size("embedding") == width))
    data = cut_lineage(usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole(F.col("embedding")).alias("vector")), "vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = data.orderBy(rank, "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), width)
    state = data.select("vec_id", "vector", F.lit(0).alias("cluster"), F.lit(1).alias("second"), F.lit(0.0).alias("others"), F.lit(0).cast("long").alias("distance"))
    moved = np.zeros(max(1, len(first)))
    for left in reversed(range(rounds + 1)):
        state = cut_lineage(state.mapInArrow(_assign(centroids, moved), _STATE), "clusters")
        if left and len(first):
            before, centroids = centroids, _means(state, centroids)
            moved = np.sqrt(_squared(centroids, before).astype(float))
    inertia = {r["cluster"]: r["inertia"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = state.sparkSession.createDataFrame(
        [(c, int(i), int(sum(inertia.values())), centroids[c].tolist()) for c, i in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<bigint>")
    return state.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
