"""Clusters and hard negatives of vectors, against plain versions that compare every pair. All vectors are made up."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobpulse.llm.clusters import centroid_clusters, nearest_two
from jobpulse.llm.hard_negatives import Anchors, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def _rows(n, width, seed, spread=0.1):
    """Vectors around a few centres, with copies among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width))
    x = (centres[rng.integers(0, 5, n)] + spread * rng.normal(size=(n, width))).astype(np.float32)
    x[n // 2:n // 2 + n // 5] = x[0]
    return [(i * 3, x[i].tolist(), int(rng.integers(0, 3))) for i in range(n)]


ODD = [(9_001, None, 1), (9_002, [1.0, None, 0.0], 1), (9_003, [1.0, math.nan, 0.0], 1), (9_004, [math.inf, 0.0, 0.0], 1), (9_005, [], 1)]


def _plain_clusters(rows, k, rounds, width):
    used = [(i, v) for i, v, _ in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    ids, x = [i for i, _ in used], np.array([[math.floor(256 * c) for c in v] for _, v in used]).reshape(-1, width)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"s:{ids[i]}".encode()).hexdigest())
    centres = x[order[:k]].copy()
    for left in reversed(range(rounds + 1)):
        d = ((x[:, None] - centres) ** 2).sum(2)
        near = d.argmin(1)
        for c in range(len(centres)) if left else ():
            if (near == c).any():
                centres[c] = x[near == c].sum(0) // (near == c).sum()
    d = d.min(1)
    return {(i, int(c), int(e), int(d[near == c].sum()), int(d.sum()), tuple(centres[c].tolist())) for i, c, e in zip(ids, near, d, strict=True)}


@pytest.mark.parametrize("n,k", [(400, 12), (400, 1), (3, 12)])
def test_clusters_equal_plain_rounds(spark, n, k):
    rows = _rows(n, 3, 5, 0.6) + ODD
    found = centroid_clusters(spark.createDataFrame(rows, SCHEMA), k=k, rounds=4, width=3, seed="s").collect()
    assert len(found) == n
    assert {(r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, tuple(r.centroid)) for r in found} == _plain_clusters(rows, k, 4, 3)


def test_search_finds_the_two_nearest_from_any_guess():
    rng = np.random.default_rng(2)
    x, centres = rng.integers(-9, 9, (500, 2)), rng.integers(-9, 9, (30, 2))
    one = rng.integers(0, 30, 500)
    found = nearest_two(x, centres, one, (one + rng.integers(1, 30, 500)) % 30)
    d = ((x[:, None] - centres) ** 2).sum(2)
    assert (found[0] == d.argmin(1)).all() and (found[2] == np.sort(d, 1)[:, 0]).all() and (found[3] == np.sort(d, 1)[:, 1]).all()


def _plain_negatives(rows):
    used = [(i, [math.floor(256 * c) for c in v], l) for i, v, l in rows if v is not None and l is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, v, label in used:
        if a % 4:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, l) for i, w, l in used if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fit = [r for r in scored if r[2] != label and -50 * s <= -100 * r[0] <= -95 * s][:3]
            out |= {(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(fit)}
    return out


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_negatives_equal_all_pairs(spark, spread):
    rows = [*_rows(900, 3, 8, spread), *ODD[:4], (9_006, [0.5, 0.5, 0.5], None), (9_008, [0.0, 0.0, 0.0], 2)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0).collect()
    want = _plain_negatives(rows)
    assert len(found) == len(want) > 100
    assert {tuple(r) for r in found} == want


def test_limits_at_the_focus_keep_every_row_that_scores_enough():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(3000, 4))
    rows = np.floor(256 * rows / np.linalg.norm(rows, axis=1)[:, None]).astype(np.int64)
    block = Anchors(np.arange(50), rows[:50], np.zeros(50, np.int64), np.full((50, 1), 65_000), np.full((50, 1), 2**40), True, len(rows))
    lists = block._by_focus(np.ones(50, bool), np.full(50, 0.995), rows / np.linalg.norm(rows, axis=1)[:, None])
    assert len(lists) > 25  # for these anchors the lists choose the rows
    block.search(np.arange(100, 3100), rows, np.zeros(len(rows), np.int64))
    want = {(a, 100 + r, s) for a in range(50) for r, s in enumerate(rows[a] @ rows.T) if s >= 65_000}
    assert set(zip(block.place, block.row, block.score, strict=True)) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert centroid_clusters(none).collect() == [] and hard_negatives(none, F.col("vec_id") % 4 == 0).collect() == []
    one = spark.createDataFrame([(4, [1.0, 0.0], 1)], SCHEMA)
    assert hard_negatives(one, F.col("vec_id") % 4 == 0).collect() == []
