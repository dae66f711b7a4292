import tempfile
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from jobpulse.llm import bk_tree
from jobpulse.llm.bk_tree import BKTrees
from jobpulse.llm.elias_fano import Monotone, PairTrie
from jobpulse.llm.suffix_array import common_prefixes, suffix_array


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=40))
def test_suffix_array(symbols):
    text = [*symbols, 0]
    order = suffix_array(np.array(text)).tolist()
    assert order == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(np.array(text), np.array(order))
    for a, b in zip(order, order[1:]):
        n = 0
        while text[a + n] == text[b + n] > 1:
            n += 1
        assert shared[b] == n


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 1 << 45), min_size=1, max_size=300))
def test_successors(values):
    values = np.sort(np.array(values))
    wanted = np.unique(np.concatenate((values, values + 1, [0])))
    with tempfile.TemporaryDirectory() as folder:
        place, value = Monotone(f"{folder}/x", values).successor(wanted)
    assert (place == np.searchsorted(values, wanted)).all()
    assert (value[place < len(values)] == values[place[place < len(values)]]).all()


def test_pair_trie():
    r = np.random.default_rng(1)
    pairs = np.unique(r.integers(0, 400, (90_000, 2)), axis=0)
    known = r.random(len(pairs)) < 0.9
    score = -r.random(len(pairs)) * 8
    with tempfile.TemporaryDirectory() as folder:
        got = PairTrie(folder, *pairs[known].T, score[known]).log_probabilities(*pairs.T)
    assert np.isnan(got[~known]).all() and np.abs(got[known] - score[known]).max() < 2e-3


def test_bk_trees_find_all_links():
    r = np.random.default_rng(1)
    prints = np.unique(r.integers(0, 2**63, 20).astype(np.uint64)[r.integers(0, 20, 600)] ^ (np.uint64(1) << r.integers(0, 60, 600).astype(np.uint64)) ^ (np.uint64(1) << r.integers(0, 60, 600).astype(np.uint64)))
    bucket = r.integers(0, 3, len(prints))
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (bucket[:, None] == bucket) & (np.arange(len(prints))[:, None] < np.arange(len(prints)))
    trees = BKTrees(bucket, prints)
    found = [pair for a, b in trees.links(4) for pair in zip(a, b)]
    assert len(found) == len(set(found)) and set(found) == set(zip(*np.nonzero(near)))
    root = np.arange(len(prints))
    for _ in prints:
        root = np.array([min(root[i], *root[near[i] | near[:, i]], root[i]) for i in range(len(root))])
    assert (trees.components(4) == root).all()


def test_many_close_prints_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(bk_tree, "PAIRS", 100_000)
    bits = np.array([(1 << a) | (1 << b) for a in range(64) for b in range(a)], np.uint64)  # any two differ in at most 4 bits
    prints = np.concatenate((bits, ~bits))
    bucket = np.repeat([0, 1], len(bits))
    tracemalloc.start()
    root = BKTrees(bucket, prints).components(4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert root.tolist() == [0] * len(bits) + [len(bits)] * len(bits) and peak < 20_000_000
