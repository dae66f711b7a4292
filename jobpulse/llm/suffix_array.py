"""Suffix arrays by induced sorting, with permuted common prefixes, in numpy."""

from __future__ import annotations

import numpy as np

from jobpulse.llm.fm_index import suffix_order


def _places(symbols: np.ndarray, next_place: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal suffixes to the next free places of their buckets in order: (order, places); moves the places on."""
    order, counts = np.argsort(symbols, kind="stable"), np.bincount(symbols, minlength=len(next_place))
    places = (next_place - step * (np.cumsum(counts) - counts))[symbols[order]] + step * np.arange(len(order))
    next_place += step * counts
    return order, places


def _induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the sorted leftmost-smaller ones in `seeds`, a bucket of first symbols at a time.

    Suffixes that are larger than their successor are induced from below, the
    smaller ones then from above. Within a bucket, only repeats of its own symbol wait for one another.
    """
    array, count = np.full(len(text), -1, np.int32), len(bounds) - 1
    firsts = np.searchsorted(text[seeds], np.arange(count + 1))
    heads = bounds[:-1].copy()
    for symbol in range(count):
        done = bounds[symbol]
        while True:
            now, done = array[done:heads[symbol]], heads[symbol]
            seeded = not len(now)
            now = (seeds[firsts[symbol]:firsts[symbol + 1]] if seeded else now) - 1
            now = now[(now >= 0) & ~smaller[now]]
            if len(now):
                order, places = _places(text[now], heads, 1)
                array[places] = now[order]
            if seeded:
                break
    array[0] = len(text) - 1
    larger_end, tails = heads, bounds[1:] - 1
    for symbol in reversed(range(count)):
        done = bounds[symbol + 1] - 1
        while True:
            now, done = array[tails[symbol] + 1:done + 1][::-1], tails[symbol]
            last = not len(now)
            now = (array[bounds[symbol]:larger_end[symbol]][::-1] if last else now) - 1
            now = now[(now >= 0) & smaller[now]]
            if len(now):
                order, places = _places(text[now], tails, -1)
                array[places] = now[order]
            if last:
                break
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of symbols up to 65,535 that end with their only 0.

    The text of names that the recursion sorts has a large alphabet, for which
    passes over buckets don't pay in numpy; it is ordered by doubling its ranks.
    """
    n = len(text)
    if n < 3:
        return np.arange(n)[::-1]
    text = text.astype(np.uint16)  # which numpy sorts in linear time
    # A suffix is smaller than the next one if the first differing symbol after it is larger.
    change = np.flatnonzero(text[1:] != text[:-1])
    at = np.searchsorted(change, np.arange(n - 1))
    smaller = np.ones(n, bool)
    smaller[:-1] = text[change[at]] < text[change[at] + 1]
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    bounds = np.concatenate(([0], np.cumsum(np.bincount(text))))
    array = _induced(text, smaller, seeds[np.argsort(text[seeds], kind="stable")], bounds)
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    ordered = array[is_seed[array]]
    # Name the substrings from each seed to the next; equal neighbours share a name.
    length = np.zeros(n, np.int64)
    length[seeds] = np.diff(np.append(seeds, n - 1)) + 1
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    open_, k = np.flatnonzero(same), 0
    while len(open_):
        equal = text[a[open_] + k] == text[b[open_] + k]
        same[open_[~equal]] = False
        k += 1
        open_ = open_[equal & (length[a[open_]] > k)]
    names = np.zeros(n, np.int64)
    names[ordered] = np.concatenate(([0], np.cumsum(~same)))
    if same.any():
        ordered = seeds[suffix_order(names[seeds])]
    return _induced(text, smaller, ordered, bounds)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """For each place of the text, symbols its suffix shares with the one before it in order.

    The symbols 0 and 1 end a stretch, and none are shared from there on.

    A suffix whose neighbour is preceded by the same symbol shares one symbol
    less than the suffix before it in the text, so only the others are compared.
    """
    before = np.full(len(text), -1)
    before[array[1:]] = array[:-1]
    places = np.arange(len(text))
    direct = (before < 1) | (places == 0) | (text[places - 1] != text[np.maximum(before, 1) - 1]) | (text[places - 1] < 2)
    at = np.flatnonzero(direct)
    shared, open_ = np.zeros(len(at), np.int64), np.flatnonzero(before[at] >= 0)
    k = 0
    while len(open_):
        x = text[at[open_] + k]
        open_ = open_[(x == text[before[at[open_]] + k]) & (x > 1)]
        k += 1
        shared[open_] = k
    last = np.cumsum(direct) - 1
    return np.maximum(shared[last] - (places - at[last]), 0)
