"""An FM-index over a sequence of symbols, for counting and locating many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLED = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by doubled prefixes. A 0 ends a stretch: each is a symbol of its own, below all others."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() - 1 + symbols).astype(np.int64)
    span = 1
    while True:
        follows = np.zeros(len(rank), np.int64)
        follows[:-span or None] = rank[span:] + 1 if span < len(rank) else 0
        key = (rank << 32) | follows
        order = np.argsort(key)
        steps = np.concatenate(([0], np.diff(key[order]) != 0))
        rank = np.empty(len(rank), np.int64)
        rank[order] = np.cumsum(steps)
        if steps.sum() == len(rank) - 1 or span >= len(rank):
            return order
        span *= 2


class FMIndex:
    """Index of stretches of symbols from 1 up, each ended by a 0; the first symbol is a 0 too."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        last = symbols[order - 1]
        self.below = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))))
        # A suffix that begins a stretch is always sampled, so no walk leaves its stretch.
        self.sampled = (order % SAMPLED == 0) | (last == 0)
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.last, self.levels = last, []
        for bit in reversed(range(int(alphabet).bit_length())):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), len(last) - int(ones.sum())))
            last = np.concatenate((last[ones == 0], last[ones == 1]))

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a place of the transformed text: one level of the wavelet tree for each bit."""
        first = np.zeros(len(symbol), np.int64)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            before = np.where(one, zeros + ones[before], before - ones[before])
            first = np.where(one, zeros + ones[first], first - ones[first])
        return before - first

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase (a row of symbols), found from its last symbol back."""
        low, high = self.below[phrases[:, -1]], self.below[phrases[:, -1] + 1]
        for column in phrases[:, -2::-1].T:
            some = np.flatnonzero(high > low)
            low[some], high[some] = (self.below[column[some]] + self.rank(column[some], x[some]) for x in (low, high))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the text of suffixes: each walks back to the next sampled one."""
        found, steps, open_ = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            here = self.sampled[rows]
            found[open_[here]] = self.samples[self.sample_rank[rows[here]]] + steps
            open_, rows, steps = open_[~here], rows[~here], steps + 1
            rows = self.below[self.last[rows]] + self.rank(self.last[rows], rows)
        return found
