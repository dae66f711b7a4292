"""Compact sorted levels on disk, and a trie of word pairs made of them."""

from __future__ import annotations

import os

import numpy as np

BLOCK = 1 << 16


class Monotone:
    """Numbers in ascending order in Elias-Fano form, in a memory-mapped file.

    The low bits of each number are stored as they are; the high bits as the gaps
    between them, one bit for each number and one for each step. Blocks decode
    alone, so a search holds one block at a time.
    """

    def __init__(self, path: str, values: np.ndarray):
        self.size, values = len(values), values.astype(np.uint64)
        most = int(values[-1]) if self.size else 0
        self.low_bits = max(0, (most // max(self.size, 1)).bit_length() - 1)
        with open(path, "wb") as out:
            self.blocks = []  # first number, and where its low and high bits begin
            for a in range(0, self.size, BLOCK):
                part = values[a:a + BLOCK]
                high = (part >> np.uint64(self.low_bits)).astype(np.int64)
                gaps = np.zeros(int(high[-1] - high[0]) + len(part), np.uint8)
                gaps[high - high[0] + np.arange(len(part))] = 1
                low = ((part[:, None] >> np.arange(self.low_bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
                self.blocks.append((int(part[0]), int(high[0]), out.tell(), out.tell() + -(-low.size // 8)))
                out.write(np.packbits(low).tobytes()), out.write(np.packbits(gaps).tobytes())
            end = out.tell()
        self.firsts = np.array([b[0] for b in self.blocks], np.uint64)
        self.ends = [*(b[2] for b in self.blocks[1:]), end]
        self.bytes = np.memmap(path, np.uint8, "r") if end else np.zeros(0, np.uint8)

    def block(self, i: int) -> np.ndarray:
        """Decode one block."""
        _, high, low_at, gaps_at = self.blocks[i]
        n = min(BLOCK, self.size - i * BLOCK)
        low = np.unpackbits(self.bytes[low_at:gaps_at], count=n * self.low_bits).reshape(n, self.low_bits)
        high = np.flatnonzero(np.unpackbits(self.bytes[gaps_at:self.ends[i]]))[:n] - np.arange(n) + high
        value = high.astype(np.uint64) << np.uint64(self.low_bits)
        for bit in range(self.low_bits):
            value |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return value

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the first number that is not below each of `wanted`, which ascend."""
        wanted = wanted.astype(np.uint64)
        place, value = np.full(len(wanted), self.size), np.zeros(len(wanted), np.uint64)
        cuts = np.searchsorted(wanted, self.firsts[1:], "right") if self.size else []
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(wanted)], strict=True) if self.size else ()):
            if b > a:
                numbers = self.block(i)
                at = np.searchsorted(numbers, wanted[a:b])
                inside = at < len(numbers)
                place[a:b] = i * BLOCK + at
                value[a:b][inside] = numbers[at[inside]]
                if not inside.all() and i + 1 < len(self.blocks):
                    value[a:b][~inside] = self.firsts[i + 1]
        return place, value

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ascending places."""
        out = np.empty(len(places), np.uint64)
        cuts = np.searchsorted(places, np.arange(len(self.blocks) + 1) * BLOCK)
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if b > a:
                out[a:b] = self.block(i)[places[a:b] - i * BLOCK]
        return out


class PairTrie:
    """A trie of contexts and the words after them, with a quantised log probability for each pair.

    A context points to its first successor; the next context's pointer ends the
    range. Successors are stored relative to their context: each range is lifted
    over the one before, so that the whole level ascends.
    """

    LEVELS = 4095

    def __init__(self, folder: str, context: np.ndarray, word: np.ndarray, log_probability: np.ndarray):
        new = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1]))) if len(context) else np.zeros(0, np.int64)
        self.reach = int(word.max()) + 1 if len(word) else 1
        self.contexts = Monotone(os.path.join(folder, "contexts"), context[new])
        self.pointers = Monotone(os.path.join(folder, "pointers"), np.append(new, len(context)))
        lift = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(context))))
        self.words = Monotone(os.path.join(folder, "words"), lift * self.reach + word)
        self.least = float(log_probability.min()) if len(word) else 0.0
        self.step = max((float(log_probability.max()) - self.least) / self.LEVELS, 1e-12) if len(word) else 1.0
        codes = np.round((log_probability - self.least) / self.step).astype(np.uint16)
        codes.tofile(os.path.join(folder, "codes"))
        self.codes = np.memmap(os.path.join(folder, "codes"), np.uint16, "r") if len(codes) else codes

    def log_probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of pairs in ascending order; nan where the trie has none."""
        out = np.full(len(context), np.nan)
        place, value = self.contexts.successor(context)
        known = np.flatnonzero((place < self.contexts.size) & (value == context.astype(np.uint64)) & (word < self.reach))
        wanted = (place[known] * self.reach + word[known]).astype(np.uint64)
        at, value = self.words.successor(wanted)
        found = (at < self.pointers.at(place[known] + 1).astype(np.int64)) & (value == wanted)
        out[known[found]] = self.codes[at[found]] * self.step + self.least
        return out
