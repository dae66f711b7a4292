"""BK-trees over 64-bit fingerprints, many at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Pairs of a query and a print of its bucket that are looked at together, at most (or one query's).
PAIRS = 2_000_000


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of n nodes that each can reach over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


class BKTrees:
    """One tree for each bucket. A child hangs below its parent at their Hamming distance."""

    def __init__(self, bucket: np.ndarray, prints: np.ndarray):
        self.prints, n = prints, len(prints)
        self.upto = np.cumsum(np.bincount(bucket, minlength=1)[bucket])  # prints that could be met up to each query
        edge = np.full(n, -1)  # parent * 65 + distance
        group, rest = bucket.astype(np.int64), np.arange(n)
        self.root = np.zeros(0, np.int64)
        while len(rest):
            _, first, which = np.unique(group, return_index=True, return_inverse=True)
            if not len(self.root):
                self.root = rest[first][which]
            node = rest[first][which]  # the first of each group becomes its node, the rest go below it
            below = rest != node
            rest, node = rest[below], node[below]
            group = node * 65 + np.bitwise_count(prints[rest] ^ prints[node]).astype(np.int64)
            edge[rest] = group
        # The node of a group is its first, so it alone keeps the edge that the group had when it became one.
        self.children = np.argsort(edge, kind="stable")
        self.edges = edge[self.children]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs within the radius of each other in a bucket, in parts of bounded size, found by following only edges within it."""
        for query in np.split(np.arange(len(self.prints)), np.flatnonzero(np.diff(self.upto // PAIRS)) + 1):
            node = self.root[query]
            while len(query):
                far = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
                near = (far <= radius) & (query < node)
                yield query[near], node[near]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(far - radius, 0))
                many = np.searchsorted(self.edges, node * 65 + np.minimum(far + radius, 64), "right") - low
                query = np.repeat(query, many)
                node = self.children[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(query))]

    def components(self, radius: int) -> np.ndarray:
        """The smallest print that each can reach over links. Links are merged as they are found, and never all held."""
        root, held, size = np.arange(len(self.prints)), [], 0
        for a, b in self.links(radius):
            a, b = root[a], root[b]
            new = a != b
            held.append((a[new], b[new]))
            size += int(new.sum())
            if size > PAIRS:
                root, held, size = components(len(root), *map(np.concatenate, zip(*held, strict=True)))[root], [], 0
        return components(len(root), *map(np.concatenate, zip(*held, strict=True)))[root] if held else root
