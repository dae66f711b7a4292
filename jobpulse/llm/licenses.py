"""License notices in documents, by an exact set-similarity join.

Documents are cut into blocks of words that overlap by half, and every block is
found that contains at least a given share of a template's words. Tokens are
ordered by how often they occur in the whole corpus, rarest first. A block that
shares enough tokens with a template must share one of its rarest few (the
prefix), must be long enough, and must have enough tokens left after the first
shared one (the position); only blocks that pass all three are compared in full.

A phrase is a template that must be contained whole; its words are then checked
to stand in order. Templates are a fixed list, so they travel with the task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.text import ALNUM, LOWER, hashes_of, span_hashes, text_slices, word_bounds

#: Words that name a license when they stand together, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual wording of license notices, and the label of each.
NOTICES = {
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "licensed under cc by nc 4 0": "creative-commons",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "creative-commons",
}

FOUND = "struct<words:bigint,matches:array<struct<label:string,start:int,words:int,share:double,phrase:boolean>>>"


@dataclass
class Templates:
    """Templates as sets of tokens, numbered by how rare they are in the corpus."""

    phrases: dict[str, str]
    notices: dict[str, str]
    threshold: float
    frequencies: dict[str, int]

    def __post_init__(self) -> None:
        texts = [*self.phrases, *self.notices]
        self.labels = [*self.phrases.values(), *self.notices.values()]
        self.tokens = sorted({t for x in texts for t in x.split()}, key=lambda t: (self.frequencies.get(t, 0), t))
        rank = {t: i for i, t in enumerate(self.tokens)}
        self.order = [np.array([rank[t] for t in x.split()]) for x in self.phrases]
        self.sets = [np.array(sorted({rank[t] for t in x.split()})) for x in texts]
        self.needed = np.array([len(s) if i < len(self.phrases) else int(np.ceil(self.threshold * len(s) - 1e-9)) for i, s in enumerate(self.sets)])
        self.member = np.zeros((len(texts), len(self.tokens)), np.int64)
        self.prefix = []  # for each token, the templates whose prefix has it, and its place there
        for i, s in enumerate(self.sets):
            self.member[i, s] = 1
            self.prefix += [(token, i, at) for at, token in enumerate(s[:len(s) - self.needed[i] + 1])]
        self.stride = max(len(x.split()) for x in texts)
        hashes = hashes_of(self.tokens)
        self.by_hash = np.argsort(hashes)
        self.hashes = hashes[self.by_hash]

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word among the templates' tokens, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.by_hash[at], -1)

    def joined(self, block: np.ndarray, token: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join blocks with templates: (block, template, shared tokens) of all pairs that share enough.

        `block` and `token` are the different pairs, in order; `size` has the words of each block.
        """
        first = np.searchsorted(block, np.arange(len(size) + 1))
        pairs = []
        for rare, template, place in self.prefix:
            at = np.flatnonzero(token == rare)
            after = first[block[at] + 1] - at  # tokens of the block from this one on
            fits = (size[block[at]] >= self.needed[template]) & (np.minimum(after, len(self.sets[template]) - place) + place >= self.needed[template])
            pairs.append(np.column_stack((block[at][fits], np.full(fits.sum(), template))))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        many = np.diff(first)[pairs[:, 0]]
        which = np.repeat(np.arange(len(pairs)), many)
        at = np.repeat(first[pairs[:, 0]], many) + np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)
        shared = np.bincount(which, self.member[pairs[which, 1], token[at]], len(pairs)).astype(np.int64)
        enough = shared >= self.needed[pairs[:, 1]]
        return pairs[enough, 0], pairs[enough, 1], shared[enough]

    def find(self, column: pa.Array) -> pa.Array:
        """Words and matches of each text."""
        words, counts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 5))]
        for _, _, data, offsets in text_slices(column):
            data = LOWER[data]
            starts, ends, first = word_bounds(data, offsets, ALNUM)
            n = np.diff(first)
            doc = np.repeat(np.arange(len(n)), n)
            rank = self.ranks(span_hashes(data, starts, ends))
            # Half a block is a stride; a block is a half and the next one.
            halves = np.maximum(1, -(-n // self.stride))
            half0 = np.cumsum(halves) - halves
            known = np.flatnonzero(rank >= 0)
            within = known - first[doc[known]]
            half = half0[doc[known]] + within // self.stride
            both = np.concatenate((half, (half - 1)[within >= self.stride]))
            tokens = np.unique(both * len(self.tokens) + np.concatenate((rank[known], rank[known][within >= self.stride])))
            of_half = np.repeat(np.arange(len(n)), halves)
            begin = (np.arange(len(of_half)) - half0[of_half]) * self.stride
            size = np.minimum(2 * self.stride, n[of_half] - begin)
            block, template, shared = self.joined(tokens // len(self.tokens), tokens % len(self.tokens), size)
            rows = []
            for i, order in enumerate(self.order):
                # A phrase belongs to the block in whose first half it starts.
                own = np.zeros(len(of_half), bool)
                own[block[template == i]] = True
                at = known[(rank[known] == order[0]) & own[half]]
                at = at[at + len(order) <= first[doc[at] + 1]]
                for j, token in enumerate(order):
                    at = at[rank[at + j] == token]
                rows.append(np.column_stack((doc[at], np.full(len(at), i), at - first[doc[at]], np.full(len(at), len(order)), np.ones(len(at)))))
            notice = template >= len(self.order)
            b, t = block[notice], template[notice]
            rows.append(np.column_stack((of_half[b], t, begin[b], size[b], shared[notice] / self.member.sum(1)[t])))
            rows = np.concatenate(rows)
            rows = rows[np.lexsort((rows[:, 1], rows[:, 2], rows[:, 0]))]
            words.append(n), found.append(rows), counts.append(np.bincount(rows[:, 0].astype(np.int64), minlength=len(n)))
        rows, which = np.concatenate(found), np.concatenate(found)[:, 1].astype(np.int64)
        matches = pa.StructArray.from_arrays([
            pa.array([self.labels[i] for i in which], pa.string()), pa.array(rows[:, 2].astype(np.int32)), pa.array(rows[:, 3].astype(np.int32)),
            pa.array(rows[:, 4]), pa.array(which < len(self.order))], ["label", "start", "words", "share", "phrase"])
        upto = np.concatenate(([0], np.cumsum(np.concatenate(counts)))).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(words), pa.int64()), pa.ListArray.from_arrays(upto, matches)], ["words", "matches"])

    def count(self, column: pa.Array) -> np.ndarray:
        """How often each token occurs in a column."""
        total = np.zeros(len(self.tokens), np.int64)
        for _, _, data, offsets in text_slices(column):
            data = LOWER[data]
            rank = self.ranks(span_hashes(data, *word_bounds(data, offsets, ALNUM)[:2]))
            total += np.bincount(rank[rank >= 0], minlength=len(total))
        return total


def corpus_frequencies(docs: DataFrame, templates: Templates) -> dict[str, int]:
    """How often each token of the templates occurs in all texts."""
    def counted(batches):
        total = sum((templates.count(b.column(0)) for b in batches), np.zeros(len(templates.tokens), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(templates.tokens), pa.array(total)], ["token", "times"])

    rows = docs.select("text").mapInArrow(counted, "token string, times long").groupBy("token").agg(F.sum("times").alias("times"))
    return {r["token"]: r["times"] for r in rows.collect()}


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Add `words` and `matches` to every row of `docs`.

    A match has its label, first word, number of words, the share of the
    template's different tokens that it contains, and whether it is a phrase.
    Phrases match at each place where their words stand together; a notice matches
    in each block that contains at least `threshold` of it, twice where blocks
    overlap. Null and empty texts have no words. Columns of `docs` with these names are replaced.
    """
    frequencies = corpus_frequencies(docs, Templates(phrases, notices, threshold, {}))
    templates = Templates(phrases, notices, threshold, frequencies)

    def of(column: pa.Array) -> pa.Array:
        return templates.find(column)

    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    found = docs.withColumn("_found", F.arrow_udf(of, FOUND)("text"))
    return found.withColumns({"words": F.col("_found.words"), "matches": F.col("_found.matches")}).drop("_found")
