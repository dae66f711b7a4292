"""Find passages of benchmarks in training documents.

Benchmark items are cut into phrases of consecutive words. Each shard of training
text gets an FM-index, all phrases are searched in it backwards, their places are
located and the covered words merge into spans. An index leaves out stretches
that can't hold a phrase: words that no phrase has end a stretch, and a stretch
shorter than the shortest phrase is dropped.

Phrases travel to the shards in blocks of bounded size; a benchmark larger than
one block is searched block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.fm_index import FMIndex
from jobpulse.llm.text import ALNUM, LOWER, span_hashes, text_slices, word_bounds

PHRASE_WORDS = 10
BLOCK_BYTES = 16_000_000
FOUND = "struct<words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


@dataclass
class Phrases:
    """Different phrases of benchmark items, by length, over a vocabulary of word hashes."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    items: dict[int, tuple[np.ndarray, np.ndarray]]
    names: np.ndarray

    @classmethod
    def of(cls, item_ids: list, texts: pa.Array, words: int = PHRASE_WORDS) -> Phrases:
        hashes, owner, first, size = [], [], [], []
        done = 0
        for row, _, data, offsets in text_slices(texts):
            data = LOWER[data]
            starts, ends, at = word_bounds(data, offsets, ALNUM)
            hashes.append(span_hashes(data, starts, ends))
            for item, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                if b > a:
                    begins = np.arange(a, max(a, b - words) + 1) + done
                    first.append(begins), owner.append(np.full(len(begins), row + item)), size.append(np.full(len(begins), min(words, b - a)))
            done += len(starts)
        vocabulary, symbols = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_inverse=True)
        if not first:
            return cls(vocabulary, {}, {}, np.zeros(0, object))
        first, owner, size = map(np.concatenate, (first, owner, size))
        by_length, items = {}, {}
        for n in np.unique(size).tolist():
            own = size == n
            phrases, which = np.unique(symbols[first[own][:, None] + np.arange(n)] + 1, axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            by_length[n] = phrases
            items[n] = np.searchsorted(which.ravel()[order], np.arange(len(phrases) + 1)), owner[own][order]
        return cls(vocabulary, by_length, items, np.array([None if i is None else str(i) for i in item_ids], object))

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary from 1, or 0."""
        seen = np.zeros(1 << 16, bool)
        seen[self.vocabulary & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(seen[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        out = np.zeros(len(hashes), np.int64)
        out[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return out

    def occurrences(self, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
        """First word, length, and (document, item) pairs of all places where a phrase stands within one document."""
        none = np.zeros(0, np.int64)
        if not self.by_length or not len(hashes):
            return none, none, none, none
        symbols = self.symbols(hashes)
        begins = np.flatnonzero((symbols > 0) & np.concatenate(([True], (symbols[:-1] == 0) | (doc[1:] != doc[:-1]))))
        ends = np.flatnonzero((symbols > 0) & np.concatenate(((symbols[1:] == 0) | (doc[1:] != doc[:-1]), [True]))) + 1
        long = ends - begins >= min(self.by_length)
        begins, sizes = begins[long], (ends - begins)[long]
        if not len(begins):
            return none, none, none, none
        # A 0, then each stretch and its 0; `place` is the word at each symbol.
        shift = np.cumsum(sizes + 1) - sizes
        text, place = np.zeros(int((sizes + 1).sum()) + 1, np.int64), np.zeros(int((sizes + 1).sum()) + 1, np.int64)
        into = np.repeat(shift, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place[into] = np.repeat(begins, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        text[into] = symbols[place[into]]
        index, out = FMIndex(text, len(self.vocabulary)), []
        for n, phrases in self.by_length.items():
            low, high = index.search(phrases)
            times = high - low
            which = np.repeat(np.arange(len(phrases)), times)
            at = place[index.locate(np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times))]
            pairs = np.unique(np.column_stack((doc[at], which)), axis=0)
            first, owner = self.items[n]
            many = np.diff(first)[pairs[:, 1]]
            item = owner[np.repeat(first[pairs[:, 1]], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
            out.append((at, np.full(len(at), n), np.repeat(pairs[:, 0], many), item))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    def find(self, column: pa.Array) -> pa.Array:
        """Words, spans of covered words and names of the found items, for each text."""
        words, spans, span_counts, items, item_counts = [], [], [], [], []
        for _, _, data, offsets in text_slices(column):
            data = LOWER[data]
            starts, ends, first = word_bounds(data, offsets, ALNUM)
            n = np.diff(first)
            doc = np.repeat(np.arange(len(n)), n)
            at, size, in_doc, item = self.occurrences(span_hashes(data, starts, ends), doc)
            cover = np.cumsum(np.bincount(at, minlength=len(doc) + 1) - np.bincount(at + size, minlength=len(doc) + 1))[:len(doc)] > 0
            new = np.concatenate(([True], doc[1:] != doc[:-1]))[:len(doc)]
            begin = np.flatnonzero(cover & (new | ~np.concatenate(([False], cover[:-1]))[:len(doc)]))
            end = np.flatnonzero(cover & np.concatenate((new[1:] | ~cover[1:], [True]))[:len(doc)]) + 1
            words.append(n)
            spans.append(np.column_stack((begin, end)) - first[doc[begin]][:, None])
            span_counts.append(np.bincount(doc[begin], minlength=len(n)))
            pairs = np.unique(np.column_stack((in_doc, item)), axis=0)
            pairs = pairs[[self.names[i] is not None for i in pairs[:, 1]]] if len(pairs) else pairs
            items.append(self.names[pairs[:, 1]])
            item_counts.append(np.bincount(pairs[:, 0], minlength=len(n)))
        joined = lambda parts, empty: np.concatenate(parts) if parts else empty
        upto = lambda counts: np.concatenate(([0], np.cumsum(joined(counts, np.zeros(0, np.int64))))).astype(np.int32)
        where = joined(spans, np.zeros((0, 2))).astype(np.int32)
        return pa.StructArray.from_arrays([
            pa.array(joined(words, np.zeros(0, np.int64)), pa.int64()),
            pa.ListArray.from_arrays(upto(span_counts), pa.StructArray.from_arrays([where[:, 0].copy(), where[:, 1].copy()], ["start", "end"])),
            pa.ListArray.from_arrays(upto(item_counts), pa.array(joined(items, np.zeros(0, object)).tolist(), pa.string()))], ["words", "spans", "items"])

    def column(self, text: Column) -> Column:
        def of(column: pa.Array) -> pa.Array:
            return self.find(column)

        of.__annotations__ = {"column": pa.Array, "return": pa.Array}
        return F.arrow_udf(of, FOUND)(text)


def phrase_blocks(items: DataFrame, words: int = PHRASE_WORDS) -> list[Phrases]:
    """The phrases of all (item_id, text), in blocks of about `BLOCK_BYTES` of text."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    made = []
    for block in range(blocks):
        rows = items.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        made.append(Phrases.of(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), words))
    return made


def contamination(docs: DataFrame, items: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """Add `words`, `hit_words`, `spans` and `items` to every row of `docs`.

    A phrase is `words` consecutive words of an item, or a shorter item whole.
    Spans (start, end) are the words that phrases cover, and items are the sorted ids of those
    with a phrase here. Null and empty texts have no words, items without an id count for
    spans alone. Columns of `docs` with these names are replaced.
    """
    found = docs
    blocks = phrase_blocks(items, words)
    names = [f"_found_{i}" for i in range(len(blocks))]
    for name, block in zip(names, blocks, strict=True):
        found = found.withColumn(name, block.column(F.col("text")))
    spans = F.array_sort(F.concat(*[F.col(f"{n}.spans") for n in names]))
    # Spans of different blocks may overlap: a span adds to the last one, or follows it.
    none = F.array().cast("array<struct<start:int,end:int>>")
    last = lambda done: F.element_at(done, -1)
    joins = lambda done, x: (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"])
    merged = F.aggregate(spans, none, lambda done, x: F.when(joins(done, x), F.concat(
        F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x)))) if len(blocks) > 1 else spans
    found = found.withColumns({"words": F.col(f"{names[0]}.words"), "spans": merged, "items": F.array_sort(F.array_distinct(F.concat(*[F.col(f"{n}.items") for n in names])))})
    return found.withColumn("hit_words", F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])).drop(*names)


def without_contaminated(docs: DataFrame, items: DataFrame, words: int = PHRASE_WORDS) -> DataFrame:
    """`docs` without the rows that hold a phrase of any item; all columns stay."""
    clean = F.lit(True)
    for block in phrase_blocks(items, words):
        clean = clean & (F.size(block.column(F.col("text"))["spans"]) == 0)
    return docs.filter(clean)
