"""Score texts with an n-gram model that is held in tries across the cluster.

A word's probability after its predecessor mixes the pair's count with the
word's own probability, as if the latter had been seen `PRIOR` times more. The
counts cover the whole corpus and are never gathered in one place:

1. Each chunk of documents keeps its words as numbers into a list of its
   different words, and asks the vocabulary's shards for their counts and ids.
2. Pairs go to the shard of their first word, each different one of a chunk once,
   however often it occurs. Words so frequent that they would fill a shard are
   spread by the second word.
3. Each shard builds a trie of the pairs that the corpus has, with quantised
   smoothed probabilities in memory-mapped Elias-Fano levels, and looks up its
   pairs there. The chunks get a score for each of their pairs and add them up for
   their documents.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.elias_fano import PairTrie
from jobpulse.llm.packing import pack, unpack, unpack_all
from jobpulse.llm.text import LOWER, SPACED, hashes_of, mixed, span_hashes, text_slices, word_bounds
from jobpulse.plans.materialize import cut_lineage

PRIOR = 20.0
#: Log probabilities travel as multiples of 1/FINE.
FINE = 1e6
#: Text behind a shard, and words in a chunk, about.
SHARD_BYTES, CHUNK_WORDS = 12_000_000, 800_000
END = hashes_of([" end"])[0]


def _chunks(shards: int):
    """Chunks of documents: their words as places in the list of different words, which stand by vocabulary shard."""
    def record(number: int, ids: list, learned: list, tokens: list, sizes: list) -> pa.RecordBatch:
        tokens, sizes, learned = np.concatenate(tokens), np.concatenate(sizes), np.concatenate(learned)
        words, which = np.unique(tokens, return_inverse=True)
        order = np.argsort(words % np.uint64(shards), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        which, words = place[which], words[order]
        times = np.bincount(which[np.repeat(learned, sizes)], minlength=len(words))
        cuts = np.searchsorted(words % np.uint64(shards), np.arange(1, shards, dtype=np.uint64))
        asked = [{"words": w.tobytes(), "times": pack(t)} for w, t in zip(np.split(words, cuts), np.split(times, cuts), strict=True)]
        values = [[(TaskContext.get().partitionId() << 20) + number], [sum(ids, [])], [int(learned.sum())], [pack(learned)], [pack(sizes)], [pack(which)], [asked]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.struct([("words", pa.binary()), ("times", pa.binary())]))]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["chunk", "ids", "n_learned", "learned", "sizes", "tokens", "asked"])

    def of(batches):
        number, held = 0, ([], [], [], [])
        for batch in batches:
            known = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for a, b, data, offsets in text_slices(batch.column(1)):
                data = LOWER[data]
                starts, ends, first = word_bounds(data, offsets, SPACED)
                held[0].append(batch.column(0)[a:b].to_pylist()), held[1].append(known[a:b])
                held[2].append(np.insert(span_hashes(data, starts, ends), first[1:], END)), held[3].append(np.diff(first) + 1)
                if sum(map(len, held[2])) >= CHUNK_WORDS:
                    yield record(number, *held)
                    number, held = number + 1, ([], [], [], [])
        if held[0]:
            yield record(number, *held)

    return of


def _vocabulary(shards: int):
    """Total counts of a shard's words, and ids that are small for frequent ones, for each chunk that asked."""
    def of(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        parts = [np.frombuffer(x.as_py(), np.uint64) for x in table["words"]]
        words, which = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(which, unpack_all(table["times"]), len(words)).astype(np.int64)
        ids = np.empty(len(words), np.int64)
        ids[np.argsort(-total, kind="stable")] = np.arange(len(words)) * shards + shard + 1
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        own = lambda x: [x] + [0] * (len(parts) - 1)
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "word_ids": [pack(ids[w]) for w in np.split(which, cuts)], "counts": [pack(total[w]) for w in np.split(which, cuts)],
                         "types": own(int((total > 0).sum())), "once": own(int((total == 1).sum())), "total": own(int(total.sum()))})

    return of


def _different_pairs(chunk: pa.Table, answers: pa.Table, shards: int, total: int, texts: int) -> tuple[np.ndarray, ...]:
    """The different pairs of neighbouring words of a chunk, by the shard whose trie has them.

    Returns shard, context, context's count, word and word's count of each pair, and for
    each token its pair and its own count.
    """
    answers = answers.sort_by("shard")
    ids, counts, which = unpack_all(answers["word_ids"]), unpack_all(answers["counts"]), unpack(chunk["tokens"][0].as_py())
    sizes = unpack(chunk["sizes"][0].as_py())
    word, count = ids[which], counts[which]
    before, before_count = np.concatenate(([0], word[:-1])), np.concatenate(([texts], count[:-1]))
    first = np.cumsum(sizes) - sizes
    before[first], before_count[first] = 0, texts  # the start of a text is a context of its own
    spread = before_count > total // (4 * shards)
    shard = (mixed((before + np.where(spread, word * 7919, 0)).astype(np.uint64)) % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((word, before, shard))
    new = np.concatenate(([True], (before[order][1:] != before[order][:-1]) | (word[order][1:] != word[order][:-1])))
    pair, at = np.empty(len(order), np.int64), order[new]
    pair[order] = np.cumsum(new) - 1
    return shard[at], before[at], before_count[at], word[at], count[at], pair, count


def _pairs(shards: int, total: int, texts: int):
    """Each different pair of a chunk once, with how often the learning texts of the chunk have it."""
    def of(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        shard, before, before_count, word, count, pair, _ = _different_pairs(chunk, answers, shards, total, texts)
        learned = np.repeat(unpack(chunk["learned"][0].as_py()), unpack(chunk["sizes"][0].as_py()))
        times = np.bincount(pair, learned).astype(np.int64)
        cuts = np.searchsorted(shard, np.arange(shards + 1))
        rows = []
        for s in np.flatnonzero(np.diff(cuts)):
            at = slice(cuts[s], cuts[s + 1])
            new = np.concatenate(([True], before[at][1:] != before[at][:-1]))
            rows.append({"shard": int(s), "chunk": chunk["chunk"][0].as_py(), "contexts": pack(np.diff(before[at][new], prepend=0)), "context_counts": pack(before_count[at][new]),
                         "runs": pack(np.diff(np.append(np.flatnonzero(new), len(new)))), "words": pack(word[at]), "counts": pack(count[at]), "times": pack(times[at])})
        return pa.Table.from_pylist(rows)

    return of


def _scores(total: int, once: int, prior: float):
    """Build the trie of a shard and answer every chunk with the scores of its pairs."""
    def of(table: pa.Table) -> pa.Table:
        runs = [unpack(x.as_py()) for x in table["runs"]]
        context, context_count = (np.concatenate([np.repeat(change(unpack(x.as_py())), r) for x, r in zip(table[c], runs, strict=True)])
                                  for c, change in (("contexts", np.cumsum), ("context_counts", np.asarray)))
        word, count, times = (unpack_all(table[c]) for c in ("words", "counts", "times"))
        order = np.lexsort((word, context))
        context, word = context[order], word[order]
        new = np.flatnonzero(np.concatenate(([True], (context[1:] != context[:-1]) | (word[1:] != word[:-1]))))
        times = np.add.reduceat(times[order], new)
        context, word, context_count, own_count = context[new], word[new], context_count[order][new], count[order][new]
        # Words seen once say how likely a new one is.
        alone = np.where(own_count > 0, own_count, max(once, 1)) / (total + max(once, 1))
        smoothed = np.log10((times + prior * alone) / (context_count + prior))
        with tempfile.TemporaryDirectory() as folder:
            seen = times > 0
            trie = PairTrie(folder, context[seen], word[seen], smoothed[seen])
            found = trie.log_probabilities(context, word)
            del trie
        found = np.where(np.isnan(found), smoothed, found)
        score = np.empty(len(order), np.int64)
        score[order] = np.repeat(np.round(found * FINE).astype(np.int64), np.diff(np.append(new, len(order))))
        cuts = np.cumsum([r.sum() for r in runs])[:-1]
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "scores": [pack(s) for s in np.split(score, cuts)]})

    return of


def _documents(shards: int, total: int, types: int, texts: int):
    """Add up the scores of all tokens for the documents of a chunk."""
    def of(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        scored = answers["scores"].is_valid()
        *_, pair, count = _different_pairs(chunk, answers.filter(pc.invert(scored)), shards, total, texts)
        score = unpack_all(answers.filter(scored).sort_by("shard")["scores"])[pair]
        ids, sizes = chunk["ids"].combine_chunks().flatten(), unpack(chunk["sizes"][0].as_py())
        doc = np.repeat(np.arange(len(sizes)), sizes)
        base = np.log10((count + 0.1) / (total + 0.1 * (types + 1)))
        return pa.table({"doc_id": ids, "n_tokens": sizes, "n_known": np.bincount(doc, count > 0).astype(np.int64), "base_score": np.bincount(doc, base), "score": np.bincount(doc, score) / FINE})

    return of


def text_scores(docs: DataFrame, learn_from: Column, prior: float = PRIOR) -> DataFrame:
    """Score every row of (doc_id, text) by a model of the rows that `learn_from` picks.

    Tokens are the words between white space, A-Z in lower case, and one end for
    each text; null and empty texts have the end alone. Returns doc_id, n_tokens,
    n_known (tokens that the learning texts have), train_tokens, base_score (log10
    probability by single words, 0.1 added to each count) and score (log10
    probability by the model), one row per input row.
    """
    shards = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    learned = F.coalesce(learn_from, F.lit(False))
    chunks = cut_lineage(docs.select("doc_id", "text", learned.alias("learned")).mapInArrow(
        _chunks(shards), "chunk long, ids array<long>, n_learned long, learned binary, sizes binary, tokens binary, asked array<struct<words:binary,times:binary>>"), "word-chunks")
    asked = chunks.select("chunk", F.posexplode("asked").alias("shard", "a")).select("chunk", F.col("shard").cast("long"), "a.words", "a.times")
    answers = cut_lineage(asked.groupBy("shard").applyInArrow(
        _vocabulary(shards), "chunk long, shard long, word_ids binary, counts binary, types long, once long, total long"), "vocabulary")
    types, once, total = (x or 0 for x in answers.agg(F.sum("types"), F.sum("once"), F.sum("total")).first())
    texts = chunks.agg(F.sum("n_learned")).first()[0] or 0
    parts = chunks.select("chunk", "ids", "learned", "sizes", "tokens")  # the same columns both times, so that they are shuffled once
    pairs = parts.groupBy("chunk").cogroup(answers.select("chunk", "shard", "word_ids", "counts").groupBy("chunk")).applyInArrow(
        _pairs(shards, total, texts), "shard long, chunk long, contexts binary, context_counts binary, runs binary, words binary, counts binary, times binary")
    scores = pairs.groupBy("shard").applyInArrow(_scores(total, once, prior), "chunk long, shard long, scores binary")
    known = answers.select("chunk", "shard", "word_ids", "counts").unionByName(scores, allowMissingColumns=True)
    found = parts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        _documents(shards, total, types, texts), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
