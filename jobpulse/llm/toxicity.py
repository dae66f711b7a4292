"""Toxicity: a bidirectional gated recurrent network with attention pooling.

Every word enters as the sum of vectors for the word itself and for the
characters it starts with, so that forms never seen still resemble their stem.
The network reads windows of words that overlap by half, and a document is
judged by all its windows. It is trained here, in numpy, on a bounded sample of
labelled documents; scoring reads every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.text import ALNUM, LOWER, span_hashes, text_slices, word_bounds

WINDOW, STEP = 64, 32
#: So many characters at a word's start have vectors of their own, beside that of the word.
STEMS = (3, 4, 5, 6, 7, 8)
PARTS = 1 + len(STEMS)
ROWS, WIDTH, UNITS = 1 << 15, 12, 8
#: The learning sample: so many documents of each label at most, with their whole texts.
SAMPLE = {1: 1500, 0: 3000}
#: Windows of a document that each round of learning takes; it takes more of long ones, so that eight rounds meet every window.
TAKEN = 4
#: One in so many of them is kept from the network, to set the scale of its scores.
HELD = 4
#: Vectors that fewer of its documents use stay zero, as do those of words that it has never met.
COMMON = 3
THRESHOLD = 0.3
#: Windows that are scored at a time, which bounds memory for texts of any length.
BATCH = 1024


def word_inputs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the vector table for each different word, and which of them each word is."""
    _, at, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[at], ends[at]
    parts = [(starts, ends), *((starts, np.minimum(starts + k, ends)) for k in STEMS)]
    salted = [span_hashes(data, a, b) * np.uint64(2 * i + 3) for i, (a, b) in enumerate(parts)]
    return np.column_stack([(h >> np.uint64(40)).astype(np.int64) % ROWS for h in salted]), which


def window_starts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word, within its text, and text of every window; a text without words has one empty window."""
    n = 1 + np.maximum(0, -(-(words - WINDOW) // STEP))
    text = np.repeat(np.arange(len(words)), n)
    return (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STEP, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Texts:
    """Whole texts to learn from: the vector rows of words, and the words of each text."""

    def __init__(self, texts: list[dict]):
        self.own = [np.frombuffer(t["rows"], np.int32).reshape(-1, PARTS) for t in texts]
        which = [np.frombuffer(t["which"], np.int32) for t in texts]
        self.rows = np.concatenate([*self.own, np.zeros((1, PARTS), np.int32)])
        before = np.cumsum([0, *map(len, self.own)])
        self.words = np.concatenate([*(w + b for w, b in zip(which, before, strict=False)), [len(self.rows) - 1]])
        self.first = np.cumsum([0, *map(len, which)])

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word of every window, the end of its text, and its text."""
        begins, text = window_starts(np.diff(self.first))
        return begins + self.first[text], self.first[text + 1], text

    def inputs(self, begins: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector rows and mask of the words of windows."""
        at = begins[:, None] + np.arange(WINDOW)
        mask = at < until[:, None]
        return self.rows[self.words[np.where(mask, at, -1)]], mask


@dataclass
class Network:
    """Parameters by name; the first axis of the recurrent ones is the direction."""

    p: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 5) -> Network:
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        return cls({"table": (0.1 * r.standard_normal((ROWS, WIDTH))).astype(np.float32), "into": draw(2, WIDTH, 3 * UNITS), "bias": np.zeros((2, 1, 3 * UNITS), np.float32),
                    "back": draw(2, UNITS, 3 * UNITS), "look": draw(2 * UNITS, UNITS), "see": draw(UNITS, 1)[:, 0], "out": draw(2 * UNITS, 1)[:, 0], "level": np.zeros(1, np.float32)})

    def read(self, inputs: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions at each word: inputs (word, direction, window, 3 x units), mask (word, window)."""
        steps, _, n, _ = inputs.shape
        h, states = np.zeros((2, n, UNITS), np.float32), np.empty((steps, 2, n, UNITS), np.float32)
        for t in range(steps):
            u = steps - 1 - t
            x = np.stack((inputs[t, 0], inputs[u, 1]))
            m = np.stack((mask[t], mask[u]))[..., None]
            from_h = h @ self.p["back"]
            gates = _sigmoid(x[..., :2 * UNITS] + from_h[..., :2 * UNITS])
            keep, reset = gates[..., :UNITS], gates[..., UNITS:]
            fresh = np.tanh(x[..., 2 * UNITS:] + reset * from_h[..., 2 * UNITS:])
            if trace is not None:
                trace.append((h, m, keep, reset, fresh, from_h[..., 2 * UNITS:]))
            h = h + m * (1 - keep) * (fresh - h)
            states[t, 0], states[u, 1] = h
        return states

    def pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Weigh the words of each window by attention: (log odds, and what the gradient needs)."""
        seen = np.concatenate((states[:, 0], states[:, 1]), axis=-1)
        looked = np.tanh(seen @ self.p["look"])
        share = np.exp(np.clip(looked @ self.p["see"], -20, 20)) * mask
        share = share / np.maximum(share.sum(0), 1e-9)
        pooled = (share[..., None] * seen).sum(0)
        return pooled @ self.p["out"] + self.p["level"], seen, looked, share, pooled

    def gradients(self, rows: np.ndarray, mask: np.ndarray, label: np.ndarray, weight: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Log odds of windows and the gradients of their weighted log loss; rows: (window, word, parts).

        Toxic windows whose odds are well below `top` count for little.
        """
        p, back_trace = self.p, []
        vectors = p["table"][rows].sum(2).transpose(1, 0, 2)
        inputs = (vectors[:, None] @ p["into"]) + p["bias"]
        mask = mask.T.astype(np.float32)
        states = self.read(inputs, mask, back_trace)
        odds, seen, looked, share, pooled = self.pool(states, mask)
        weight = weight * np.where((label == 1) & (odds < top - 1), 0.1, 1.0)
        d_odds = ((_sigmoid(odds) - label) * weight / len(label)).astype(np.float32)
        g = {"out": pooled.T @ d_odds, "level": d_odds.sum(keepdims=True)}
        d_pooled = d_odds[:, None] * p["out"]
        d_share = (d_pooled * seen).sum(-1)
        d_score = share * (d_share - (share * d_share).sum(0))
        d_looked = d_score[..., None] * p["see"] * (1 - looked ** 2)
        g["see"] = np.einsum("tn,tnk->k", d_score, looked)
        g["look"] = np.einsum("tni,tnk->ik", seen, d_looked)
        d_seen = share[..., None] * d_pooled + d_looked @ p["look"].T
        d_h, d_inputs, g["back"] = np.zeros((2, len(label), UNITS), np.float32), np.zeros_like(inputs), np.zeros_like(p["back"])
        steps = len(mask)
        for t in reversed(range(steps)):
            u = steps - 1 - t
            h, m, keep, reset, fresh, from_h = back_trace[t]
            d_h = d_h + np.stack((d_seen[t, :, :UNITS], d_seen[u, :, UNITS:]))
            part = m * (1 - keep)
            d_fresh = d_h * part * (1 - fresh ** 2)
            d_keep = -m * d_h * (fresh - h) * keep * (1 - keep)
            d_reset = d_fresh * from_h * reset * (1 - reset)
            d_x = np.concatenate((d_keep, d_reset, d_fresh), axis=-1)
            d_inputs[t, 0], d_inputs[u, 1] = d_x
            d_back = np.concatenate((d_keep, d_reset, d_fresh * reset), axis=-1)
            g["back"] += h.transpose(0, 2, 1) @ d_back
            d_h = d_h * (1 - part) + d_back @ p["back"].transpose(0, 2, 1)
        g["into"] = np.einsum("tni,tdnk->dik", vectors, d_inputs, optimize=True)
        g["bias"] = d_inputs.sum((0, 2))[:, None]
        d_vectors = (d_inputs @ p["into"].transpose(0, 2, 1)).sum(1).transpose(1, 0, 2)
        flat, each = rows.reshape(-1), np.repeat(d_vectors.reshape(-1, WIDTH), rows.shape[2], axis=0)
        g["table"] = np.column_stack([np.bincount(flat, each[:, i], ROWS) for i in range(WIDTH)]).astype(np.float32)
        return odds, g

    def train(self, texts: Texts, label: np.ndarray, common: np.ndarray, epochs: int = 8, steps: int = 300, batch: int = 256, rate: float = 0.01) -> None:
        """Adam over the windows of `texts`, each with its document's label, for at least `epochs` rounds and `steps` steps.

        A round takes the next few windows of each document, in an order of its own. Not
        every window of a toxic document is toxic: from the third round on, those that
        look much less so than the document's most toxic one count for little.
        """
        r, moments, step = np.random.default_rng(3), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}, 0
        self.p["table"][~common] = 0
        begins, until, doc = texts.windows()
        size = np.bincount(doc)
        first, order = np.cumsum(size) - size, np.lexsort((r.random(len(doc)), doc))
        place = np.empty(len(doc), np.int64)
        place[order] = np.arange(len(doc)) - first[doc]
        taken = np.minimum(size, np.maximum(TAKEN, -(-size // epochs)))
        toxic = (taken @ label) / taken.sum()
        weight = np.where(label == 1, 0.5 / max(toxic, 1e-3), 0.5 / max(1 - toxic, 1e-3))
        batches, last = max(1, taken.sum() // batch), np.full(len(doc), -np.inf)
        epochs = max(epochs, -(-steps // batches))
        for epoch in range(epochs):
            top = np.full(len(size), -np.inf)
            if epoch > 1:
                np.maximum.at(top, doc, last)
            now = np.flatnonzero((place - epoch * taken[doc]) % size[doc] < taken[doc])
            for at in np.array_split(r.permutation(now), batches):
                rows, mask = texts.inputs(begins[at], until[at])
                last[at], g = self.gradients(rows, mask, label[doc[at]], weight[doc[at]], top[doc[at]])
                g["table"][~common] = 0
                step += 1
                for k, v in self.p.items():
                    one, two = moments[k]
                    one += 0.1 * (g[k] - one)
                    two += 0.01 * (g[k] ** 2 - two)
                    v -= (rate * (1 - epoch / epochs) * (one / (1 - 0.9 ** step)) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)

    def text_odds(self, column: pa.Array) -> np.ndarray:
        """The highest and the mean log odds over all windows of each text."""
        found = [np.zeros((0, 2))]
        for _, _, data, offsets in text_slices(column):
            data = LOWER[data]
            starts, ends, first = word_bounds(data, offsets, ALNUM)
            inputs = np.zeros((2, 1, 3 * UNITS), np.float32)
            which = np.zeros(0, np.int64)
            if len(starts):
                rows, which = word_inputs(data, starts, ends)
                inputs = (self.p["table"][rows].sum(1)[None] @ self.p["into"]) + self.p["bias"]
            begins, text = window_starts(np.diff(first))
            begins, until = begins + first[text], first[text + 1]
            odds = np.empty(len(text))
            by_length = np.argsort(np.minimum(until - begins, WINDOW), kind="stable")
            for a in range(0, len(text), BATCH):
                w = by_length[a:a + BATCH]
                longest = max(1, int(min(WINDOW, (until[w] - begins[w]).max())))
                at = begins[w] + np.arange(longest)[:, None]
                mask = at < until[w]
                at = which[np.where(mask, at, 0)] if len(which) else np.zeros_like(at)
                mask = mask.astype(np.float32)
                odds[w] = self.pool(self.read(np.stack((inputs[0][at], inputs[1][at]), axis=1), mask), mask)[0]
            top = np.full(len(offsets) - 1, -np.inf)
            np.maximum.at(top, text, odds)
            found.append(np.column_stack((top, np.bincount(text, odds) / np.bincount(text))))
        return np.concatenate(found)

    def packed_odds(self, column: pa.Array) -> pa.Array:
        """The two odds of each text as the bytes of its row."""
        return pa.array([row.tobytes() for row in self.text_odds(column)], pa.binary())


def _words(column: pa.Array) -> pa.Array:
    """Each text as the vector rows of its different words, and which of them each word is."""
    out = []
    for _, _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets, ALNUM)
        for a, b, low, high in zip(first[:-1], first[1:], offsets[:-1], offsets[1:], strict=True):
            # Hashing takes time in proportion to the bytes it is given, so each text comes alone.
            rows, which = word_inputs(data[low:high], starts[a:b] - low, ends[a:b] - low) if b > a else (np.zeros(0), np.zeros(0))
            out.append({"rows": rows.astype(np.int32).tobytes(), "which": which.astype(np.int32).tobytes()})
    return pa.array(out, pa.struct([("rows", pa.binary()), ("which", pa.binary())]))


@dataclass
class Judge:
    """The network, and how a document's score follows from the log odds of its windows; no weights if nothing was learned."""

    network: Network
    weights: np.ndarray | None

    def scores(self, column: pa.Array) -> pa.Array:
        if self.weights is None:
            if len(column):
                raise ValueError("toxicity can't be judged: too few clean documents are labelled to learn from")
            return pa.array([], pa.float64())
        odds = self.network.text_odds(column)
        return pa.array(_sigmoid(np.clip(odds @ self.weights[:2] + self.weights[2], -30, 30)).astype(float))


def _arrow(function, returns: str, column: Column) -> Column:
    def of(values: pa.Array) -> pa.Array:
        return function(values)

    of.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, returns)(column)


def _fit(odds: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a logistic fit of labels to the odds of whole texts; the highest odds as they are if one label is missing."""
    if len(np.unique(label)) < 2:
        return np.array([1.0, 0.0, 0.0])
    middle, spread = odds.mean(0), odds.std(0) + 1e-6
    x = np.column_stack(((odds - middle) / spread, np.ones(len(odds))))
    pull = np.array([0.1, 0.1, 0.0])
    loss = lambda w: weight @ np.logaddexp(0, np.where(label == 1, -1, 1) * (x @ w)) + pull @ w ** 2 / 2
    w = np.zeros(3)
    for _ in range(50):  # Newton's steps, halved until they help
        q = _sigmoid(np.clip(x @ w, -30, 30))
        step = np.linalg.solve((x.T * (weight * q * (1 - q))) @ x + np.diag(pull + 1e-6), x.T @ (weight * (q - label)) + pull * w)
        while np.abs(step).max() > 1e-6 and loss(w - step) > loss(w):
            step = step / 2
        w = w - step
    scale = w[:2] / spread
    return np.append(scale, w[2] - scale @ middle)


def learn(docs: DataFrame, labels: DataFrame) -> Judge:
    """Train on a bounded sample of `docs` (doc_id, text) with `labels` (doc_id, label).

    `SAMPLE` documents of each label are chosen, by the hash of their ids; only their
    ids travel to the texts. The network doesn't learn from one in `HELD` of them: their
    whole texts, weighed so that labels are as frequent as among all labelled
    documents, show which odds speak for a toxic document. Without enough clean
    documents to learn from, scoring any text raises an error.
    """
    known = docs.select("doc_id").join(labels.select("doc_id", "label"), "doc_id").distinct()
    frequency = {r["label"]: r["count"] for r in known.filter(F.col("label").isin(*SAMPLE)).groupBy("label").count().collect()}
    parts = [known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label, most in SAMPLE.items()]
    ids = parts[0].unionByName(parts[1]).withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(HELD)) == 0)
    sampled = lambda held: docs.select("doc_id", "text").join(F.broadcast(ids.filter(F.col("held") == held)), "doc_id")
    chosen = sampled(False).select("label", _arrow(_words, "struct<rows:binary,which:binary>", F.col("text")).alias("words")).toArrow()
    label, network = chosen["label"].to_numpy().astype(np.float32), Network.new()
    if not len(label) or label.all():
        return Judge(network, None)
    texts, used = Texts(chosen["words"].to_pylist()), np.zeros(ROWS, np.int64)
    for rows in texts.own:
        used[np.unique(rows)] += 1
    common = used >= COMMON
    if not common.any():
        return Judge(network, None)
    network.train(texts, label, common)
    unseen = sampled(True).select("label", _arrow(network.packed_odds, "binary", F.col("text")).alias("odds")).toArrow()
    label = unseen["label"].to_numpy().astype(float)
    odds = np.array([np.frombuffer(x.as_py()) for x in unseen["odds"]]).reshape(-1, 2)
    share = np.where(label == 1, frequency.get(1, 0), frequency.get(0, 0)) / sum(frequency.values())
    weight = share * len(label) / np.where(label == 1, (label == 1).sum(), (label == 0).sum())
    return Judge(network, _fit(odds, label, weight))


def toxicity(text: Column, judge: Judge) -> Column:
    """Score a text column, 0 to 1; null counts as empty."""
    return _arrow(judge.scores, "double", text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = THRESHOLD) -> DataFrame:
    """Add `toxicity` and `toxic` (1 from the threshold on) to every row of `docs`.

    Learns from the rows of `docs` that `learn_from` picks and `labels` (doc_id,
    label) knows; null labels are left out. Columns of `docs` with these names are replaced.
    """
    judge = learn(docs.filter(learn_from), labels)
    return docs.withColumn("toxicity", toxicity(F.col("text"), judge)).withColumn("toxic", (F.col("toxicity") >= threshold).cast("int"))
