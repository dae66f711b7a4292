"""Quality classifier: a regularised quadratic discriminant over document statistics.

Statistics of how a text is written (case, symbols, word and line lengths,
repetition) are transformed to lie near a normal distribution. Each class has its
own mean and covariance, shrunk towards the diagonal; a score compares the
Mahalanobis distances and log-determinants, from Cholesky factors computed once.
Means and covariances come from sums over all labelled rows, so nothing is
sampled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.text import LOWER, SPACED, span_hashes, text_slices, word_bounds
from jobpulse.plans.materialize import cut_lineage

#: Statistics of a text, in the order of the feature vector.
FEATURES = ["words", "word_length", "upper", "digits", "stops", "calls", "symbols", "line_words", "distinct", "echoes", "top_word"]

_KINDS = np.full(256, 6)  # symbols
for _kind, _bytes in enumerate([b" \t\v\f\r", b"\n", bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b".,;:'\"()-", b"!?"]):
    _KINDS[list(_bytes)] = _kind if _kind < 6 else 7


def _odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def text_statistics(column: pa.Array) -> np.ndarray:
    """The feature vector of each text, one row each; an empty text has the vector of no words."""
    rows = [np.zeros((0, len(FEATURES)))]
    for _, _, data, offsets in text_slices(column):
        n = len(offsets) - 1
        of_byte = np.repeat(np.arange(n) * 8, np.diff(offsets))
        kinds = np.bincount(of_byte + _KINDS[data], minlength=n * 8).reshape(n, 8).astype(float)
        lines, lower, upper, digits, stops, symbols, calls = kinds[:, 1:].T
        starts, ends, first = word_bounds(data, offsets, SPACED)
        words, doc = np.diff(first), np.repeat(np.arange(n), np.diff(first))
        hashes = span_hashes(LOWER[data], starts, ends)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        order = np.lexsort((hashes, doc))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])
        at = np.flatnonzero(new)
        runs, top = np.diff(np.append(at, len(order))), np.zeros(n)
        np.maximum.at(top, doc[order][at], runs)
        distinct, letters = np.bincount(doc[order][at], minlength=n), lower + upper
        rows.append(np.column_stack([
            np.log1p(words), np.log1p(letters / np.maximum(words, 1)), _odds(upper, letters), _odds(digits, letters + digits), _odds(stops, letters + stops),
            _odds(calls, letters + calls), _odds(symbols, letters + symbols), np.log1p(words / (lines + 1)), _odds(distinct, words),
            _odds(np.bincount(doc[again], minlength=n), words), _odds(top, words)]))
    return np.concatenate(rows)


def features(text: Column) -> Column:
    """The statistics of a text column as an array of doubles."""
    def of(column: pa.Array) -> pa.Array:
        x = text_statistics(column)
        return pa.ListArray.from_arrays(np.arange(0, x.size + 1, len(FEATURES), dtype=np.int32), x.ravel())

    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "array<double>")(text)


@dataclass
class Discriminant:
    """Mean, inverse Cholesky factor and log weight (prior less half the log-determinant) of classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [w - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, w in zip(self.means, self.factors, self.weights, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit to rows of (features, label), read in one aggregation.

    Rows with a null label are left out. A class without rows gets the mean and covariance of
    all rows, and a weight as if it had half a row.
    """
    n = len(FEATURES)
    x = [F.col("features")[i] for i in range(n)]
    sums = [F.sum(v).alias(f"s{i}") for i, v in enumerate(x)]
    squares = [F.sum(x[i] * x[j]).alias(f"q{i}_{j}") for i in range(n) for j in range(i, n)]
    rows = {r["label"]: r for r in labelled.filter("label in (0, 1)").groupBy("label").agg(F.count("*").alias("rows"), *sums, *squares).collect()}
    count, total, square = np.zeros(2), np.zeros((2, n)), np.zeros((2, n, n))
    for label, r in rows.items():
        count[label], total[label] = r["rows"], [r[f"s{i}"] for i in range(n)]
        for i in range(n):
            for j in range(i, n):
                square[label, i, j] = square[label, j, i] = r[f"q{i}_{j}"]
    both = max(count.sum(), 1.0)
    mean = total.sum(0) / both
    spread = square.sum(0) / both - np.outer(mean, mean)
    scale = np.diag(spread) + 1e-3
    means, factors, weights = [], [], []
    for label in (0, 1):
        own = count[label] > 0
        m = total[label] / count[label] if own else mean
        c = square[label] / count[label] - np.outer(m, m) if own else spread
        # Few rows say little about a covariance: then the pooled variances count for more.
        trust = (1 - shrinkage) * count[label] / (count[label] + 2 * n) if own else 1 - shrinkage
        c = trust * c + (1 - trust) * np.diag(0.5 * np.diag(c) + 0.5 * scale) + 1e-4 * np.diag(scale)
        factor = np.linalg.cholesky(c)
        means.append(m)
        factors.append(np.linalg.inv(factor))
        weights.append(np.log(max(count[label], 0.5) / both) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(weights))


def probability(vector: Column, model: Discriminant) -> Column:
    """Score a column of feature vectors."""
    def of(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(FEATURES))))

    of.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "double")(vector)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, threshold: float = 0.5) -> DataFrame:
    """Score every row of (doc_id, text), learning from the labelled ones that `learn_from` picks.

    `labels` has doc_id and label. Returns doc_id, score (0 to 1, higher: label 1
    likelier) and predicted, one row per input row. Null and empty texts are
    scored as texts without words.
    """
    known = cut_lineage(docs.select("doc_id", features(F.col("text")).alias("features")), "text-statistics")
    model = fit(known.filter(learn_from).join(labels.select("doc_id", "label"), "doc_id"))
    return known.select("doc_id", probability(F.col("features"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
