"""Repeated lines and their index, against plain versions. All texts are made up."""

import random
from collections import defaultdict

import numpy as np
import pytest

from jobpulse.llm.lines import without_repeated_lines
from jobpulse.llm.perfect_hash import PerfectHash

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_perfect_hash_fills_every_place_once():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 63, 5000):
        a, b = (rng.integers(0, 2**64, n, dtype=np.uint64) for _ in range(2))
        a[: n // 2] = 7  # half of the keys differ in their second part alone
        index = PerfectHash.of(a, b)
        assert sorted(PerfectHash(index.sizes, index.bits).places(a, b)) == list(range(n))
    with pytest.raises(ValueError, match="twice"):
        PerfectHash.of(np.ones(2, np.uint64), np.ones(2, np.uint64))


def _plain(rows, least_length=10, least_documents=2):
    """(lines, dropped lines, text) of each row, from sets of whole lines."""
    holders, key = defaultdict(list), lambda line: line.strip(WHITE).translate(LOWER)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        ids = {line: holders[key(line)] for line in lines}
        first = {line: min((i for i in held if i is not None), default=None) for line, held in ids.items()}
        kept = [line for line in lines if len(key(line)) < least_length or len(ids[line]) < least_documents or first[line] in (None, doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def _found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return sorted((tuple(r) for r in without_repeated_lines(docs, **options).collect()), key=repr)


ODD = [
    (1, "The same notice here\nown line of the first\n\nThe same notice here"), (2, "  the SAME notice here\r\nshort\nÉté à la même page\n"),
    (3, "\n\nété à la même page\nshort\n"), (4, "Été à la même page"), (5, None), (6, ""), (7, "\n"), (8, "ten chars!\nnine char"), (9, "ten chars!\nnine char"),
    (10, "\x00 control \x1f line\n" * 3), (11, "\x00 control \x1f line"), (None, "ten chars!\nonly without an id"), (None, "only without an id"), (12, "ten chars!"), (12, "ten chars!\nmore of it, and longer")]


def test_odd_rows_equal_the_plain_version(spark):
    assert _found(spark, ODD) == _plain(ODD)
    assert _found(spark, ODD, least_length=1, least_documents=3) == _plain(ODD, 1, 3)


def test_empty_table_and_extra_columns(spark):
    assert _found(spark, []) == []
    docs = spark.createDataFrame([(1, "a line that repeats", 0, "x"), (2, "a line that repeats", 1, "y")], "doc_id int, text string, key int, dropped string")
    assert [(r.doc_id, r.text) for r in without_repeated_lines(docs).orderBy("doc_id").collect()] == [(1, "a line that repeats"), (2, "")]


def test_line_of_most_documents_and_a_long_text(spark):
    rng = random.Random(3)
    pool = [f"line number {i} of a shared pool" for i in range(40)]
    rows = [(i, "\n".join(["the notice on every page", *rng.sample(pool, 3), f"own line {i}, which stays"])) for i in range(600)]
    rows.append((600, "\n".join(f"row {i % 7000} of a very long text" for i in range(20_000))))
    assert _found(spark, rows) == _plain(rows)
