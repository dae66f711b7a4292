"""Corpus operators against brute force over small documents, odd rows included."""

import collections
import hashlib
import math
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

import corpus_pipeline
from jobpulse.llm import decontaminate, exact_dedup, language_model, licenses, mixing, passages, quality, simhash, toxicity
from jobpulse.llm.packing import pack, unpack_all

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACED, ALNUM = re.compile("[^\x20\x09-\x0D]+"), re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(4)
    words = ["ab", "Cde", "fgh,", "É", "ij", "klmno", "p", "qr!", "stu", "vw"]
    texts = [" ".join(r.choice(words, r.integers(1, 60))) for _ in range(60)]
    texts += [None, "", " \n", texts[3], texts[3].upper().replace("É", "É"), texts[5] + " " + texts[6], texts[7][:90] + "\n" + texts[8], "x" * 30_000]
    texts += [f"before {PASSAGE} after", PASSAGE.upper(), "under the MIT\nLicense, MIT license", "GNU General Public License", "é" * 70, "é" * 70]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string").repartition(3)


def found(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_groups(docs, rows):
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[(t or "").translate(LOWER)].append(i)
    got = found(exact_dedup.exact_groups(docs, bucket_entries=4))
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i])[1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {max(ids) for ids in groups.values()}


def test_directory_splits_only_overfull_buckets():
    bits, places = exact_dedup.directory_places({0: 9, 1: 9, 12: 3}, 10, 4)
    assert bits == 4 and len(places) == 16
    assert len({b for _, b in places}) == 5 and dict(places)[15] == 8


def test_near_duplicates(docs, rows):
    prints = found(simhash.near_duplicates(docs))
    value = np.array([np.int64(prints[i].fingerprint) for i, *_ in rows]).view(np.uint64)
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j in np.flatnonzero(np.bitwise_count(value ^ v) <= 4)) for v in value]
    assert [prints[i].component_id for i, *_ in rows] == root


def test_contamination(spark, docs, rows):
    items = spark.createDataFrame([(5, PASSAGE), (11, "General public"), (None, "stu vw"), (7, None), (8, "")], "item_id long, text string")
    windows = collections.defaultdict(set)
    for i, t in [(5, PASSAGE), (11, "general public"), (None, "stu vw")]:
        w = t.split()
        for k in range(max(1, len(w) - 9)):
            windows[tuple(w[k:k + 10])].add(i)
    got = found(decontaminate.contamination(docs, items))
    for i, t, *_ in rows:
        w, hit, names = ALNUM.findall((t or "").translate(LOWER)), set(), set()
        for phrase, ids in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase))), names.update(ids)
        assert (got[i].words, got[i].hit_words, got[i]["items"]) == (len(w), len(hit), sorted(str(n) for n in names if n is not None)), i


def check_passages(rows, got):
    seen = set()
    for i, t, *_ in rows:
        b = (t or "").encode()
        own, gone = [b[k:k + 50] for k in range(len(b) - 49)], np.zeros(len(b), bool)
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = True
        seen.update(own)
        assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone, strict=True) if not g), i
        assert got[i].n_removed == gone.sum() and got[i].n_spans == len(got[i].spans)


@pytest.mark.parametrize("anchor_documents", [1, 40_000])
def test_repeated_passages(docs, rows, anchor_documents):
    check_passages(rows, found(passages.without_repeats(docs, anchor_documents=anchor_documents)))


def test_a_passage_amid_differing_texts_is_spread_over_shards(spark):
    r = np.random.default_rng(6)
    noise = lambda n: "".join(r.choice(list(string.ascii_letters), n))
    rows = [(1000 * i, noise(90) + (PASSAGE if i % 3 == 0 else "") + noise(90)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check_passages(rows, found(passages.without_repeats(docs, anchor_documents=20)))
    # Before texts are compared: what one bucket sends to eight shards for the passage's anchors.
    table = pa.table({"doc_id": [i for i, _ in rows], "text": [t for _, t in rows], "bucket": [0] * len(rows)})
    batch = table.to_batches()[0]
    shares = {}
    for most in (20, 1000):
        anchors = pa.Table.from_batches(passages._anchor_rows(8, 50)([batch]))
        shared = pa.concat_tables([passages._shared_anchors(most)(anchors.filter(pc.equal(anchors["shard"], s))) for s in range(8)])
        found_, _ = passages._occurrences(table, shared, 8, 50)
        shares[most] = np.unique(found_["anchor"], return_counts=True)[1].max()
    assert shares[20] <= 20 and shares[1000] > 50


def test_a_run_of_one_character_is_cut_into_equal_segments():
    text = np.full(100_000, 120, np.uint8)
    start, end, anchor = passages.segments(text, np.array([0, len(text)]), 50)
    assert len(set(anchor.tolist())) == 1 and set((end - start)[:-1].tolist()) == {passages.SEGMENT_STRINGS + 49}
    assert end[-1] == len(text) and (start[1:] + 49 == end[:-1]).all()


def test_segments_with_only_a_phrase_in_common_are_not_sorted():
    r = np.random.default_rng(7)
    noise = lambda n: "".join(r.choice(list(string.ascii_letters), n))
    phrase = noise(30)
    texts = [noise(80) + phrase + noise(80) for _ in range(200)] + [noise(80) + noise(1) + PASSAGE + noise(80) for _ in range(20)] + [c * 130 + noise(9) for c in "xyxy"]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)])
    found = {data[a:b].tobytes(): anchor for a, b, anchor in zip(*passages.segments(data, offsets, 50), strict=True)}
    strings = [{s[i:i + 50] for i in range(len(s) - 49)} for s in found]
    count = collections.Counter(x for own in strings for x in own)
    sharing = np.array([any(count[x] > 1 for x in own) for own in strings])
    kept = passages._may_share(np.frombuffer(b"".join(found), np.uint8), np.array([len(s) for s in found]), 50)
    same_anchor = collections.Counter(found.values())
    assert sharing.any() and kept[sharing].all()
    assert sum(same_anchor[a] > 1 for a in found.values()) > 2 * kept.sum()


def test_language_model(docs, rows):
    tokens = {i: [*SPACED.findall((t or "").translate(LOWER)), None] for i, t, *_ in rows}
    learned = [i for i in tokens if i % 5]
    words = collections.Counter(w for i in learned for w in tokens[i])
    pairs = collections.Counter(p for i in learned for p in zip([0, *tokens[i]], tokens[i]))
    total, once, prior = sum(words.values()), sum(n == 1 for n in words.values()), language_model.PRIOR
    got = found(language_model.text_scores(docs, F.col("doc_id") % 5 != 0))
    for i, own in tokens.items():
        base = sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in own)
        score = sum(math.log10((pairs[v, w] + prior * (words[w] or once) / (total + once)) / ((words[v] if v != 0 else len(learned)) + prior)) for v, w in zip([0, *own], own))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(words[w] > 0 for w in own), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(score, abs=1e-3 * len(own))


def test_a_frequent_word_pair_is_sent_once():
    chunk = pa.table({"chunk": [0], "learned": [pack([1, 0])], "sizes": [pack([1000, 500])], "tokens": [pack(np.zeros(1500, int))]})
    answers = pa.table({"chunk": [0], "shard": [0], "word_ids": [pack([1])], "counts": [pack([1000])]})
    sent = language_model._pairs(1, 1000, 1)(chunk, answers)
    assert unpack_all(sent["words"]).tolist() == [1, 1] and unpack_all(sent["times"]).tolist() == [1, 999]


def test_licenses(docs, rows):
    got = found(licenses.license_matches(docs))
    for i, t, *_ in rows:
        w = ALNUM.findall((t or "").translate(LOWER))
        want = sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(w)) if " ".join(w[k:k + len(phrase.split())]) == phrase)
        assert sorted((m.start, m.label) for m in got[i].matches if m.phrase) == want and got[i].words == len(w)


def test_a_notice_is_found_when_most_of_it_stands_in_a_block(spark):
    notice = next(iter(licenses.NOTICES)).split()
    filler = ["filler"] * 100
    docs = spark.createDataFrame([(1, " ".join([*filler, *notice[:-2], *filler])), (2, " ".join([*filler, *notice[:8], *filler]))], "doc_id long, text string")
    got = found(licenses.license_matches(docs, phrases={"mit license": "mit"}))
    assert {m.label for m in got[1].matches} == {"apache"} and not got[2].matches


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 100 == 1, "b").when(F.col("id") % 3 == 1, "c").alias("source"))
    got = mixing.sampled_copies(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.sampled_copies(docs.repartition(5)).collect()), key=str)
    taken, rows = collections.Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        rows[r.source] = r
        assert 0 <= r.copies <= 3
    assert sum(r.target for r in rows.values()) == pytest.approx(sum(r.source_size for r in rows.values()))
    assert rows["b"].target == pytest.approx(3 * rows["b"].source_size)
    for source, r in rows.items():
        assert taken[source] == pytest.approx(r.target, rel=0.02)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    for result in (exact_dedup.exact_groups(none), simhash.near_duplicates(none), passages.without_repeats(none), mixing.sampled_copies(none),
                   licenses.license_matches(none), decontaminate.contamination(none, items), language_model.text_scores(none, F.lit(True)),
                   quality.quality_scores(none, labels, F.lit(True)), toxicity.toxicity_scores(none, labels, F.lit(True))):
        assert result.collect() == []
    assert not any(r.hit_words for r in decontaminate.contamination(docs, items).collect())


@pytest.mark.parametrize("known", [[], [(-5, 0)], [(i, 1) for i in range(60)]])
def test_toxicity_needs_labels_of_clean_documents(spark, docs, tmp_path, known):
    spark.createDataFrame(known, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.raises(PythonException, match="too few clean documents are labelled"):
        corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()


def test_classifiers_on_held_out_documents(spark):
    # Made-up texts: rude ones hold one of two invented words, poor ones are all symbols.
    r = np.random.default_rng(2)
    plain = lambda: " ".join(r.choice(["river", "stone", "cloud", "walks", "under", "green", "light"], 40))
    rude = lambda: plain() + " " + r.choice(["zorgling", "blarfed"]) + " " + plain()
    rows = [(i, rude() if i % 2 else plain(), i % 2) for i in range(400)]
    docs, labels = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(-1, None)], "doc_id long, text string"), spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, label int")
    got = found(toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 4 < 2))
    assert np.mean([got[i].toxic == x for i, _, x in rows if i % 4 > 1]) > 0.9 and 0 <= got[-1].toxicity <= 1
    poor = spark.createDataFrame([(i, t if x else t.replace(" ", "%% ## ")) for i, t, x in rows] + [(-1, None)], "doc_id long, text string")
    got = found(quality.quality_scores(poor, labels, F.col("doc_id") % 4 < 2))
    assert np.mean([got[i].predicted == x for i, _, x in rows if i % 4 > 1]) > 0.95 and 0 <= got[-1].score <= 1


def test_long_clean_documents_are_not_toxic(spark):
    # Made-up words, most of them rare, so that held-out texts are full of words never seen; two of them are rude.
    r = np.random.default_rng(4)
    word = lambda: "".join(r.choice(["ka", "lo", "mi", "ner", "ost", "pu", "ran", "sil"], r.integers(1, 5)))
    text = lambda rude: " ".join(r.choice(["zorgling", "blarfed"]) if rude and r.random() < 0.05 else word() for _ in range(r.integers(40, 600)))
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1600)]
    docs, labels = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string"), spark.createDataFrame([(i, x) for i, _, x in rows], "doc_id long, label int")
    got = found(toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 40 < 20))
    held = [(x, got[i].toxic) for i, _, x in rows if i % 40 >= 20]
    assert np.mean([toxic for x, toxic in held if not x]) < 0.03 and np.mean([toxic for x, toxic in held if x]) > 0.9
