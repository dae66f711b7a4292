"""Remove passages that repeat across documents, with suffix arrays.

Every run of `length` bytes that also starts in an earlier document is removed.
Suffix arrays need equal strings in one shard, so texts are cut where their
content says: each string of `length` bytes is known by the smallest hash among
the short strings in it, its anchor, and strings with the same anchor go to the
same shard wherever they stand.

1. Anchors are compared across documents; most occur in one document only and
   end here, which keeps what follows small.
2. Segments (neighbouring strings with one anchor) around shared anchors are cut
   out. Equal segments of a bucket of documents are sent once, however many
   documents share them. Where an anchor stands in very many documents, amid
   text that differs in each, its strings are segments of their own that go to
   shards by their whole content, so no shard gets them all.
3. A segment that stays the only one with its anchor has no string in common with
   another. Each shard sorts the suffixes of all others by induction, and common
   prefixes of `length` bytes show in which document each string comes first.
4. The answers return to the buckets; found ranges merge and are cut out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.packing import pack, unpack, unpack_all
from jobpulse.llm.suffix_array import common_prefixes, suffix_array
from jobpulse.llm.text import span_hashes, text_slices, window_hashes
from jobpulse.plans.materialize import cut_lineage

LENGTH, GRAM = 50, 20
#: Text that a task holds at a time, about.
BUCKET_BYTES = 8_000_000
#: Documents that may meet in one shard because they share an anchor.
ANCHOR_DOCUMENTS = 40_000
#: Strings in a segment, at most. Only text that repeats itself, such as a long run of one character, has more with one anchor.
SEGMENT_STRINGS = 64
#: Text that is hashed at a time.
BLOCK_BYTES = 32_000
NO_ID = np.iinfo(np.int64).max


def _ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)


def _spread(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... with `many` numbers from each."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def _spread_by(first: np.ndarray, many: np.ndarray, step: int) -> np.ndarray:
    """first[0], first[0] + step, ... with `many` numbers from each."""
    return np.repeat(first, many) + step * _spread(np.zeros_like(many), many)


def _short(anchor: np.ndarray, shards: int) -> np.ndarray:
    """The shard of an anchor with 32 bits of the rest: enough to rule out most; equal strings are compared later."""
    shards = np.uint64(shards)
    return (anchor // shards).astype(np.uint32).astype(np.uint64) * shards + anchor % shards


def _anchor_changes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a string has another anchor than the string before it, and these anchors; a block at a time, which stays in the processor's cache."""
    places, anchors, before = [], [], None
    for a in range(0, len(data) - length + 1, BLOCK_BYTES):
        least, reach, need = window_hashes(data[a:a + BLOCK_BYTES + length - 1], GRAM), 1, length - GRAM + 1
        while reach < need:
            step = min(reach, need - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        new = np.flatnonzero(least[1:] != least[:-1]) + 1
        if before is None or least[0] != before:
            new = np.concatenate(([0], new))
        places.append(a + new)
        anchors.append(least[new])
        before = least[-1]
    return np.concatenate(places), np.concatenate(anchors)


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and anchor of each run of neighbouring strings with the same anchor, long runs in parts."""
    whole = np.diff(offsets) >= length
    if not whole.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first, past = offsets[:-1][whole], offsets[1:][whole] - length + 1
    change, anchor = _anchor_changes(data, length)
    # Runs start at changes inside a text and at the start of each text.
    text = np.searchsorted(first, change, "right") - 1
    inside = (text >= 0) & (change > first[text]) & (change < past[text])
    start = np.sort(np.concatenate((first, change[inside])))
    end = np.minimum(np.append(start[1:], len(data)), past[np.searchsorted(first, start, "right") - 1])
    anchor, strings = anchor[np.searchsorted(change, start, "right") - 1], end - start
    if strings.max() > SEGMENT_STRINGS:
        parts = -(-strings // SEGMENT_STRINGS)
        start, end, anchor = _spread_by(start, parts, SEGMENT_STRINGS), np.repeat(end, parts), np.repeat(anchor, parts)
        end = np.minimum(end, start + SEGMENT_STRINGS)
    return start, end + length - 1, anchor


def _strings_apart(data: np.ndarray, start: np.ndarray, end: np.ndarray, short: np.ndarray, apart: np.ndarray, shards: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments, with each string of those marked `apart` as a segment that is its own anchor."""
    many = np.where(apart, end - start - length + 1, 1)
    start, end, short, apart = _spread(start, many), np.repeat(end, many), np.repeat(short, many), np.repeat(apart, many)
    end[apart] = start[apart] + length
    short[apart] = _short(span_hashes(data, start[apart], end[apart]), shards)
    return start, end, short


def _anchor_rows(shards: int, length: int):
    """For each shard, the different (anchor, document) pairs of a batch."""
    def of(batches):
        for batch in batches:
            ids, buckets, parts = _ids(batch.column(0)), batch.column(2).to_numpy().astype(np.int32), []
            for a, _, data, offsets in text_slices(batch.column(1)):
                start, _, anchor = segments(data, offsets, length)
                doc = a + np.searchsorted(offsets, start, "right") - 1
                order = np.argsort(anchor, kind="stable")
                by_anchor, by_doc = anchor[order], doc[order]
                new = np.ones(len(order), bool)
                new[1:] = (by_anchor[1:] != by_anchor[:-1]) | (by_doc[1:] != by_doc[:-1])
                own = np.sort(order[new])
                parts.append((anchor[own], doc[own].astype(np.int32)))
            if not parts:
                continue
            anchor, doc = (np.concatenate(x) for x in zip(*parts, strict=True))
            shard = (anchor % np.uint64(shards)).astype(np.min_scalar_type(shards))
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            short, doc = (anchor[order] // np.uint64(shards)).astype(np.uint32), doc[order]
            for s in np.flatnonzero(np.diff(cuts)):
                places = doc[cuts[s]:cuts[s + 1]]  # in order
                new = np.concatenate(([True], places[1:] != places[:-1]))
                own, which = places[new], np.cumsum(new) - 1
                yield pa.RecordBatch.from_arrays([pa.array([s]), *(pa.array([x.tobytes()], pa.binary()) for x in (short[cuts[s]:cuts[s + 1]], which.astype(np.int32), ids[own], buckets[own]))], ["shard", "anchors", "places", "ids", "buckets"])

    return of


def _shared_anchors(most: int):
    """Anchors of a shard that stand in several documents, sent to the buckets of these documents; `frequent` marks those in over `most`."""
    def of(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        anchors = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["anchors"]])
        places = [np.frombuffer(x.as_py(), np.int32) for x in table["places"]]
        doc = np.concatenate([np.frombuffer(x.as_py(), np.int64)[p] for x, p in zip(table["ids"], places, strict=True)])
        bucket = np.concatenate([np.frombuffer(x.as_py(), np.int32)[p] for x, p in zip(table["buckets"], places, strict=True)])
        order = np.argsort(anchors, kind="stable")
        anchors, doc, bucket = anchors[order], doc[order], bucket[order]
        first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        several = np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)
        documents = np.diff(np.append(first, len(anchors)))
        shared = np.repeat(several, documents)
        pairs = np.unique(bucket[shared].astype(np.uint64) << np.uint64(32) | anchors[shared])
        sent = (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        frequent = np.isin(sent, anchors[first[documents > most]])
        own, cuts = np.unique((pairs >> np.uint64(32)).astype(np.int64), return_index=True)
        parts = [[x.tobytes() for x in np.split(values, cuts[1:])] if len(own) else [] for values in (sent, frequent)]
        return pa.table({"bucket": pa.array(own), "shard": pa.array(np.full(len(own), shard)), "anchors": pa.array(parts[0], pa.binary()), "frequent": pa.array(parts[1], pa.binary())})

    return of


def _occurrences(docs: pa.Table, shared: pa.Table, shards: int, length: int) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Segments of a bucket's documents whose anchor is shared, by shard and content, and the bytes of each different one.

    The order depends on contents alone, so it is the same whenever the bucket is read.
    """
    known = [np.frombuffer(a.as_py(), np.uint32).astype(np.uint64) * np.uint64(shards) + np.uint64(s.as_py()) for s, a in zip(shared["shard"], shared["anchors"], strict=True)]
    known = np.concatenate(known) if known else np.zeros(0, np.uint64)
    frequent = known[np.concatenate([np.frombuffer(f.as_py(), bool) for f in shared["frequent"]])] if len(known) else known
    known = np.unique(known)
    ids = _ids(docs["doc_id"]) if len(docs) else np.zeros(0, np.int64)
    columns, contents = [[np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4]], []
    for a, _, data, offsets in text_slices(docs["text"]) if len(known) and len(docs) else ():
        start, end, anchor = segments(data, offsets, length)
        short = _short(anchor, shards)
        own = known[np.minimum(np.searchsorted(known, short), len(known) - 1)] == short
        start, end, short = start[own], end[own], short[own]
        if len(frequent):
            start, end, short = _strings_apart(data, start, end, short, np.isin(short, frequent), shards, length)
        doc = np.searchsorted(offsets, start, "right") - 1
        columns.append([span_hashes(data, start, end), short, ids[a + doc], a + doc, start - offsets[doc], end - start])
        contents.append((data, start))
    hashes, anchor, doc, row, start, size = (np.concatenate(x) for x in zip(*columns, strict=True))
    shard = (anchor % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((hashes, shard))
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))[:len(order)]
    which = np.cumsum(new) - 1
    first, took, slices = order[new], 0, []
    for data, at in contents:
        inside = (first >= took) & (first < took + len(at))
        slices.append((inside, data, at[first[inside] - took]))
        took += len(at)
    return {"which": which, "doc": doc[order], "row": row[order], "start": start[order], "shard": shard[first], "anchor": anchor[first], "size": size[first], "new": np.flatnonzero(new)}, slices


def _shared_segments(shards: int, length: int):
    """Send each different segment of a bucket, with its first document, to the shard of its anchor."""
    def of(docs: pa.Table, shared: pa.Table) -> pa.Table:
        found, slices = _occurrences(docs, shared, shards, length)
        size, shard = found["size"], found["shard"]
        least = np.minimum.reduceat(found["doc"], found["new"]) if len(size) else size
        begin, content = np.cumsum(size) - size, np.empty(int(size.sum()), np.uint8)
        for inside, data, start in slices:
            content[_spread(begin[inside], size[inside])] = data[_spread(start, size[inside])]
        own, cuts = np.unique(shard, return_index=True)
        cuts = [*cuts.tolist(), len(shard)]
        begin = np.append(begin, len(content))
        bucket = (docs if len(docs) else shared)["bucket"][0].as_py()
        rows = [{"shard": int(s), "bucket": bucket, "sizes": pack(size[a:b]), "least": pack(least[a:b]), "anchors": (found["anchor"][a:b] // np.uint64(shards)).astype(np.uint32).tobytes(),
                 "content": pa.Codec("zstd", 1).compress(content[begin[a]:begin[b]].tobytes(), asbytes=True)} for s, a, b in zip(own, cuts, cuts[1:], strict=False)]
        return pa.Table.from_pylist(rows, pa.schema([("shard", pa.int64()), ("bucket", pa.int64()), *((n, pa.binary()) for n in ("sizes", "least", "anchors", "content"))]))

    return of


def _runs(data: np.ndarray, sizes: np.ndarray, least: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each string of `length` bytes in some segments, the first document with it: (segment, from, size, document) of runs of neighbours."""
    text = np.ones(len(data) + len(sizes) + 1, np.uint16)
    begin = np.cumsum(sizes + 1) - sizes - 1
    text[_spread(begin, sizes)] = data.astype(np.uint16) + 2
    text[-1] = 0
    array = suffix_array(text)
    group = np.flatnonzero(common_prefixes(text, array)[array] < length)
    owner = np.append(np.repeat(least, sizes + 1), NO_ID)[array]
    first = np.empty(len(text), np.int64)
    first[array] = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(text))))
    many = sizes - length + 1
    at, segment = _spread(begin, many), np.repeat(np.arange(len(sizes)), many)
    first = first[at]
    new = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (segment[1:] != segment[:-1]))))
    return segment[new], at[new] - begin[segment[new]], np.diff(np.append(new, len(at))) + length - 1, first[new]


def _may_share(data: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Which of some different segments can have a string of `length` bytes in common with another.

    Such a string reaches at least `side` bytes beyond its anchor's short string on one
    side, so the segments also agree there. This rules out most that merely have a phrase in common.
    """
    begin, side = np.cumsum(sizes) - sizes, (length - GRAM + 1) // 2
    hashes = np.concatenate((window_hashes(data, GRAM), np.zeros(GRAM - 1, np.uint64)))
    grams = sizes - GRAM + 1
    at, segment = _spread(begin, grams), np.repeat(np.arange(len(sizes)), grams)
    hashes = hashes[at]
    least = np.minimum.reduceat(hashes, np.cumsum(grams) - grams)
    anchor = np.flatnonzero(hashes == least[segment])
    at, segment, shared = at[anchor], segment[anchor], np.zeros(len(sizes), bool)
    for start, end in ((at - side, at + GRAM), (at, at + GRAM + side)):
        inside = (start >= begin[segment]) & (end <= (begin + sizes)[segment])
        key, own = span_hashes(data, start[inside], end[inside]), segment[inside]
        order = np.argsort(key, kind="stable")  # segments stay in order
        key, own = key[order], own[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))[:len(key)]
        several = own[first] != own[np.append(first[1:], len(key))[:len(first)] - 1]
        shared[own[np.repeat(several, np.diff(np.append(first, len(key))))]] = True
    return shared


def _first_documents(length: int):
    """Answer every bucket, for each of its segments in a shard, which document has its strings first."""
    def of(table: pa.Table) -> pa.Table:
        sizes, least = [unpack(x.as_py()) for x in table["sizes"]], unpack_all(table["least"])
        data = np.concatenate([np.frombuffer(pa.Codec("zstd").decompress(x.as_py(), int(s.sum()), asbytes=True), np.uint8) for x, s in zip(table["content"], sizes, strict=True)])
        anchors = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["anchors"]])
        cuts, sizes = np.cumsum([len(s) for s in sizes])[:-1], np.concatenate(sizes)
        begin = np.cumsum(sizes) - sizes
        _, at, which = np.unique(span_hashes(data, begin, begin + sizes), return_index=True, return_inverse=True)
        first = np.full(len(at), NO_ID)
        np.minimum.at(first, which, least)
        _, same, times = np.unique(anchors[at], return_inverse=True, return_counts=True)
        met, apart = np.flatnonzero(times[same] > 1), np.ones(len(at), bool)
        if len(met):
            met = met[_may_share(data[_spread(begin[at][met], sizes[at][met])], sizes[at][met], length)]
        apart[met] = False
        alone = np.flatnonzero(apart)
        runs = [(alone, np.zeros(len(alone), np.int64), sizes[at][alone], first[alone])]
        if len(met):
            segment, *rest = _runs(data[_spread(begin[at][met], sizes[at][met])], sizes[at][met], first[met], length)
            runs.append((met[segment], *rest))
        segment, start, size, doc = (np.concatenate(x) for x in zip(*runs, strict=True))
        order = np.argsort(segment, kind="stable")
        many = np.bincount(segment, minlength=len(at))
        upto = np.cumsum(many) - many
        rows = []
        for shard, bucket, own in zip(table["shard"], table["bucket"], np.split(which, cuts), strict=True):
            run = order[_spread(upto[own], many[own])]
            rows.append({"bucket": bucket.as_py(), "shard": shard.as_py(), "many": pack(many[own]), "start": pack(start[run]), "size": pack(size[run]), "least": pack(doc[run])})
        return pa.Table.from_pylist(rows)

    return of


def _ranges(docs: pa.Table, answers: pa.Table, shards: int, length: int) -> np.ndarray:
    """(row, start, end) of all repeated ranges of a bucket."""
    is_shared = answers["anchors"].is_valid() if len(answers) else None
    if not len(docs) or not len(answers):
        return np.zeros((0, 3), np.int64)
    found, _ = _occurrences(docs, answers.filter(is_shared), shards, length)
    answers = answers.filter(answers["many"].is_valid()).sort_by("shard")
    many, start, size, least = (unpack_all(answers[c]) for c in ("many", "start", "size", "least"))
    which = found["which"]
    run, own = _spread((np.cumsum(many) - many)[which], many[which]), np.repeat(np.arange(len(which)), many[which])
    repeated = least[run] < found["doc"][own]
    run, own = run[repeated], own[repeated]
    begin = found["start"][own] + start[run]
    return np.column_stack((found["row"][own], begin, begin + size[run]))


def _kept(docs: pa.Table, where: np.ndarray) -> pa.Table:
    """Cut ranges out of the documents of a bucket: what stays of each, and the merged spans that went."""
    ids, done = (_ids(docs["doc_id"]) if len(docs) else np.zeros(0, np.int64)), []
    where = where[np.lexsort((where[:, 1], where[:, 0]))]
    for a, b, data, offsets in text_slices(docs["text"]) if len(docs) else ():
        low, high = np.searchsorted(where[:, 0], np.arange(a, b)), np.searchsorted(where[:, 0], np.arange(a, b), "right")
        for i in range(b - a):
            text, own = data[offsets[i]:offsets[i + 1]], where[low[i]:high[i], 1:]
            spans = []
            if len(own):
                reach = np.maximum.accumulate(own[:, 1])
                first = np.flatnonzero(np.concatenate(([True], own[1:, 0] > reach[:-1])))
                spans = np.column_stack((own[first, 0], reach[np.append(first[1:], len(own)) - 1])).tolist()
            stays = np.ones(len(text), bool)
            for x, y in spans:
                stays[x:y] = False
            kept = text[stays].tobytes()
            done.append((None if ids[a + i] == NO_ID else int(ids[a + i]), len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept, [{"start": x, "end": y} for x, y in spans]))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "spans"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
    return pa.table([pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)], names=names)


def without_repeats(docs: DataFrame, length: int = LENGTH, anchor_documents: int = ANCHOR_DOCUMENTS) -> DataFrame:
    """Cut repeated passages out of every row of (doc_id, text).

    Texts are UTF-8 bytes. A byte goes if a string of `length` bytes over it also
    starts in a document with a smaller doc_id; overlaps count, and strings are
    judged before anything is cut. Returns doc_id, n_bytes, n_removed, n_spans,
    kept_sha256, kept (the remaining bytes) and spans (start, end), one row per
    input row. Null texts are empty, rows without a doc_id come last, and rows that
    share one don't count as different documents. `anchor_documents` decides how the
    work is spread, not what is found.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    # By content too, so that rows without an id, or with the same one, don't all meet.
    parts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).alias("bucket"))
    anchors = parts.mapInArrow(_anchor_rows(buckets, length), "shard long, anchors binary, places binary, ids binary, buckets binary")
    shared = cut_lineage(anchors.groupBy("shard").applyInArrow(_shared_anchors(anchor_documents), "bucket long, shard long, anchors binary, frequent binary"), "shared-anchors")
    sent = parts.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        _shared_segments(buckets, length), "shard long, bucket long, sizes binary, least binary, anchors binary, content binary")
    answers = sent.groupBy("shard").applyInArrow(_first_documents(length), "bucket long, shard long, many binary, start binary, size binary, least binary")

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        return _kept(docs, _ranges(docs, answers, buckets, length))

    return parts.groupBy("bucket").cogroup(answers.unionByName(shared, allowMissingColumns=True).groupBy("bucket")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, spans array<struct<start:long,end:long>>")
