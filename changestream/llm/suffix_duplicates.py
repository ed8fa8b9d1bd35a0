"""Removing passages that already occur in an earlier document, byte for byte.

A byte goes if it lies in a string of `length` bytes that also starts in a
document with a smaller id. Suffixes are compared within buckets, not over the
whole corpus at once:

1. Every string of `length` bytes is assigned to the least of the hashes of the
   shorter strings in it. Neighbouring strings mostly share that hash, so a
   document falls into few stretches, and equal strings always have equal hashes.
2. Only hashes that occur in two documents or more matter. Their stretches meet in
   one bucket each.
3. There the suffixes are put in order, and the previous and next smaller owner in
   that order give each its longest match in an earlier document. What has a match
   of `length` bytes is covered.

A hash that very many documents have would bring all their stretches into one bucket.
The strings of such stretches are compared one by one instead, each in the bucket of
its own hash, and of those that repeat within a batch only the first is sent there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm.hash_exchange import bucket_count, by_bucket, joined, list_array
from changestream.llm.spans import without_spans
from changestream.llm.stages import written
from changestream.llm.words import SubstringHashes, text_slices

_GRAM = 20
_SLICE = 1 << 20
_BUCKET_TEXT = 4 << 20
#: Within a bucket about this much text is compared at a time, which bounds a task's memory.
_PORTION = 3 << 18
_LOW = 2**32 - 1
#: Stretches of a hash that more documents have are compared string by string.
_MOST_COPIES = 1000


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, text, first start, number of starts) for each run of starts that share their least hash."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    least = SubstringHashes(data).of_length(min(_GRAM, length))
    width, reach = 1, length - min(_GRAM, length) + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.searchsorted(offsets, np.arange(len(least)), side="right") - 1
    usable = np.arange(len(least)) + length <= offsets[text + 1]
    new = np.ones(len(least), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (usable[1:] != usable[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(least)))
    keep = usable[first]
    return least[first[keep]], text[first[keep]], first[keep], count[keep]


def _repeated_keys(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """(doc_id, key) of the stretches whose key occurs in two documents or more.

    Within a bucket 32 bits tell keys apart, whatever the size of the corpus, because
    the number of buckets grows with it. A rare mix-up only adds a stretch to compare.
    """

    def send(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_slices(batch.column(1), _SLICE):
                key, text, _, _ = stretches(data, offsets, length)
                if not len(key):
                    continue
                order = np.argsort(key, kind="stable")
                leads = np.append(True, np.diff(key[order]) != 0)
                group = np.cumsum(leads) - 1
                several = np.bincount(group, weights=np.append(0, np.diff(text[order]) != 0) * ~leads)[group] > 0
                settled, asks = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
                settled[order], asks[order] = several, leads | ~several
                owner = ids[first + text]
                parts = [(-1 - int(key[0] % np.uint64(buckets)), {"key": key[settled], "owner": owner[settled]})]
                yield _block([*parts, *by_bucket(key[asks], buckets, {"owner": owner[asks]})], ("key", "owner"))

    def repeated(bucket: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        key, owner = joined(block["key"]), joined(block["owner"])
        if bucket[0].as_py() >= 0 and len(key):
            order = np.argsort(key, kind="stable")
            key, owner = key[order], owner[order]
            leads = np.append(True, np.diff(key) != 0)
            group = np.cumsum(leads) - 1
            several = np.bincount(group, weights=np.append(0, np.diff(owner) != 0) * ~leads)[group] > 0
            key, owner = key[several], owner[several]
        return pa.table({"doc_id": owner, "key": key})

    sent = docs.select("doc_id", "text").mapInArrow(send, "bucket int, key array<int>, owner array<long>")
    return sent.groupBy("bucket").applyInArrow(repeated, "doc_id long, key int")


_KINDS = {"key": pa.int32(), "string": pa.int64(), "owner": pa.int64(), "start": pa.int32(), "count": pa.int32()}


def _block(parts: list[tuple[int, dict[str, np.ndarray]]], names: Sequence[str]) -> pa.RecordBatch:
    columns = {name: list_array([own[name] for _, own in parts], _KINDS[name]) for name in names}
    return pa.RecordBatch.from_pydict({"bucket": pa.array([bucket for bucket, _ in parts], pa.int32()), **columns})


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of `data` sorted by their first `depth` bytes, and each one's class of equal beginnings.

    The first up to eight bytes are compared as one number. Ranks of short
    beginnings are then combined to those of twice the length, as long as needed.
    Zeros stand for what lies beyond the end.
    """

    def further(values: np.ndarray, step: int) -> np.ndarray:
        return np.append(values[step:], np.zeros(min(step, len(values)), dtype=values.dtype))

    rank, known = data.astype(np.uint64), 1
    while known < min(depth, 8):
        step = min(known, min(depth, 8) - known)
        rest = further(rank, step) & np.uint64(2 ** (8 * step) - 1)
        rank, known = (rank << np.uint64(8 * step)) | rest, known + step
    order, rank = _ranked(rank)
    while known < depth:
        step = min(known, depth - known)
        order, rank = _ranked((rank << np.uint64(32)) | further(rank, step))
        known += step
    return order, rank


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the values, and each one's rank from 1 with equal values ranked alike."""
    order = np.argsort(values)
    own = values[order]
    rank = np.empty(len(values), dtype=np.uint64)
    rank[order] = np.cumsum(np.append(True, own[1:] != own[:-1])[: len(own)])
    return order, rank


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value the nearest earlier place with a smaller one, or -1."""
    at = np.arange(len(values)) - 1
    open_places = np.flatnonzero((at >= 0) & (values[at] >= values))
    while len(open_places):
        at[open_places] = at[at[open_places]]
        still = at[open_places]
        open_places = open_places[(still >= 0) & (values[still] >= values[open_places])]
    return at


def has_earlier_match(data: np.ndarray, owner: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix shares its first `depth` bytes with one of a smaller owner.

    In suffix order the longest such match is with the previous or the next suffix
    whose owner is smaller.
    """
    order, rank = suffix_order(data, depth)
    values, classes = owner[order], rank[order]
    before = smaller_before(values)
    after = len(values) - 1 - smaller_before(values[::-1])[::-1]
    found = (before >= 0) & (classes[before] == classes)
    after_place = np.minimum(after, len(values) - 1)
    found |= (after < len(values)) & (classes[after_place] == classes)
    out = np.zeros(len(data), dtype=bool)
    out[order] = found
    return out


def _common_keys(by_doc: DataFrame) -> np.ndarray:
    """The keys that more than `_MOST_COPIES` documents have."""
    counts = by_doc.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("copies"))
    return counts.where(F.col("copies") > _MOST_COPIES).select("key").toArrow()["key"].to_numpy()


def _has_smaller_owner(content: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether the same content also occurs with a smaller owner."""
    order = np.lexsort((owner, content))
    leads = np.append(True, content[order][1:] != content[order][:-1])[: len(order)]
    first_owner = owner[order][np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    out = np.zeros(len(order), dtype=bool)
    out[order] = owner[order] > first_owner
    return out


def _runs(at: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and length of each run of neighbouring places with the same value."""
    first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (value[1:] != value[:-1]))[: len(at)])
    return first, np.diff(np.append(first, len(at)))


def _strings_apart(data, offsets, ids, text, start, count, length, buckets):
    """Blocks of the single strings of stretches: below 0 those with an earlier match among them, from `buckets` on the others."""
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    text = np.repeat(text, count)
    string, owner, place = SubstringHashes(data).of(at, at + length), ids[text], at - offsets[text]
    none = np.zeros(0, dtype=np.int64)
    settled = _has_smaller_owner(string, owner)
    if settled.any():
        run, size = _runs(at[settled], text[settled])
        columns = {"owner": owner[settled][run], "start": place[settled][run], "count": size}
        yield -1 - int(string[0] % np.uint64(buckets)), {"key": none, "string": none, **columns}
    string, owner, place, at = string[~settled], owner[~settled], place[~settled], at[~settled]
    run, size = _runs(at, string)
    for bucket, own in by_bucket(string[run], buckets, {"owner": owner[run], "start": place[run], "count": size}):
        yield buckets + bucket, {**own, "key": none, "string": own["key"]}


def _covered(docs: DataFrame, by_doc: DataFrame, length: int, buckets: int) -> DataFrame:
    """(doc_id, start, end) of bytes with an earlier match of `length` bytes; spans may touch and overlap.

    `by_doc` has the repeated keys of each document (doc_id, keys).
    """
    with_text = docs.select("doc_id", "text").join(by_doc, "doc_id")
    common = docs.sparkSession.sparkContext.broadcast(_common_keys(by_doc))

    def send(batches):
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(2)
            for first, data, offsets in text_slices(batch.column(1), _SLICE):
                key, text, start, count = stretches(data, offsets, length)
                own = keys[first : first + len(offsets) - 1]
                wanted = (np.repeat(np.arange(len(own)), np.diff(own.offsets.to_numpy())) << 32) | (own.flatten().to_numpy().astype(np.int64) & _LOW)
                hit = np.isin((text << 32) | (key & np.uint64(_LOW)).astype(np.int64), wanted)
                key, text, start, count = key[hit], text[hit], start[hit], count[hit]
                apart = np.isin(key.astype(np.uint32).view(np.int32), common.value)
                parts = []
                if apart.any():
                    parts += _strings_apart(data, offsets, ids[first:], text[apart], start[apart], count[apart], length, buckets)
                    key, text, start, count = key[~apart], text[~apart], start[~apart], count[~apart]
                pieces = [b""] * len(parts)
                columns = {"owner": ids[first + text], "start": start - offsets[text], "count": count, "lo": start, "hi": start + count + length - 1}
                for bucket, own in by_bucket(key, buckets, columns):
                    parts.append((bucket, {**own, "string": own["key"][:0]}))
                    pieces.append(b"".join([data[a:b].tobytes() for a, b in zip(own["lo"], own["hi"], strict=True)]))
                yield _block(parts, tuple(_KINDS)).append_column("pieces", pa.array(pieces, pa.binary()))

    def covered(bucket: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        key, string, owner, start, count = (joined(block[name]) for name in _KINDS)
        ends_at = start + count + length - 1
        if not 0 <= bucket[0].as_py() < buckets:
            found = _has_smaller_owner(string, owner) if bucket[0].as_py() >= 0 else np.ones(len(owner), dtype=bool)
            return pa.table({"doc_id": owner[found], "start": start[found], "end": ends_at[found].astype(np.int32)})
        data = np.frombuffer(b"".join(block["pieces"].to_pylist()), dtype=np.uint8)
        ends = np.cumsum(count.astype(np.int64) + length - 1)
        begins = ends - count - length + 1
        doc_id, lo, hi = earlier_matches(data, begins, ends, key, owner, start, length)
        return pa.table({"doc_id": doc_id, "start": lo.astype(np.int32), "end": hi.astype(np.int32)})

    schema = "bucket int, key array<int>, string array<long>, owner array<long>, start array<int>, count array<int>, pieces binary"
    blocks = with_text.mapInArrow(send, schema)
    return blocks.groupBy("bucket").applyInArrow(covered, "doc_id long, start int, end int")


def _key_portions(key: np.ndarray, sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """The places of all keys in portions of about `limit` bytes; equal keys are in one portion, however large."""
    order = np.argsort(key, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    leads = np.append(True, np.diff(key[order]) != 0)[: len(order)]
    portion = before[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))] // limit
    return np.split(order, np.flatnonzero(np.diff(portion)) + 1)


def earlier_matches(data, begins, ends, key, owner, start, length) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (owner, start, end) of the given pieces of `data` with a match of `length` bytes in one of their key with a smaller owner."""
    spans = [(owner[:0], start[:0], start[:0])]
    for own in _key_portions(key, ends - begins, _PORTION):
        spans += _matches_of_keys(data, begins[own], ends[own], key[own], owner[own], start[own], length)
    doc_id, lo, hi = (np.concatenate(x) for x in zip(*spans, strict=True))
    return doc_id, lo, hi


def _matches_of_keys(data, begins, ends, key, owner, start, length):
    """The spans of `earlier_matches` within one portion, as several groups."""
    text, *_ = _laid_out(data, begins, ends, length)
    ends = np.cumsum(ends - begins)
    begins = np.append(0, ends)[:-1]
    whole = _has_smaller_owner(SubstringHashes(text).of(begins, ends), owner)
    spans = [(owner[whole], start[whole], start[whole] + (ends - begins)[whole])]

    left = np.flatnonzero(~whole)
    _, group, sizes = np.unique(key[left], return_inverse=True, return_counts=True)
    left = left[sizes[group] > 1]
    if len(left):
        spans.append(_matched(text, begins[left], ends[left], owner[left], start[left], length))
    return spans


def _matched(data, begins, ends, owner, start, length):
    """Spans of the given pieces of `data` whose suffixes have an earlier match of `length` bytes.

    Pieces without any string of that length that occurs twice, judged by hashes,
    are left out before the suffixes are put in order.
    """
    text, piece, inner, usable = _laid_out(data, begins, ends, length)
    strings = np.flatnonzero(usable)
    hashes = SubstringHashes(text).of_length(length)[strings]
    order = np.argsort(hashes)
    twice = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    some = np.unique(piece[strings[order[np.concatenate([twice, twice + 1])]]])
    begins, ends, owner, start = begins[some], ends[some], owner[some], start[some]

    text, piece, inner, usable = _laid_out(data, begins, ends, length)
    late = np.iinfo(np.int64).max  # what runs on into the next piece is no earlier match of anything
    at = np.flatnonzero(has_earlier_match(text, np.where(usable, owner[piece], late), length) & usable)
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(piece[at]) != 0))
    lo, hi = at[np.append(0, breaks + 1)[: len(at)]], at[np.append(breaks, len(at) - 1)[: len(at)]]
    return owner[piece[lo]], start[piece[lo]] + inner[lo], start[piece[lo]] + inner[hi] + length


def _laid_out(data, begins, ends, length):
    """The pieces one after another: bytes, piece numbers, places within the piece, and where a whole string starts."""
    sizes = ends - begins
    piece = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return data[begins[piece] + inner], piece, inner, inner <= sizes[piece] - length


def without_earlier_passages(docs: DataFrame, length: int = 50, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) for each row of `docs` (doc_id, text).

    Every byte in a string of `length` bytes that also starts in a document with a
    smaller doc_id is removed. Strings are judged on the given texts, so the first
    copy of a passage always stays, and matches never cross documents. A null text
    is empty. Rows that repeat a doc_id must have its text; they are no earlier than
    each other and get the same result. A null doc_id is never compared. `kept` can
    begin or end inside a character. Of other columns those named in `keep` follow.
    """
    known = docs.where("doc_id is not null")
    buckets = bucket_count(known, _BUCKET_TEXT)
    by_doc = _repeated_keys(known, length, buckets).groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    covered = written(_covered(known, written(by_doc, "repeated-keys"), length, buckets), "covered-spans")
    return without_spans(docs, covered, keep=keep)
