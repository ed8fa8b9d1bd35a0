"""Removing passages that documents share, found as chunks whose borders their own bytes decide.

A gear hash rolls over each text, and a chunk ends wherever some of the hash's bits
are zero. An insertion therefore moves only the borders near it, and the same
passage gives the same chunks wherever it stands. Of equal chunks the first stays,
by doc_id and then by place.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm.hash_exchange import SETTLED, bucket_count, by_bucket, joined, list_array
from changestream.llm.spans import without_spans
from changestream.llm.stages import written
from changestream.llm.words import SubstringHashes, text_slices

_REACH = 32
_BUCKET_TEXT = 32 << 20
#: Chunks under this size are no evidence of a copy; one or two of them go only with both neighbours.
LEAST_CHUNK = 12


@cache
def _gear() -> np.ndarray:
    return np.random.default_rng(13).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the sum of the last 32 bytes' random values, each shifted left by its distance."""
    total = _gear()[data]
    reach = 1
    while reach < _REACH:
        further = total[:-reach] << np.uint32(reach)
        total = np.concatenate([total[:reach], total[reach:] + further])
        reach *= 2
    return total


def chunk_bounds(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, start) of every chunk; chunks end at the next one's start or with their text.

    Chunks are 2**bits bytes long on average and never part a character. The hash
    needs 32 bytes of the text itself before it can set a border.
    """
    border = (gear_hashes(data) >> np.uint32(32 - bits)) == 0
    border[:-1] &= (data[1:] & 0xC0) != 0x80
    starts = np.flatnonzero(border) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    inside = (starts < len(data)) & (starts - offsets[np.minimum(text, len(offsets) - 1)] >= _REACH)
    filled = np.flatnonzero(np.diff(offsets) > 0)
    starts, text = np.concatenate([starts[inside], offsets[filled]]), np.concatenate([text[inside], filled])
    order = np.argsort(starts, kind="stable")
    return text[order], starts[order]


def without_repeated_chunks(docs: DataFrame, bits: int = 5, least_run: int = 64) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary, whole characters) for each row of `docs` (doc_id, text).

    Runs of repeated chunks of `least_run` bytes or more are removed, so that a short
    phrase that two texts share by chance stays. A null text is empty. Repeats within
    one document go too. Rows that repeat a doc_id must have its text and get the same
    result. A null doc_id is never compared. Other columns are ignored.
    """
    known = docs.where("doc_id is not null").select("doc_id", "text")
    buckets = bucket_count(known, _BUCKET_TEXT)

    def send(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_slices(batch.column(1), 2 << 20):
                if not len(data):
                    continue
                text, start = chunk_bounds(data, offsets, bits)
                end = np.append(start[1:], len(data))
                key, size = SubstringHashes(data).of(start, end), end - start
                large = size >= LEAST_CHUNK
                key, size, owner, start = key[large], size[large], ids[first + text[large]], (start - offsets[text])[large]
                yield _repeats(key, owner, start, size, buckets)

    def meet(block: pa.Table) -> pa.Table:
        key, owner, start, size = (joined(block[name]) for name in ("key", "owner", "start", "size"))
        order, later = _later(key, owner, start)
        own = order[later]
        return pa.table({"doc_id": owner[own], "start": start[own], "end": start[own] + size[own]})

    schema = "bucket int, key array<long>, owner array<long>, start array<int>, size array<int>"
    sent = written(known.mapInArrow(send, schema), "chunks")
    settled = (
        sent.where(F.col("bucket") == SETTLED)
        .select(F.inline(F.arrays_zip("owner", "start", "size")))
        .toDF("doc_id", "start", "size")
        .select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))
    )
    met = sent.where(F.col("bucket") != SETTLED).groupBy("bucket").applyInArrow(meet, "doc_id long, start int, end int")
    return without_spans(docs, met.unionByName(settled), join_gap=2 * LEAST_CHUNK, least_run=least_run)


def _later(key: np.ndarray, owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, then document, then place, and which rows in it follow one of the same key elsewhere.

    The same place of the same document, which repeated rows give, is one occurrence.
    """
    order = np.lexsort((start, owner, key))
    key, owner, start = key[order], owner[order], start[order]
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    return order, (owner != owner[lead]) | (start != start[lead])


def _repeats(key: np.ndarray, owner: np.ndarray, start: np.ndarray, size: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Later copies within the batch as settled, and the first ones for the buckets."""
    order, later = _later(key, owner, start)
    old, first = order[later], order[~later]
    parts = [(SETTLED, {"key": key[old], "owner": owner[old], "start": start[old], "size": size[old]})]
    parts += by_bucket(key[first], buckets, {"owner": owner[first], "start": start[first], "size": size[first]})
    kinds = {"key": pa.int64(), "owner": pa.int64(), "start": pa.int32(), "size": pa.int32()}
    columns = {name: list_array([own[name] for _, own in parts], kind) for name, kind in kinds.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array([bucket for bucket, _ in parts], pa.int32()), **columns})
