"""Cutting byte spans out of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_spans(docs: DataFrame, spans: DataFrame, join_gap: int = 0, least_run: int = 1, keep: Sequence[str] = ()) -> DataFrame:
    """Each text of `docs` (doc_id, text) as UTF-8 bytes without its `spans` (doc_id, start, end).

    Gives doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (binary).
    Spans with up to `join_gap` bytes between them are one run, and runs shorter than
    `least_run` bytes stay in the text. Columns of `docs` named in `keep` follow.
    """
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches):
        for batch in batches:
            rows = []
            own = batch.column(2)
            for i, text in enumerate(batch.column(1)):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                removed = runs = 0
                if own[i].is_valid:
                    fields = own[i].values
                    order = np.argsort(fields.field(0).to_numpy())
                    lo, hi = fields.field(0).to_numpy()[order], np.maximum.accumulate(fields.field(1).to_numpy()[order])
                    new = np.flatnonzero(np.append(True, lo[1:] > hi[:-1] + join_gap))
                    lo, hi = lo[new], hi[np.append(new[1:] - 1, len(hi) - 1)]
                    long = hi - lo >= least_run
                    lo, hi = lo[long].tolist(), hi[long].tolist()
                    removed, runs, size = sum(hi) - sum(lo), len(lo), len(data)
                    data = b"".join([data[a:b] for a, b in zip([0, *hi], [*lo, size], strict=True)])
                rows.append((len(data) + removed, removed, runs, data))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)] if rows else []
            if rows:
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *keep]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *batch.columns[3:]], names=names)

    joined = docs.select("doc_id", "text", *keep).join(by_doc, "doc_id", "left").select("doc_id", "text", "spans", *keep)
    others = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary" + others)
