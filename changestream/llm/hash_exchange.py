"""Finding values that occur in several places of a corpus, through blocks of hashes.

Each batch of documents sends its hashes as a few long arrays, one per bucket of
hash values, instead of one row per hash. A bucket then sees all occurrences of
its values. What repeats within a batch is settled there, and only its first
occurrence is sent on, so a value that a third of all documents share arrives
once per batch and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: The bucket number of occurrences whose batch already shows that they repeat.
SETTLED = -1


def bucket_count(docs: DataFrame, text_bytes: int) -> int:
    """How many buckets keep each to the hashes of about `text_bytes` of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(16, -(-total // text_bytes))


def by_bucket(keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The rows of each bucket of `keys` in their order, with the keys as column `key`.

    The bucket depends on the upper half of a key only.
    """
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16 if buckets < 2**16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for i, (lo, hi) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends, strict=True)):
        if hi > lo:
            own = order[lo:hi]
            yield i, {"key": keys[own], **{name: values[own] for name, values in columns.items()}}


def list_array(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list for each of the arrays."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    width = kind.to_pandas_dtype()
    values = np.concatenate([a.astype(width) for a in arrays]) if arrays else np.zeros(0, width)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def joined(lists: pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists in one array."""
    return lists.combine_chunks().flatten().to_numpy()
