"""Exact top-k search by inner product with a vector-approximation file.

Every component is cut to a one-byte cell of an even grid. A scan of the cells
alone bounds each score from both sides. Exact vectors are then read from the
best bound on, until no unread vector can still reach the k-th score found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.llm.vector_grid import best_of_grid, finite

CELLS = 256
_QUERIES_AT_ONCE = 256


def scan_and_verify(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The k rows with the highest inner products for each query, ties to smaller ids, without the query itself.

    Rows and queries hold whole numbers. Sums are exact as long as they fit 64 bits.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    low = rows.min(axis=0, initial=0)
    width = np.maximum((rows.max(axis=0, initial=0) - low) / CELLS, 1e-9)
    codes = np.minimum((rows - low) / width, CELLS - 1).astype(np.uint8)
    scan = codes.astype(np.float32)
    exact_rows, exact_queries = rows.astype(np.int64), queries.astype(np.int64)
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        own = queries[at : at + _QUERIES_AT_ONCE]
        middle = (own * width).astype(np.float32) @ scan.T + (own @ (low + width / 2))[:, None]
        slack = np.abs(own) @ (width / 2)
        slack += 1e-4 * (np.abs(own * width) @ np.full(own.shape[1], float(CELLS)) + np.abs(own) @ np.abs(low + width)) + 1
        for i, scores in enumerate(middle):
            scores[ids == query_ids[at + i]] = -np.inf
            best = _certain(scores, slack[i], exact_rows, exact_queries[at + i], k)
            best = best[scores[best] > -np.inf]
            exact = exact_rows[best] @ exact_queries[at + i]
            first = np.lexsort((best, -exact))[:k]
            found.append((np.full(len(first), query_ids[at + i]), ids[best[first]], exact[first]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _certain(scores: np.ndarray, slack: float, rows: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """The rows to read: from the best bound on until the k-th exact score found is above every other bound."""
    take = min(len(scores), 4 * k)
    while True:
        read = np.argpartition(-scores, take - 1)[:take] if take < len(scores) else np.arange(len(scores))
        if take == len(scores):
            return read
        kth = np.partition(rows[read] @ query, take - k)[take - k]
        if scores[read].min() + slack < kth:
            return read
        take = min(len(scores), max(2 * take, int(np.count_nonzero(scores + slack >= kth)) + 1))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block: int = 32_768, query_block: int = 4_096) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest integer inner products.

    `vectors` has vec_id and embedding; components x count as floor(scale * x).
    Queries are the rows where `is_query` holds, and their candidates are all rows
    with another vec_id; with fewer than k candidates all are returned. Ties go to
    the smaller vec_id. Vectors that are null or hold null or non-finite components
    take no part, and shorter vectors count as ending in zeros. Rows that repeat a
    vec_id are compared as one row if equal. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(finite(F.col("embedding"))).select("vec_id", whole.alias("vector"), is_query.alias("asks")).distinct()

    def search(ids, rows, query_ids, queries):
        return scan_and_verify(ids, rows, query_ids, queries, k)

    return best_of_grid(usable, F.col("asks"), search, k, "long", block, query_block)
