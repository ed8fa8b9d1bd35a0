"""Comparing a growing set of query vectors with all vectors, in cells of bounded size.

Both sides are dealt into blocks by a hash of their id, and each pair of blocks
is one cell. A cell returns its own best few per query, and a window over those
gives the final ones. So no side is ever broadcast or gathered whole, and the
result grows with the queries only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.llm.stages import written

#: (ids of the rows, their vectors, ids of the queries, their vectors) -> (query, row, score) arrays
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def as_matrix(vectors: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of doubles as the rows of a matrix; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    width = max(int(lengths.max(initial=0)), width or 0)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def best_rows(query: np.ndarray, row: np.ndarray, score: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `keep` highest scores of each query, ties to the smaller row."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < keep
    return query[best], row[best], score[best]


def best_of_grid(
    vectors: DataFrame, is_query: Column, search: Search, keep: int, score_type: str, block: int, query_block: int
) -> DataFrame:
    """(query_id, rank, vec_id, score) with the `keep` highest scores of each query; ties go to the smaller vec_id.

    `vectors` has vec_id and vector (array<double>), without nulls. `search` gets
    one cell and returns at least its `keep` best rows for each query. `block` and
    `query_block` bound the rows of a cell.
    """
    rows = written(vectors.select("vec_id", "vector", is_query.alias("is_query")), "vectors")
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = -(-total // block) or 1, -(-queries // query_block) or 1
    place = F.xxhash64("vec_id")

    def dealt(side: DataFrame, asks: bool, n: int, own: str, others: int, other: str) -> DataFrame:
        """Each row in its own block on one axis, and in every block on the other."""
        blocks = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        own_block = F.pmod(place, F.lit(n)).cast("int")
        return side.select("vec_id", "vector", F.lit(asks).alias("asks"), own_block.alias(own), blocks.alias(other))

    data, asked = dealt(rows, False, across, "x", down, "y"), dealt(rows.where("is_query"), True, down, "y", across, "x")

    def cell(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, matrix = table["vec_id"].to_numpy(), as_matrix(table["vector"])
        query, row, score = search(ids[~asks], matrix[~asks], ids[asks], matrix[asks])
        query, row, score = best_rows(query, row, score, keep)
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    found = (
        data.unionByName(asked)
        .groupBy("x", "y")
        .applyInArrow(cell, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep).select("query_id", "rank", "vec_id", "score")
