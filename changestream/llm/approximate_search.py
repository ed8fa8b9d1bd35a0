"""Approximate nearest neighbours by few stable projections in a kd-tree.

Vectors are projected on a few Gaussian directions. The squared distance of two
projections, divided by that of the vectors, then follows a chi-square
distribution. A kd-tree over the projections hands out leaves nearest first. Of
these, only rows are measured on their full vectors whose projected distance does
not already make it unlikely that they are nearer than the neighbours found. The
search stops once that holds for all rows left.

Queries are taken in small groups of near ones, which need much the same rows.

The largest inner product becomes the smallest distance when each vector gets one
more component that brings all to the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.llm.vector_grid import best_of_grid, best_rows, finite

_MOST_FOUND = 2_000_000
_QUERIES_TOGETHER = 32


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with probability p."""

    def below(x: float) -> float:
        term, total = 1.0, 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return 1 - math.exp(-x / 2) * total

    lo, hi = 0.0, 10.0 * degrees + 100
    for _ in range(100):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if below(mid) < p else (lo, mid)
    return hi


class KdTree:
    """Points in leaves of at most `leaf` rows, split at the median of their widest dimension."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.bounds: list[tuple[int, int]] = []
        open_parts = [(0, len(points))]
        while open_parts:
            lo, hi = open_parts.pop()
            if hi - lo <= leaf:
                self.bounds.append((lo, hi))
                continue
            own = self.order[lo:hi]
            values = points[own, np.ptp(points[own], axis=0).argmax()]
            self.order[lo:hi] = own[np.argpartition(values, (hi - lo) // 2)]
            open_parts += [(lo, (lo + hi) // 2), ((lo + hi) // 2, hi)]
        boxes = [points[self.order[lo:hi]] for lo, hi in self.bounds]
        self.low = np.array([b.min(axis=0) for b in boxes])
        self.high = np.array([b.max(axis=0) for b in boxes])

    def least_distances(self, places: np.ndarray) -> np.ndarray:
        """For each place and leaf the least squared distance that one of the leaf's points can have."""
        distance = np.zeros((len(places), len(self.bounds)))
        for i, place in enumerate(places.T):
            gap = np.maximum(np.maximum(self.low[:, i] - place[:, None], place[:, None] - self.high[:, i]), 0)
            distance += gap * gap
        return distance


def verified(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, directions: int, certainty: float, leaf: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of some queries and of the rows measured for them, with the inner products of all their pairs.

    A query's product with itself is -inf. Among each query's products are those of about its k best rows.
    """
    squares, own_squares = np.einsum("ij,ij->i", rows, rows), np.einsum("ij,ij->i", queries, queries)
    top = squares.max()
    random = np.random.default_rng(3).standard_normal((rows.shape[1] + 1, directions))
    points = rows @ random[:-1] + np.sqrt(np.maximum(top - squares, 0))[:, None] * random[-1]
    places = queries @ random[:-1]
    tree, groups = KdTree(points, leaf), KdTree(places, _QUERIES_TOGETHER)
    points, rows = points[tree.order], rows[tree.order]
    lengths = np.einsum("ij,ij->i", points, points)
    limit = chi_square_quantile(certainty, directions)
    for start, end in groups.bounds:
        group = groups.order[start:end]
        best = np.full((len(group), k), -np.inf)
        reach = np.full(len(group), np.inf)
        least = tree.least_distances(places[group])
        for part in np.argsort(least.min(axis=0)):
            if least[:, part].min() > reach.max():
                break
            asking = np.flatnonzero(least[:, part] <= reach)
            if not len(asking):
                continue
            (lo, hi), own = tree.bounds[part], places[group[asking]]
            apart = lengths[lo:hi] - 2 * own @ points[lo:hi].T
            near = lo + np.flatnonzero((apart <= (reach[asking] - np.einsum("ij,ij->i", own, own))[:, None]).any(axis=0))
            if not len(near):
                continue
            scores = queries[group[asking]] @ rows[near].T
            measured = tree.order[near]
            scores[ids[measured] == query_ids[group[asking]][:, None]] = -np.inf
            best[asking] = np.partition(np.concatenate([best[asking], scores], axis=1), -k, axis=1)[:, -k:]
            reach[asking] = limit * np.maximum(top + own_squares[group[asking]] - 2 * best[asking].min(axis=1), 0)
            yield group[asking], measured, scores


def project_and_verify(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, directions: int, certainty: float, leaf: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """About the k rows of largest inner product for each query, and some more, with exact scores and without the query itself."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if not len(rows) or not len(queries):
        return found[0]
    least, size = np.full(len(queries), -np.inf), 0
    for asking, measured, scores in verified(ids, rows, query_ids, queries, k, directions, certainty, leaf):
        if len(measured) >= k:
            least[asking] = np.maximum(least[asking], np.partition(scores, -k, axis=1)[:, -k])
        query, row = np.nonzero((scores >= least[asking][:, None]) & (scores > -np.inf))
        query, row = asking[query], measured[row]
        found.append((query_ids[query], ids[row], np.einsum("ij,ij->i", rows[row], queries[query])))
        size += len(query)
        if size > _MOST_FOUND:
            found = [best_rows(*(np.concatenate(x) for x in zip(*found, strict=True)), k)]
            size = len(found[0][0])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def near_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    directions: int = 8,
    certainty: float = 0.9,
    leaf: int = 512,
    block: int = 16_384,
    query_block: int = 2_048,
) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k rows of largest inner product for each query, nearest first.

    `vectors` has vec_id and embedding. Queries are the rows where `is_query`
    holds, and their candidates are all rows with another vec_id; with fewer than
    k candidates all are returned. Every row is indexed. `certainty` is the chance
    with which each true neighbour is found at least. Ties go to the smaller
    vec_id. Vectors that are null, zero or hold null or non-finite components take
    no part, and shorter vectors count as ending in zeros. Rows that repeat a vec_id
    are compared as one row if equal. Other columns are ignored.
    """
    doubles = F.col("embedding").cast("array<double>")
    usable = (
        vectors.where(finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
        .select("vec_id", doubles.alias("vector"), is_query.alias("asks"))
        .distinct()
    )

    def search(ids, rows, query_ids, queries):
        return project_and_verify(ids, rows, query_ids, queries, k, directions, certainty, leaf)

    return best_of_grid(usable, F.col("asks"), search, k, "double", block, query_block)
