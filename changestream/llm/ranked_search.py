"""The documents that match a text best, found without scoring every document.

Documents are indexed in blocks. A block holds, for each term that is searched
for, its posting list: the documents with that term and the term's share in their
scores (its impact). A sparse table over the lists answers which document has the
greatest impact in any interval of documents. The sum of these greatest impacts
over an item's terms bounds every score in the interval. The search always goes on
in the intervals with the highest bounds: it scores the document with the greatest
impact there, splits the interval at it, and drops intervals that can't hold any of
the best k documents.

All scores are integers, so results don't depend on how documents are spread.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from changestream.llm.stages import written

#: Bytes that end a term become spaces: all of ASCII but digits and letters. A-Z become a-z.
_TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 0x20 for c in range(128)) + bytes(range(128, 256))


@dataclass(frozen=True)
class RankedSearch:
    """How many documents each item gets, and the weights of length and repetition.

    `length_percent` says how strongly long documents are marked down, and
    `saturation` how slowly further occurrences of a term stop counting.
    """

    k: int = 50
    length_percent: int = 50
    saturation: int = 2
    #: Text bytes whose documents form one block of the index.
    block_bytes: int = 1 << 24
    #: Text bytes of items that are searched for in one pass over the documents, and sent to every task.
    item_bytes: int = 1 << 24
    #: Intervals of one item that are split together.
    width: int = 256


def terms(text: bytes) -> list[bytes]:
    """The terms of a text: runs of digits, letters and bytes outside ASCII, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


_BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, term array<int>, place array<int>, times array<int>, holders array<long>"


def _indexed(docs: DataFrame, vocabulary: dict[bytes, int], settings: RankedSearch) -> DataFrame:
    """Blocks of documents in order of doc_id, with each one's number of terms and its postings of the `vocabulary`."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def block(rows: list[tuple[int, int, Counter]]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[0])
        found = [np.fromiter(row[2].keys(), np.int64, len(row[2])) for row in rows]
        times = np.concatenate([np.fromiter(row[2].values(), np.int64, len(row[2])) for row in rows])
        term = np.concatenate(found)
        place = np.repeat(np.arange(len(rows)), [len(own) for own in found])
        order = np.lexsort((place, term))
        lists = ([row[0] for row in rows], [row[1] for row in rows], term[order], place[order], times[order])
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
        holders = np.bincount(term, minlength=len(sent.value))
        columns = [pa.array([own], pa.list_(kind)) for own, kind in zip((*lists, holders), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_ids", "sizes", "term", "place", "times", "holders"])

    def index(batches):
        known = sent.value.get
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                own = terms(data)
                counts = Counter(map(known, own))
                counts.pop(None, None)
                rows.append((doc_id, len(own), counts))
                size += len(data)
                if size >= settings.block_bytes:
                    yield block(rows)
                    rows, size = [], 0
        if rows:
            yield block(rows)

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(index, _BLOCK_SCHEMA)


class Postings:
    """The posting lists of one block, one after another, with a sparse table for the greatest impact in any stretch."""

    def __init__(self, term: np.ndarray, place: np.ndarray, impact: np.ndarray, n_docs: int):
        self.n_docs = n_docs
        self.keys = term.astype(np.int64) * n_docs + place
        self.place = place
        self.impact = np.append(impact, 0)
        longest = int(np.bincount(term).max()) if len(term) else 0
        best = np.arange(len(term), dtype=np.int32)
        self.table = [best]
        for level in range(1, longest.bit_length()):
            half = 1 << (level - 1)
            left, right = self.table[-1][: len(best) - 2 * half + 1], self.table[-1][half : len(best) - half + 1]
            self.table.append(np.where(impact[left] >= impact[right], left, right))
        self.starts = np.cumsum([0, *[len(own) for own in self.table[:-1]]])
        self.flat = np.concatenate(self.table)

    def find(self, term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Where each term's list (down) has its first document that isn't before `doc` (across)."""
        return np.searchsorted(self.keys, term[:, None] * self.n_docs + doc[None, :])

    def greatest(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """The posting with the greatest impact in each stretch from `lo` to before `hi`; empty stretches give the end."""
        out = np.full(lo.shape, len(self.keys))
        some = hi > lo
        first, last = lo[some], hi[some]
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        base = self.starts[level]
        left, right = self.flat[base + first], self.flat[base + last - (1 << level)]
        out[some] = np.where(self.impact[left] >= self.impact[right], left, right)
        return out


class Best:
    """The k best (score, doc_id) of one item so far; of equal scores the smaller doc_id is better."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]

    def beaten_by(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which documents with these scores and ids would get a place."""
        if len(self.scores) < self.k:
            return scores > 0
        return (scores > self.scores[-1]) | ((scores == self.scores[-1]) & (ids < self.ids[-1]))


def search(postings: Postings, doc_ids: np.ndarray, term: np.ndarray, best: Best, width: int) -> int:
    """Adds a block's best documents for the terms `term` to `best`; returns how many documents it scored.

    `doc_ids` ascend, so an interval's first document has its smallest id.
    """
    ends = postings.find(term, np.array([0, postings.n_docs]))
    begin = np.zeros(1, dtype=np.int64)
    lo, hi = ends[:, :1], ends[:, 1:]
    top = postings.greatest(lo, hi)
    bound = postings.impact[top].sum(axis=0)
    scored = 0
    while True:
        open_ = np.flatnonzero(best.beaten_by(bound, doc_ids[np.minimum(begin, len(doc_ids) - 1)]))
        if not len(open_):
            return scored
        if len(open_) > width:
            chosen = np.argpartition(-bound[open_], width)
            now, later = open_[chosen[:width]], open_[chosen[width:]]
        else:
            now, later = open_, open_[:0]
        impacts = postings.impact[top[:, now]]
        split = postings.place[top[impacts.argmax(axis=0), now]]
        at = postings.find(term, split)
        inside = np.minimum(at, len(postings.keys) - 1)
        has = (at < hi[:, now]) & (postings.place[inside] == split[None, :])
        best.add(np.where(has, postings.impact[inside], 0).sum(axis=0), doc_ids[split])
        scored += len(split)
        new_lo = np.concatenate([lo[:, now], at + has], axis=1)
        new_hi = np.concatenate([at, hi[:, now]], axis=1)
        new_top = postings.greatest(new_lo, new_hi)
        lo, hi, top = (np.concatenate([old[:, later], new], axis=1) for old, new in ((lo, new_lo), (hi, new_hi), (top, new_top)))
        begin = np.concatenate([begin[later], begin[now], split + 1])
        bound = np.concatenate([bound[later], postings.impact[new_top].sum(axis=0)])


def _impacts(times: np.ndarray, sizes: np.ndarray, weights: np.ndarray, total: Row, settings: RankedSearch) -> np.ndarray:
    """What each posting adds to a score, from its term's occurrences, its document's size and its term's weight."""
    share = settings.length_percent
    if share * int(sizes.max(initial=0)) * total.docs < 2**63:
        relative = share * sizes * total.docs // total.size
    else:
        relative = np.array([share * int(size) * total.docs // total.size for size in sizes])
    return weights * (10**9 * times // (1000 * times + 10 * settings.saturation * (100 - share + relative)))


def ranked_documents(docs: DataFrame, items: DataFrame, settings: RankedSearch = RankedSearch()) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best of `docs` (doc_id, text) for each of `items` (item_id, text).

    Only documents with a score above 0 are listed, the highest first, and of
    equal scores the smallest doc_id. Other columns are not read. Null, empty and
    termless texts match nothing. Rows of `items` with one item_id are one item
    with the terms of all of them. Repeated rows of `docs` are documents of their own;
    those without doc_id are left out altogether. Empty tables give no rows.

    Items are searched for in blocks of bounded size, each in a pass over the documents.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // settings.item_bytes) or 1
    own = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_ranked_for(docs, items.where(own == n).select("item_id", "text").collect(), items, settings) for n in range(blocks)]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _ranked_for(docs: DataFrame, items: list[Row], like: DataFrame, settings: RankedSearch) -> DataFrame:
    """Each task's best documents for a bounded list of items."""
    vocabulary: dict[bytes, int] = {}
    wanted: dict[object, set[int]] = defaultdict(set)
    for item_id, text in items:
        for term in terms((text or "").encode()):
            wanted[item_id].add(vocabulary.setdefault(term, len(vocabulary)))
    index = written(_indexed(docs, vocabulary, settings), "postings")
    counted = index.select(F.explode("sizes").alias("size")).where("size > 0")
    total = counted.agg(F.count("*").alias("docs"), F.sum("size").alias("size")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in index.select(F.posexplode("holders").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    weights = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * holders + 1))).astype(np.int64)
    sent = docs.sparkSession.sparkContext.broadcast((weights, {item: np.array(sorted(own)) for item, own in wanted.items()}, total))
    item_type = like.select("item_id").limit(0).toArrow().schema.field(0).type
    schema = pa.schema([("item_id", item_type), ("doc_id", pa.int64()), ("score", pa.int64())])

    def best_of_blocks(batches) -> Iterator[pa.RecordBatch]:
        weights, wanted, total = sent.value
        best = {item: Best(settings.k) for item in wanted}
        for batch in batches:
            for n in range(len(batch)):
                doc_ids, sizes, term, place, times = (batch.column(c)[n].values.to_numpy() for c in range(5))
                if not len(term):
                    continue
                times = times.astype(np.int64)
                postings = Postings(term, place, _impacts(times, sizes[place], weights[term], total, settings), len(doc_ids))
                for item, own in wanted.items():
                    search(postings, doc_ids, own, best[item], settings.width)
        for item, own in best.items():
            if len(own.ids):
                columns = [pa.array([item] * len(own.ids), item_type), pa.array(own.ids), pa.array(own.scores)]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    kind = like.schema["item_id"].dataType.simpleString()
    return index.select("doc_ids", "sizes", "term", "place", "times").mapInArrow(best_of_blocks, f"item_id {kind}, doc_id long, score long")

