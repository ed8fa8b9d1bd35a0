"""Near-duplicate documents by MinHash, confirmed on their full word-shingle sets.

Each document's set of distinct 5-word shingles gets the minima of many universal
hash functions. Groups of minima (bands) form bucket keys, and documents that
share a bucket are compared: first by a two-word sketch of their minima, then on
the full sets. Links that hold are closed to connected components.

Documents with equal sets are one representative from the start. In each
bucket, members are first compared only with the bucket's hub, the member that
shares the most buckets with others, which in a family of edited copies is the
original. Only families that this leaves in several components are compared
further: their members are spread over cells of bounded size. Each cell
joins the components of its own members and returns only the links which did that.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm.components import connected_components
from changestream.llm.stages import written
from changestream.llm.words import mixed, shingle_hashes, text_slices


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: shingle size, the least similarity (intersection over union, in per cent), bands.

    With the defaults, a pair at the least similarity shares a bucket with a
    probability above 1 - 1e-6.
    """

    words: int = 5
    percent: int = 85
    bands: int = 25
    rows: int = 5
    #: Sketch bits that may differ before a pair is dismissed without reading its texts; a pair at the
    #: least similarity of 85 % differs in 9.6 of 128 bits on average, and exceeds this less than once in 1e6.
    differing_bits: int = 26
    #: Text bytes on each side of a cell in which members of one family are compared.
    cell_bytes: int = 1 << 20


_BLOCK = 4096
#: Documents on each side that are compared at once.
_ROWS = 512


@cache
def _universal(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of n hash functions x -> a * x + b modulo 2^32."""
    rng = np.random.default_rng(11)
    a = rng.integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return a[:, None], rng.integers(0, 2**32, n, dtype=np.uint32)[:, None]


def minima(shingles: np.ndarray, n: int) -> np.ndarray:
    """The least value of each of n hash functions over a set of shingle hashes."""
    a, b = _universal(n)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(n, 2**32 - 1, dtype=np.uint32)
    for k in range(0, len(x), _BLOCK):
        np.minimum(out, (x[k : k + _BLOCK] * a + b).min(axis=1), out=out)
    return out


_PRINT_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, sketch_a long, sketch_b long, bands array<long>"


def set_prints(docs: DataFrame, settings: NearDuplicates) -> DataFrame:
    """Set size, set digest, sketch and band keys of each document (doc_id, text)."""

    def prints(batches):
        n = settings.bands * settings.rows
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, bounds = shingle_hashes(data, offsets, settings.words)
                count = len(offsets) - 1
                sizes, digests = np.zeros(count, dtype=np.int64), np.zeros((count, 2), dtype=np.uint64)
                least = np.zeros((count, n), dtype=np.uint32)
                for i, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    if hi > lo:
                        own = np.unique(hashes[lo:hi])
                        sizes[i] = len(own)
                        digests[i] = own.sum(), mixed(own).sum()
                        least[i] = minima(own, n)
                keys = np.zeros((count, settings.bands), dtype=np.uint64)
                by_band = least.reshape(count, settings.bands, settings.rows).astype(np.uint64)
                for row in range(settings.rows):
                    keys = mixed(keys + by_band[:, :, row] + np.uint64(row + 1))
                keys = mixed(keys + np.arange(settings.bands, dtype=np.uint64))
                bits = np.zeros((count, 128), dtype=np.uint8)
                bits[:, : min(n, 128)] = (mixed(least.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)[:, :128]
                sketch = np.packbits(bits, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first : first + count].cast(pa.int64()),
                        pa.array(sizes),
                        pa.array(digests.view(np.int64)[:, 0]),
                        pa.array(digests.view(np.int64)[:, 1]),
                        pa.array(sketch[:, 0]),
                        pa.array(sketch[:, 1]),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(count + 1, dtype=np.int32) * settings.bands), pa.array(keys.view(np.int64).ravel())
                        ),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch_a", "sketch_b", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(prints, _PRINT_SCHEMA)


def confirmed_links(pairs: DataFrame, docs: DataFrame, settings: NearDuplicates) -> DataFrame:
    """The (a, b) `pairs` of document ids whose full shingle sets are similar enough."""

    def similar(batches):
        hub, hub_set = None, None
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            sets = []
            for column in (2, 3):
                own = []
                for _, data, offsets in text_slices(batch.column(column)):
                    hashes, bounds = shingle_hashes(data, offsets, settings.words)
                    own += [hashes[lo:hi] for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
                sets.append(own)
            hubs = batch.column(1).to_pylist()
            for i, (mine, theirs) in enumerate(zip(*sets, strict=True)):
                if hubs[i] != hub:
                    hub, hub_set = hubs[i], np.unique(theirs)
                mine = np.unique(mine)
                both = len(np.intersect1d(mine, hub_set, assume_unique=True))
                keep[i] = both > 0 and 100 * both >= settings.percent * (len(mine) + len(hub_set) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = written(docs.select("doc_id", "text").join(ends, "doc_id"), "compared-texts")
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(similar, "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, settings: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    `component_id` is the smallest doc_id that can be reached over links,
    and `kept` marks the document with that id. Only `doc_id` and `text` are
    read, whatever other columns there are. A null or wordless text has an empty
    set and is linked with nothing. Rows with the same doc_id and text count as
    one document and come back as often as they came; if their texts differ,
    they join the component of each. A null doc_id keeps its row, with a null
    component, and is never `kept` false. An empty table gives no rows.
    """
    prints = written(set_prints(docs, settings), "set-prints")
    filled = prints.where("n_shingles > 0 and doc_id is not null")
    classes = written(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = filled.join(classes, ["set_a", "set_b"])
    same = firsts.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    members = written(_shared_buckets(firsts.where("doc_id = first").dropDuplicates(["doc_id", "set_a", "set_b"])), "bucket-members")

    pairs = written(_hub_pairs(members, settings), "hub-pairs")
    links = written(confirmed_links(pairs.where("alike").select("a", "b"), docs, settings), "hub-links")
    families = connected_components(pairs.select("a", "b")).withColumnRenamed("component", "family")
    more = written(_links_within_families(families, connected_components(links), members, docs, settings), "family-links")
    groups = connected_components(links.unionByName(more).unionByName(same))
    component = F.coalesce("component_id", "doc_id")
    return (
        prints.select("doc_id", "n_shingles")
        .join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
        )
    )


def _shared_buckets(firsts: DataFrame) -> DataFrame:
    """(bucket, doc_id, sketch_a, sketch_b, others) for buckets with two members or more."""
    rows = firsts.select("doc_id", "sketch_a", "sketch_b", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("others")).where("others > 1")
    return rows.join(shared, "bucket")


def _differing_bits() -> F.Column:
    return F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("other_a"))) + F.bit_count(F.col("sketch_b").bitwiseXOR(F.col("other_b")))


def _hub_pairs(members: DataFrame, settings: NearDuplicates) -> DataFrame:
    """Each member of a bucket with the bucket's hub, and whether their sketches agree well enough."""
    shares = members.groupBy("doc_id").agg(F.sum("others").alias("shares"))
    hubs = (
        members.join(shares, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("shares", F.negate("doc_id").alias("least"), "sketch_a", "sketch_b")).alias("hub"))
        .select("bucket", F.negate("hub.least").alias("b"), F.col("hub.sketch_a").alias("other_a"), F.col("hub.sketch_b").alias("other_b"))
    )
    return (
        members.join(hubs, "bucket")
        .where("doc_id != b")
        .select(
            F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"), (_differing_bits() <= settings.differing_bits).alias("alike")
        )
        .distinct()
    )


def _links_within_families(
    families: DataFrame, groups: DataFrame, members: DataFrame, docs: DataFrame, settings: NearDuplicates
) -> DataFrame:
    """Links that join the components which the hubs left within each family of bucket neighbours."""
    placed = families.join(groups, "node", "left").select(
        F.col("node").alias("doc_id"), "family", F.coalesce("component", "node").alias("component")
    )
    several = placed.groupBy("family").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    sketches = members.select("doc_id", "sketch_a", "sketch_b").distinct()
    open_docs = placed.join(several.select("family"), "family").join(sketches, "doc_id")
    texts = written(docs.select("doc_id", "text").join(open_docs, "doc_id").withColumn("size", F.octet_length("text")), "family-texts")
    blocks = texts.groupBy("family").agg(F.ceil(F.sum("size") / settings.cell_bytes).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    cells = (
        texts.join(blocks, "family")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", *texts.drop("family", "size").columns)
    )

    def compare(cell: pa.Table) -> pa.Table:
        ids, component, own, lo, hi = (cell[c].to_numpy() for c in ("doc_id", "component", "own", "lo", "hi"))
        sides = [np.flatnonzero(own == block) for block in (lo, hi)]
        sketch = np.stack([cell["sketch_a"].to_numpy(), cell["sketch_b"].to_numpy()], axis=1)
        joined = JoinedComponents(component)
        sets = cache(lambda row: _set_of(cell["text"][row], settings.words))
        for first in range(0, len(sides[0]), _ROWS):
            for second in range(first if lo[0] == hi[0] else 0, len(sides[1]), _ROWS):
                left, right = sides[0][first : first + _ROWS], sides[1][second : second + _ROWS]
                alike = np.bitwise_count(sketch[left][:, None] ^ sketch[right]).sum(axis=2) <= settings.differing_bits
                alike &= joined.component[left][:, None] != joined.component[right]
                rows, columns = alike.any(axis=1), alike.any(axis=0)
                if not rows.any():
                    continue
                left, right, alike = left[rows], right[columns], alike[rows][:, columns]
                mine, theirs = [sets(int(row)) for row in left], [sets(int(row)) for row in right]
                both = common_counts(mine, theirs)
                sizes = np.array([len(own) for own in mine])[:, None] + np.array([len(own) for own in theirs])
                x, y = np.nonzero(alike & (100 * both >= settings.percent * (sizes - both)))
                joined.add(left[x], right[y])
        x, y = np.array(joined.links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[x], "b": ids[y]})

    return cells.groupBy("family", "lo", "hi").applyInArrow(compare, "a long, b long")


class JoinedComponents:
    """Rows with a component each, which links join; only links that join two components are kept."""

    def __init__(self, component: np.ndarray):
        self.component = np.unique(component, return_inverse=True)[1]
        self.links: list[tuple[int, int]] = []

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        """Joins the components of the rows `x` with those of `y`, pair by pair."""
        while True:
            apart = self.component[x] != self.component[y]
            x, y = x[apart], y[apart]
            if not len(x):
                return
            # One link for each component; every component that has a link is joined with another one.
            chosen = np.unique(self.component[x], return_index=True)[1]
            root = np.arange(self.component.max() + 1)
            for row, other in zip(x[chosen].tolist(), y[chosen].tolist(), strict=True):
                a, b = self.component[row], self.component[other]
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                if a != b:
                    root[max(a, b)] = min(a, b)
                    self.links.append((row, other))
            while (root[root] != root).any():
                root = root[root]
            self.component = root[self.component]


def _set_of(text: pa.Scalar, words: int) -> np.ndarray:
    data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
    return np.unique(shingle_hashes(data, np.array([0, len(data)]), words)[0])


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each set on the left with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), dtype=np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        values = np.concatenate(sets)
        at = np.minimum(np.searchsorted(shared, values), max(len(shared) - 1, 0))
        known = shared[at] == values if len(shared) else np.zeros(len(values), dtype=bool)
        return row[known], at[known]

    sides = [places(left), places(right)]
    for k in range(0, len(shared), _BLOCK):
        blocks = []
        for (row, at), n in zip(sides, out.shape, strict=True):
            inside = (at >= k) & (at < k + _BLOCK)
            block = np.zeros((n, min(_BLOCK, len(shared) - k)), dtype=np.float32)
            block[row[inside], at[inside] - k] = 1
            blocks.append(block)
        out += blocks[0] @ blocks[1].T
    return out.astype(np.int64)
