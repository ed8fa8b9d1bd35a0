"""Mixing the sources of a corpus to target weights, with DataFrame functions only.

Each source gets a target number of words. Sources below their target repeat
documents, and those above drop some. Which documents are taken, or taken once
more, is decided by a hash of their id: words are summed by source and hash
bucket, the bucket in which the target is reached is found, and only that bucket
is split into finer ones. No documents are sorted, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.llm.stages import written


@dataclass(frozen=True)
class Mix:
    """`weights` repeat over the sources in code point order, null last; the mix holds `share` times all words."""

    weights: Sequence[int] = (5, 2, 1)
    share: float = 1.5
    most_repeats: int = 2


BUCKET_BITS = 16


def word_count(text: Column) -> Column:
    """Runs of characters other than the space and the controls tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """(source, source_size, target) from `sizes` (source, source_size).

    Every source's target is its weight times one common level, but at most
    `most_repeats` times its size. The level is where the targets add up to the
    mix. Sources are put in the order in which a rising level would cap them, so
    running sums give the level at which each cap sets in.
    """
    weights = F.array(*[F.lit(float(w)) for w in mix.weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * float(mix.most_repeats)
    ranked = sizes.withColumn("weight", F.element_at(weights, (F.row_number().over(order) - 1) % len(mix.weights) + 1))
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(mix.share))
    capped = F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (budget - capped) / open_weight
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything))
        .select("source", "source_size", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).alias("target"))
    )


def mixed_sources(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """doc_id, size, source_size, target and taken for each row of `docs` (doc_id, text, source).

    `size` is the document's number of words, and `taken` how many of them the
    mix takes: whole copies, and for the one document of a source in which its
    target is reached, a part of a copy. A source's taken words so equal its
    target up to rounding. A null source is a source of its own, the last. Null
    and empty texts have size 0 and are never taken. Rows that repeat a doc_id
    share its hash; if the target is reached among them, they share the rest in
    proportion to their sizes. Other columns are ignored.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("hash")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), mix)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_ends = written(
        targets.withColumn("copies", whole).withColumn("rest", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long")),
        "targets",
    )
    ends = open_ends.select("source", "rest", F.lit(0).cast("long").alias("prefix"))
    for depth in range(1, 64 // BUCKET_BITS + 1):
        ends = _refined(sized, ends, depth)
    ends = ends.select(F.col("source").alias("end_source"), F.col("rest").alias("end_rest"), F.col("prefix").alias("end"), "tied")
    kinds = open_ends.withColumnRenamed("source", "own_source").join(ends, F.col("own_source").eqNullSafe(F.col("end_source")), "left")
    place = F.col("hash")
    more = (
        F.when(F.col("end").isNull(), 0)
        .when(place < F.col("end"), F.col("size"))
        .when(place == F.col("end"), F.floor(F.col("size") * F.col("end_rest") / F.greatest("tied", F.lit(1))))
        .otherwise(0)
    )
    return sized.join(kinds, F.col("source").eqNullSafe(F.col("own_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + more).cast("long").alias("taken")
    )


def _refined(sized: DataFrame, ends: DataFrame, depth: int) -> DataFrame:
    """The bucket of the next depth in which each source's target is reached, and what is then left of it.

    `ends` has for each source the boundary bucket so far (`prefix`, the leading
    bits of the hash) and how many words (`rest`) are to come from it.
    """
    shift = 64 - BUCKET_BITS * depth
    own = ends.select(F.col("source").alias("end_source"), "rest", "prefix")
    prefix = F.lit(0).cast("long") if depth == 1 else F.shiftright("hash", shift + BUCKET_BITS)
    inside = sized.join(own, F.col("source").eqNullSafe(F.col("end_source")) & (prefix == F.col("prefix")))
    sums = inside.groupBy("source", "rest", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    reached = sums.withColumn("up_to", running).where((F.col("up_to") >= F.col("rest")) & (F.col("up_to") - F.col("words") < F.col("rest")))
    return reached.select(
        "source", (F.col("rest") - F.col("up_to") + F.col("words")).alias("rest"), F.col("bucket").alias("prefix"), F.col("words").alias("tied")
    )
