"""Dropping lines that an earlier document already has, with sorted runs of line digests.

The digests seen so far lie in runs: tables bucketed and sorted by digest, each
on a level. A new batch of documents is reduced to one row per digest, merged
against every run with an anti-join, and what is left becomes a run of its own.
When a level is full, its runs are merged into one of the next level, so that n
batches leave about log(n) runs to join with. As the runs are stored in buckets,
only the batch is shuffled, never the runs.

Everything is done with Spark's own functions.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.stages import written
from changestream.workspace import new_run_folder

#: Stripped from both ends of a line before it is compared.
BLANKS = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class LineSettings:
    """The least length of a compared line in characters, batches for a whole table, and runs that fill a level."""

    characters: int = 10
    batches: int = 4
    runs_per_level: int = 2


@dataclass(frozen=True)
class Run:
    """A table of (digest, holder), with one row per digest, and the level it is on."""

    table: str
    level: int


class LineRuns:
    """The line digests of all documents seen so far.

    `buckets` must stay the same for as long as the runs are used. With as many
    as the session's shuffle partitions (the default), a batch meets the runs
    straight after its aggregation. `runs` continues from those of an earlier job.
    """

    def __init__(self, spark: SparkSession, settings: LineSettings = LineSettings(), buckets: int | None = None, runs: tuple[Run, ...] = ()):
        self.spark = spark
        self.settings = settings
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.runs = list(runs)

    def add(self, lines: DataFrame) -> DataFrame:
        """Takes in the `lines` (doc_id, digest, ...) of new documents and returns those to drop.

        A line stays if no earlier batch has its digest and no document of this
        batch with a smaller doc_id. Its rows are matched by digest and document
        together, so a line that a third of all documents share is spread over all tasks.
        """
        self._compact()
        # Written first, or Spark would join all lines of a digest with the runs before it aggregates them.
        new = written(lines.groupBy("digest").agg(F.min("doc_id").alias("holder")), "new-digests")
        for run in self.runs:
            new = new.join(self.spark.table(run.table).hint("merge"), "digest", "left_anti")
        added = self._write(new, 0)
        self.runs.append(added)
        first = self.spark.table(added.table).select("digest", F.col("holder").alias("doc_id"))
        return lines.join(first, ["digest", "doc_id"], "left_anti")

    def forget(self) -> None:
        """Takes the runs out of the catalog; their files are left for the storage's lifecycle rules."""
        for run in self.runs:
            self.spark.sql(f"DROP TABLE {run.table}")
        self.runs = []

    def _compact(self) -> None:
        level = 0
        while any(run.level >= level for run in self.runs):
            full = [run for run in self.runs if run.level == level]
            if len(full) >= self.settings.runs_per_level:
                rows = self.spark.table(full[0].table)
                for run in full[1:]:
                    rows = rows.unionByName(self.spark.table(run.table))
                merged = self._write(rows, level + 1)
                self.runs = [run for run in self.runs if run.level != level] + [merged]
                for run in full:
                    self.spark.sql(f"DROP TABLE {run.table}")
            level += 1

    def _write(self, rows: DataFrame, level: int) -> Run:
        name = f"line_run_{uuid.uuid4().hex}"
        one_file_each = rows.repartition(self.buckets, "digest").write.bucketBy(self.buckets, "digest").sortBy("digest")
        one_file_each.option("path", new_run_folder(self.spark, "line-run")).saveAsTable(name)
        return Run(name, level)


def line_key(line: Column) -> Column:
    """A line as it is compared: without blanks at its ends, and A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def keyed_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """(doc_id, version, place, digest) of each line that is long enough; `version` tells texts of one doc_id apart."""
    each = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    keys = each.select("doc_id", "version", "place", line_key(F.col("line")).alias("key"))
    digest = F.unhex(F.substring(F.sha2("key", 256), 1, 32))
    return keys.where(F.length("key") >= settings.characters).select("doc_id", "version", "place", digest.alias("digest"))


def _without(lines: Column, places: Column) -> Column:
    """`lines` without those at the sorted `places`, put together from the stretches between them."""

    def stretch(n: Column) -> Column:
        begin = F.when(n == 0, 0).otherwise(F.get(places, n - 1) + 1)
        end = F.when(n == F.size(places), F.size(lines)).otherwise(F.get(places, n))
        return F.slice(lines, begin + 1, end - begin)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), stretch))


def without_repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings()) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) for every row of `docs` (doc_id, text); other columns are not read.

    A line goes if a document with a smaller doc_id has it too, however often;
    the first document keeps all its copies. Lines are compared by `line_key`, and
    those shorter than `characters` always stay. A null or empty text is one empty line,
    and comes back empty. Rows with the same doc_id count as one document, whose
    texts don't affect each other. A row without doc_id stays whole and affects no
    other. An empty table gives no rows.

    Documents are taken in by ranges of doc_id in ascending order, which are found
    from approximate quantiles; the result doesn't depend on where they lie.
    """
    spark = docs.sparkSession
    lines = written(keyed_lines(docs, settings), "keyed-lines")
    shares = [n / settings.batches for n in range(1, settings.batches)]
    bounds = sorted(set(lines.approxQuantile("doc_id", shares, 0.01))) if shares else []
    runs = LineRuns(spark, settings)
    dropped = []
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > int(low))
        if high is not None:
            batch = batch.where(F.col("doc_id") <= int(high))
        dropped.append(written(runs.add(batch).select("doc_id", "version", "place"), "dropped-lines"))
    runs.forget()
    gone = dropped[0]
    for more in dropped[1:]:
        gone = gone.unionByName(more)
    places = gone.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("version")).join(places, ["doc_id", "version"], "left")
    # The split text is bound to a name by a one-element array, so that it isn't split again for each stretch.
    left = F.get(F.transform(F.array(_lines(F.col("text"))), lambda own: F.array_join(_without(own, F.col("places")), "\n")), 0)
    return rows.select(
        "doc_id",
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNotNull(), left).otherwise(F.coalesce("text", F.lit(""))).alias("kept"),
    )
