"""Compaction: few large files in place of the many small ones that an ingest leaves.

A stream's folder has a log of the files that it committed, which the running ingest
and its restarts rely on. So neither the log nor the files are touched. Compaction
copies the rows of small files into large ones beside the folder, and lists the copied
files. Readers of a `CompactedTable` take the large files, and from the stream's folder only
what isn't copied yet. The list and the large files become visible together, so a
compaction that breaks off changes nothing. Copied files can be left to the storage's
lifecycle rules once no reader of the plain folder needs them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.schema import CHANGE_SCHEMA
from changestream.sources.tables import Table
from changestream.sources.versions import VersionedTable

#: A file that was copied has its name here; rows of the table have no such name.
_COPIED = "copied_file"


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


@dataclass(frozen=True)
class CompactedTable:
    """A stream's folder table together with the large files in `folder` that stand for its small ones."""

    stream: Table
    folder: str
    schema: T.StructType = CHANGE_SCHEMA

    @property
    def _large(self) -> VersionedTable:
        return VersionedTable(self.folder, T.StructType([*self.schema.fields, T.StructField(_COPIED, T.StringType())]))

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """Every row that the stream has committed, once."""
        return self._copied(spark).unionByName(self._not_copied(spark))

    def files(self, spark: SparkSession) -> list[str]:
        """The data files that readers of this table open."""
        return [*self._large.read(spark).inputFiles(), *self._not_copied(spark).inputFiles()]

    def _copied(self, spark: SparkSession) -> DataFrame:
        return self._large.read(spark).where(F.col(_COPIED).isNull()).select(*self.schema.names)

    def _not_copied(self, spark: SparkSession) -> DataFrame:
        """The stream's rows in files without a copy. Like any scan, it lists the files in the driver."""
        names = self._large.read(spark).where(F.col(_COPIED).isNotNull()).select(_COPIED)
        copied = {row[0] for row in names.toLocalIterator()}
        committed = self.stream.read(spark, self.schema).inputFiles()
        left = [path for path in committed if _name(path) not in copied]
        if not left:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).format(self.stream.format).load(left)

    def compact(self, spark: SparkSession, target_bytes: int = 512 << 20) -> int:
        """Copies all rows that have no copy yet into files of about `target_bytes`; returns how many files it copied.

        Rows are neither changed, dropped nor shuffled. A stream may go on writing
        meanwhile: its new files are left for the next compaction.
        """
        small = self._not_copied(spark)
        files = small.inputFiles()
        if len(files) < 2:
            return 0
        # Sizes come from the scan itself, which reads no column for them; a file without rows has none.
        sizes = small.select("_metadata.file_path", "_metadata.file_size").distinct()
        total = sizes.agg(F.sum("file_size")).first()[0] or 0
        large = self._large
        before = large.latest(spark)
        rows = small.withColumn(_COPIED, F.lit(None).cast("string")).coalesce(max(1, round(total / target_bytes)))
        names = spark.createDataFrame([(_name(path),) for path in files], f"{_COPIED} string").coalesce(1)
        nothing = [F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema.fields]
        parts = [large.write_part(rows), large.write_part(names.select(*nothing, _COPIED))]
        large.commit(spark, before, [*before.parts, *parts])
        return len(files)
