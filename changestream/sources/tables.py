"""Tables: where change records and summaries live, and how they are written.

A `Table` is either a catalog table (`name`, written with `saveAsTable`,
`writeTo` or `toTable`) or a folder of files (`path` plus a file `format`). The
engine's jobs only ever append to a table, replace it whole, or replace the
rows of one partition, so that is all this module offers.

The tests exercise folder tables and session-catalog tables in Parquet.
Replacing one partition of a catalog table uses overwrite-by-filter, which needs
a transactional format such as Iceberg; its jars are not on this classpath, so
that one branch is untested here.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changestream.workspace import path_exists


@dataclass(frozen=True)
class Table:
    """A table, by catalog name or by folder path, with its storage format."""

    path: str | None = None
    name: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if bool(self.path) == bool(self.name):
            raise ValueError("a table needs exactly one of `path` or `name`")

    @property
    def label(self) -> str:
        return self.name or self.path or ""

    @property
    def identifier(self) -> str:
        """The catalog name with each part quoted, so names such as `my-db.t` parse.

        A name that already holds backticks is taken as written.
        """
        if not self.name or "`" in self.name:
            return self.name or ""
        return ".".join(f"`{part}`" for part in self.name.split("."))

    # -- reading ---------------------------------------------------------------

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """The whole table as a batch DataFrame."""
        if self.name:
            return spark.read.table(self.identifier)
        reader = spark.read.format(self.format).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path)

    # -- batch writes -------------------------------------------------------

    def append(self, df: DataFrame) -> None:
        """Appends rows; a rerun appends them again.

        A folder written by a stream is read through the stream's commit log, so
        rows appended to it in batch would never be seen; that is refused, and
        batch rows go to a table of their own.
        """
        if self.path and path_exists(df.sparkSession, f"{self.path.rstrip('/')}/_spark_metadata"):
            raise ValueError(
                f"{self.path} is a stream's output; rows appended in batch would be invisible to its readers. "
                "Append them to a separate batch table."
            )
        writer = df.write.mode("append").format(self.format).options(**self.options)
        if self.name:
            writer.saveAsTable(self.identifier)
        else:
            writer.save(self.path)

    def replace(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Replaces the whole table with `df`, so a rerun gives the same table.

        On a folder this deletes the old files before writing the new ones; only
        a transactional table format makes the swap atomic for readers.
        """
        writer = (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .format(self.format)
            .options(**self.options)
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.name:
            writer.saveAsTable(self.identifier)
        else:
            writer.save(self.path)

    def replace_partition(self, df: DataFrame, values: Mapping[str, str], condition: Column, partition_by: tuple[str, ...] = ()) -> None:
        """Replaces every row of the partition with these column `values` by `df`.

        The partition is rewritten even when `df` is empty, which clears it. `df` has
        all columns of the table. In a folder table the partition's own folder is
        overwritten, divided further by `partition_by`. In a catalog table the rows
        matching `condition` are replaced by overwrite-by-filter, which the table's
        format must support.
        """
        if self.name:
            df.writeTo(self.identifier).overwrite(condition)
            return
        writer = df.drop(*values).write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        folder = "/".join([self.path.rstrip("/"), *(f"{column}={value}" for column, value in values.items())])
        writer.format(self.format).options(**self.options).save(folder)

    # -- streaming writes ---------------------------------------------------

    def append_stream(
        self,
        df: DataFrame,
        checkpoint: str,
        *,
        interval: str = "60 seconds",
        available_now: bool = False,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Starts appending each micro-batch of a streaming DataFrame to this table.

        The checkpoint records the source offsets and the sink's commits
        together, so a restart neither loses nor repeats a batch. A folder sink
        keeps its own commit log beside the data; readers of the folder see
        only committed files.
        """
        writer = (
            df.writeStream.format(self.format)
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .options(**self.options)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        if query_name:
            writer = writer.queryName(query_name)
        if self.name:
            return writer.toTable(self.identifier)
        return writer.option("path", self.path).start()
