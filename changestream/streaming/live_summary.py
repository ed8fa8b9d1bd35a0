"""The hourly summary, kept up to date by the stream itself.

Each micro-batch is counted once and its counts are added to the table as a part of
their own. Readers add the parts up. When there are many, they are merged into one.
History is never read again, and late changes count in their own hour, however old.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.functions.decode import decode_changes
from changestream.operators.activity import EDIT, with_time_bucket
from changestream.schema import SUMMARY_SCHEMA
from changestream.sources.versions import Version, VersionedTable


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_hour", "domain").agg(F.sum("edit_count").alias("edit_count"))


@dataclass(frozen=True)
class LiveSummary:
    """An hourly summary under the folder `path`, in at most `most_parts` parts."""

    path: str
    most_parts: int = 32

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.path, SUMMARY_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """(event_hour, domain, edit_count) over all batches so far."""
        return _added_up(self.table.read(spark))

    def update(self, batch: DataFrame, before: Version) -> list[str]:
        """Adds the edits among a batch of topic records; for `start_updates`.

        Other types are left out after the aggregation. A filter before it would make
        Spark decode every payload twice.
        """
        spark = batch.sparkSession
        changes = with_time_bucket(decode_changes(batch))
        groups = changes.groupBy("event_hour", F.col("meta.domain").alias("domain"))
        counts = groups.agg(F.count_if(F.col("type") == EDIT).alias("edit_count")).where("edit_count > 0")
        parts = [*before.parts, self.table.write_part(counts)]
        if len(parts) > self.most_parts:
            parts = [self.table.write_part(_added_up(self.table.rows(spark, parts)))]
        return parts
