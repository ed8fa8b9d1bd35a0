"""The hourly summary table: full rebuild, and refresh of one day or one hour.

The summary holds (event_hour, domain, edit_count) and is stored partitioned by
the UTC date of `event_hour` (`event_date`) and then by its hour (`hour_of_day`); NULL
hours go to the default partition. That layout lets a scheduled job replace one
day, or the hour it just closed, without reading or rewriting the rest.

* `rebuild_summary` reads the whole raw table with no time bound and replaces the
  whole summary: stale hours, vanished sites and old NULL-key groups disappear.
* `refresh_day` replaces one day's partition with that day's recomputed rows,
  clearing it when the day has no edits.
* `refresh_hour` does the same for one hour's partition.

All three recompute everything they write from the raw table, so a rerun over the
same raw rows changes nothing, and a rerun after a failed run is always right.

A refresh only needs raw rows whose event time can fall on the period. Event-time
text with an offset is at most 18 hours from UTC, so its own date is within one
day of the UTC date; a plain text range on `meta.dt` around the period is pushed
into the Parquet scan and skips row groups of raw data far from it (the raw table
is appended in arrival order, so its row groups are roughly time-ordered).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.functions.event_time import utc_date
from changestream.operators.activity import hourly_edit_counts
from changestream.schema import STORED_SUMMARY_SCHEMA, SUMMARY_COLUMNS, SUMMARY_HOUR_COLUMN, SUMMARY_PARTITION_COLUMN
from changestream.sources.tables import Table

_ONE_DAY = dt.timedelta(days=1)


def _read_stored(spark: SparkSession, summary: Table) -> DataFrame:
    """The stored summary with its `event_date` partition column."""
    if summary.name:
        return summary.read(spark)
    return (
        spark.read.schema(STORED_SUMMARY_SCHEMA)
        .option("basePath", summary.path)
        .format(summary.format)
        .load(summary.path)
    )


def read_summary(spark: SparkSession, summary: Table) -> DataFrame:
    """The stored summary as (event_hour, domain, edit_count)."""
    return _read_stored(spark, summary).select(*SUMMARY_COLUMNS)


def _with_partitions(summary_rows: DataFrame) -> DataFrame:
    """Summary rows with the columns that the stored table is partitioned by."""
    hour = F.pmod(F.floor(F.unix_micros("event_hour") / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    return summary_rows.select(
        *SUMMARY_COLUMNS, utc_date(F.col("event_hour")).alias(SUMMARY_PARTITION_COLUMN), hour.alias(SUMMARY_HOUR_COLUMN)
    )


def _by_hour(summary_rows: DataFrame) -> DataFrame:
    """Each hour in one task, so that it is one file, and the hours spread over as many tasks as there are cores."""
    tasks = summary_rows.sparkSession.sparkContext.defaultParallelism
    return _with_partitions(summary_rows).repartition(tasks, SUMMARY_PARTITION_COLUMN, SUMMARY_HOUR_COLUMN)


def replace_summary(summary_rows: DataFrame, summary: Table) -> None:
    """Replaces the whole summary table with `summary_rows`."""
    summary.replace(_by_hour(summary_rows), partition_by=(SUMMARY_PARTITION_COLUMN, SUMMARY_HOUR_COLUMN))


def rebuild_summary(spark: SparkSession, raw: Table, summary: Table) -> DataFrame:
    """Recomputes hourly edit counts from the whole raw table and replaces the summary.

    Returns the summary as stored after the run.
    """
    replace_summary(hourly_edit_counts(raw.read(spark)), summary)
    return read_summary(spark, summary)


def _raw_near(spark: SparkSession, raw: Table, first: dt.date, last: dt.date) -> DataFrame:
    """Raw rows whose event-time text could denote an instant on a day in [first, last]."""
    low = (first - _ONE_DAY).isoformat()
    high = (last + 2 * _ONE_DAY).isoformat()
    text = F.col("meta.dt")
    return raw.read(spark).where((text >= F.lit(low)) & (text < F.lit(high)))


def _day_literal(day: dt.date):
    return F.lit(day).cast("date")


def refresh_day(spark: SparkSession, raw: Table, summary: Table, day: dt.date) -> DataFrame:
    """Replaces the summary rows of one UTC day with counts recomputed from the raw table.

    Only that day's partition is rewritten; it is cleared when the day has no
    edits. Returns the whole summary after the run.
    """
    counts = hourly_edit_counts(_raw_near(spark, raw, day, day))
    fresh = counts.where(utc_date(F.col("event_hour")) == _day_literal(day))
    summary.replace_partition(
        _with_partitions(fresh),
        {SUMMARY_PARTITION_COLUMN: day.isoformat()},
        F.col(SUMMARY_PARTITION_COLUMN) == _day_literal(day),
        partition_by=(SUMMARY_HOUR_COLUMN,),
    )
    return read_summary(spark, summary)


def refresh_hour(spark: SparkSession, raw: Table, summary: Table, hour: dt.datetime) -> DataFrame:
    """Replaces the summary rows of one UTC hour with counts recomputed from the raw table.

    Every other row, in the hour's own day and elsewhere, stays as it was; the
    hour is left empty when it has no edits. Returns the whole summary.
    """
    if hour.tzinfo is None:
        raise ValueError("give the hour as an aware datetime (UTC)")
    hour = hour.astimezone(dt.timezone.utc)
    if (hour.minute, hour.second, hour.microsecond) != (0, 0, 0):
        raise ValueError(f"{hour.isoformat()} is not the start of an hour")
    day = hour.date()
    start = F.timestamp_micros(F.lit(int(hour.timestamp()) * 1_000_000))
    counts = hourly_edit_counts(_raw_near(spark, raw, day, day))
    fresh = counts.where(F.col("event_hour") == start)
    own = {SUMMARY_PARTITION_COLUMN: day.isoformat(), SUMMARY_HOUR_COLUMN: str(hour.hour)}
    summary.replace_partition(_with_partitions(fresh), own, F.col("event_hour") == start)
    return read_summary(spark, summary)
