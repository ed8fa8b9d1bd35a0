"""Activity counts over change records: filter by type, bucket by UTC time, count.

These are plain DataFrame-to-DataFrame functions, shared by batch and streaming
callers. On a raw change table they read only `type`, `meta.dt` and
`meta.domain`: the type filter is pushed into the Parquet scan, nested-field
pruning keeps the other leaves unread, and the count is a partial (map-side)
aggregate followed by one hash exchange on the small (bucket, domain) key. A
busy site or a burst hour therefore costs one partial row per task, not a
skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.event_time import event_instant, floor_instant, utc_date

EDIT = "edit"

BUCKET_COLUMN = {"hour": "event_hour", "day": "event_date"}


def of_type(df: DataFrame, kind: str = EDIT) -> DataFrame:
    """Rows whose `type` equals `kind` exactly; case, accents and spaces matter, NULL is dropped."""
    return df.where(F.col("type") == F.lit(kind))


def with_event_time(df: DataFrame) -> DataFrame:
    """Adds `event_time`, the instant `meta.dt` denotes (NULL when unparseable)."""
    return df.withColumn("event_time", event_instant(F.col("meta.dt")))


def with_time_bucket(df: DataFrame, unit: str = "hour") -> DataFrame:
    """Adds the UTC bucket of `meta.dt`: `event_hour` (TIMESTAMP) or `event_date` (DATE)."""
    instant = event_instant(F.col("meta.dt"))
    if unit == "hour":
        return df.withColumn("event_hour", floor_instant(instant, "hour"))
    if unit == "day":
        return df.withColumn("event_date", utc_date(instant))
    raise ValueError(f"unsupported time unit {unit!r}; use 'hour' or 'day'")


def change_counts(
    df: DataFrame,
    kind: str = EDIT,
    unit: str = "hour",
    count_column: str = "edit_count",
) -> DataFrame:
    """Number of `kind` changes per UTC time bucket and site (`meta.domain` unchanged).

    A NULL bucket (unparseable time) or NULL domain forms its own group, so the
    counts always add up to the number of kept rows. Repeats, late rows, bots and
    every namespace count.
    """
    bucket = BUCKET_COLUMN.get(unit)
    if bucket is None:
        raise ValueError(f"unsupported time unit {unit!r}; use 'hour' or 'day'")
    kept = with_time_bucket(of_type(df, kind), unit)
    return kept.groupBy(F.col(bucket), F.col("meta.domain").alias("domain")).agg(
        F.count(F.lit(1)).alias(count_column)
    )


def hourly_edit_counts(df: DataFrame) -> DataFrame:
    """Edits per UTC hour and site: (event_hour, domain, edit_count)."""
    return change_counts(df, EDIT, "hour", "edit_count")


def daily_edit_counts(df: DataFrame) -> DataFrame:
    """Edits per UTC day and site: (event_date, domain, edit_count)."""
    return change_counts(df, EDIT, "day", "edit_count")


def hourly_change_counts(df: DataFrame, kind: str) -> DataFrame:
    """Changes of one type per UTC hour and site: (event_hour, domain, change_count)."""
    return change_counts(df, kind, "hour", "change_count")


def in_summary_order(summary: DataFrame) -> DataFrame:
    """A summary sorted by hour, then site; NULLs first, sites by their UTF-8 bytes."""
    return summary.orderBy(F.col("event_hour").asc_nulls_first(), F.col("domain").asc_nulls_first())


def edit_sites(df: DataFrame) -> DataFrame:
    """`id` and site of every edit row."""
    return of_type(df, EDIT).select(F.col("id"), F.col("meta.domain").alias("domain"))


def event_hours(df: DataFrame) -> DataFrame:
    """Each row's `id`, its event-time text, the instant it denotes and that instant's UTC hour."""
    dt = F.col("meta.dt")
    instant = event_instant(dt)
    return df.select(
        F.col("id"),
        dt.alias("dt"),
        instant.alias("event_time"),
        floor_instant(instant, "hour").alias("event_hour"),
    )
