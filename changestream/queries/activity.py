r"""Queries over the raw change table: edits, event-time buckets and counts.

The SQL constants state the same results for DuckDB over views named like the
tables; the tests compare each query with its SQL. Times in the SQL are UTC wall
time (TIMESTAMP), which is how the tests render the engine's instants too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestream.operators.activity import (
    daily_edit_counts,
    edit_sites,
    event_hours,
    hourly_change_counts,
    hourly_edit_counts,
    in_summary_order,
)
from changestream.queries.tables import given

# The type counted by the per-type hourly query.
COUNTED_KIND = "log"

# DuckDB: the instant `meta.dt` denotes, as UTC wall time; NULL unless the text
# follows the accepted ISO-8601 grammar.
EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(meta.dt,
          '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
     THEN timezone('UTC', TRY_CAST(
          CASE WHEN length(meta.dt) = 10 THEN meta.dt || 'T00:00:00Z'
               WHEN regexp_matches(meta.dt, '(Z|[+-]\d{2}:\d{2})$') THEN meta.dt
               ELSE meta.dt || 'Z' END AS TIMESTAMPTZ))
END"""

EDIT_SITES_SQL = """
SELECT id, meta.domain AS domain FROM recent_changes WHERE type = 'edit'
"""

EVENT_HOURS_SQL = f"""
SELECT id, meta.dt AS dt, {EVENT_TIME_SQL} AS event_time,
       date_trunc('hour', {EVENT_TIME_SQL}) AS event_hour
FROM recent_changes
"""


def counts_sql(source: str, kind: str = "edit", unit: str = "hour", count_column: str = "edit_count") -> str:
    """DuckDB: changes of `kind` per UTC `unit` and site over the change table `source`."""
    bucket = f"date_trunc('hour', {EVENT_TIME_SQL}) AS event_hour" if unit == "hour" else f"CAST({EVENT_TIME_SQL} AS DATE) AS event_date"
    return f"""
SELECT {'event_hour' if unit == 'hour' else 'event_date'}, domain, count(*) AS {count_column}
FROM (SELECT {bucket}, meta.domain AS domain FROM {source} WHERE type = '{kind}')
GROUP BY ALL
"""


HOURLY_EDIT_COUNTS_SQL = counts_sql("recent_changes")
HOURLY_EDIT_COUNTS_SORTED_SQL = HOURLY_EDIT_COUNTS_SQL + "ORDER BY event_hour NULLS FIRST, domain NULLS FIRST\n"
DAILY_EDIT_COUNTS_SQL = counts_sql("recent_changes", unit="day")
HOURLY_LOG_COUNTS_SQL = counts_sql("recent_changes", kind=COUNTED_KIND, count_column="change_count")


def raw_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return given(spark, tables_dir, "recent_changes")


def edit_sites_of_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`id` and site of every raw change whose type is exactly 'edit'."""
    return edit_sites(raw_changes(spark, tables_dir))


def event_hours_of_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw change's event-time text, the instant it denotes and its UTC hour."""
    return event_hours(raw_changes(spark, tables_dir))


def hourly_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per UTC hour and site over the whole raw change table."""
    return hourly_edit_counts(raw_changes(spark, tables_dir))


def hourly_edits_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly edit counts sorted by hour, then site."""
    return in_summary_order(hourly_edits(spark, tables_dir))


def daily_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per UTC day and site over the whole raw change table."""
    return daily_edit_counts(raw_changes(spark, tables_dir))


def hourly_log_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of type 'log' per UTC hour and site."""
    return hourly_change_counts(raw_changes(spark, tables_dir), COUNTED_KIND)
