"""Queries that maintain the hourly summary table: rebuild, day refresh, hour refresh.

Each starts the summary table from the archived `summary_prior` state (a stale
summary) in a new folder, runs the job against the raw change table and returns
the whole summary table after the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from changestream.plans.summary import rebuild_summary, refresh_day, refresh_hour, replace_summary
from changestream.queries.activity import EVENT_TIME_SQL, HOURLY_EDIT_COUNTS_SQL
from changestream.queries.tables import given, table_at
from changestream.sources.tables import Table
from changestream.workspace import new_run_folder

# The day and the hour the refresh queries recompute.
REFRESHED_DAY = dt.date(2026, 3, 16)
REFRESHED_HOUR = dt.datetime(2026, 3, 16, 13, tzinfo=dt.timezone.utc)

SUMMARY_REBUILD_SQL = HOURLY_EDIT_COUNTS_SQL

_FRESH_COUNTS = f"""
SELECT date_trunc('hour', event_time) AS event_hour, domain, count(*) AS edit_count
FROM (SELECT {EVENT_TIME_SQL} AS event_time, meta.domain AS domain
      FROM recent_changes WHERE type = 'edit')
GROUP BY ALL
"""

# DuckDB: the summary after replacing one day's rows with fresh counts.
DAY_REFRESH_SQL = f"""
SELECT timezone('UTC', event_hour) AS event_hour, domain, edit_count FROM summary_prior
WHERE event_hour IS NULL OR CAST(timezone('UTC', event_hour) AS DATE) <> DATE '{REFRESHED_DAY.isoformat()}'
UNION ALL
SELECT * FROM ({_FRESH_COUNTS}) WHERE CAST(event_hour AS DATE) = DATE '{REFRESHED_DAY.isoformat()}'
"""

_HOUR = REFRESHED_HOUR.strftime("%Y-%m-%d %H:%M:%S")

# DuckDB: the summary after replacing one hour's rows with fresh counts.
HOUR_REFRESH_SQL = f"""
SELECT timezone('UTC', event_hour) AS event_hour, domain, edit_count FROM summary_prior
WHERE timezone('UTC', event_hour) IS DISTINCT FROM TIMESTAMP '{_HOUR}'
UNION ALL
SELECT * FROM ({_FRESH_COUNTS}) WHERE event_hour = TIMESTAMP '{_HOUR}'
"""


def _summary_from_prior(spark: SparkSession, tables_dir: str, label: str) -> Table:
    """A new summary table holding the archived prior summary."""
    summary = Table(path=f"{new_run_folder(spark, label)}/summary")
    replace_summary(given(spark, tables_dir, "summary_prior"), summary)
    return summary


def rebuilt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces a stale summary with hourly edit counts over the whole raw table."""
    summary = _summary_from_prior(spark, tables_dir, "summary-rebuild")
    return rebuild_summary(spark, table_at(tables_dir, "recent_changes"), summary)


def day_refreshed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputes one UTC day of a stale summary and replaces only that day's rows."""
    summary = _summary_from_prior(spark, tables_dir, "day-refresh")
    return refresh_day(spark, table_at(tables_dir, "recent_changes"), summary, REFRESHED_DAY)


def hour_refreshed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputes one UTC hour of a stale summary and replaces only that hour's rows."""
    summary = _summary_from_prior(spark, tables_dir, "hour-refresh")
    return refresh_hour(spark, table_at(tables_dir, "recent_changes"), summary, REFRESHED_HOUR)
