"""Queries about how people edit, over the archived raw change table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from changestream.operators.activity import hourly_edit_counts
from changestream.operators.editors import daily_editors, hourly_editor_sketches
from changestream.operators.forecast import week_ahead
from changestream.operators.retention import editor_retention
from changestream.operators.sessions import editor_sessions
from changestream.operators.trends import trending_sites
from changestream.queries.activity import EVENT_TIME_SQL, HOURLY_EDIT_COUNTS_SQL
from changestream.queries.tables import given
from changestream.sources.tables import Table
from changestream.workspace import new_run_folder

#: The first hour of the week to forecast.
FORECAST_START = datetime(2026, 3, 23, tzinfo=UTC)

# DuckDB: sessions found by looking at each edit and the one before it.
EDITOR_SESSIONS_SQL = f"""
WITH edits AS (
    SELECT "user", domain, event_time FROM (
        SELECT "user", meta.domain AS domain, {EVENT_TIME_SQL} AS event_time FROM recent_changes WHERE type = 'edit'
    ) WHERE "user" IS NOT NULL AND event_time IS NOT NULL
), begun AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time) > INTERVAL 60 MINUTE, true) AS begins FROM edits
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY "user" ORDER BY event_time, begins DESC ROWS UNBOUNDED PRECEDING) AS session FROM begun
)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS edit_count, count(DISTINCT domain) AS site_count
FROM numbered GROUP BY "user", session
"""

# DuckDB: each hour joined with the same site's hours of the day before.
TRENDING_SITES_SQL = f"""
WITH hourly AS (
    SELECT * FROM ({HOURLY_EDIT_COUNTS_SQL}) WHERE event_hour IS NOT NULL AND domain IS NOT NULL
), compared AS (
    SELECT now.event_hour, now.domain, now.edit_count, coalesce(sum(old.edit_count), 0) AS edits_before
    FROM hourly now LEFT JOIN hourly old
    ON old.domain = now.domain AND old.event_hour < now.event_hour AND old.event_hour >= now.event_hour - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT event_hour, row_number() OVER (PARTITION BY event_hour ORDER BY 24 * edit_count - edits_before DESC, encode(domain)) AS rank,
       domain, edit_count, edits_before
FROM compared WHERE 24 * edit_count > edits_before QUALIFY rank <= 10
"""

# DuckDB: each editor's weeks joined with the first of them.
EDITOR_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT DISTINCT "user", CAST(date_trunc('week', event_time) AS DATE) AS week FROM (
        SELECT "user", {EVENT_TIME_SQL} AS event_time FROM recent_changes WHERE type = 'edit'
    ) WHERE "user" IS NOT NULL AND event_time IS NOT NULL
), firsts AS (
    SELECT "user", min(week) AS cohort_week FROM weeks GROUP BY "user"
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, cohort_size, count(*) AS active_editors
FROM weeks JOIN firsts USING ("user") JOIN sizes USING (cohort_week) GROUP BY ALL
"""


def sessions_of_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every editor's working sessions, split at pauses of more than an hour."""
    return editor_sessions(given(spark, tables_dir, "recent_changes"))


def sites_on_the_rise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sites of each hour with the greatest rise over their average of the day before."""
    return trending_sites(hourly_edit_counts(given(spark, tables_dir, "recent_changes")))


def editors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many editors each site has per day, from sketches stored for each hour."""
    hourly = Table(path=f"{new_run_folder(spark, 'daily-editors')}/hourly_editors")
    hourly.replace(hourly_editor_sketches(given(spark, tables_dir, "recent_changes")))
    return daily_editors(hourly.read(spark))


def editors_who_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the editors who started in the same week edit again in later weeks."""
    return editor_retention(given(spark, tables_dir, "recent_changes"))


def expected_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many edits each site can expect in every hour of the coming week, from stored hourly counts."""
    hourly = Table(path=f"{new_run_folder(spark, 'edit-forecast')}/hourly_edit_counts")
    hourly.replace(hourly_edit_counts(given(spark, tables_dir, "recent_changes")))
    return week_ahead(hourly.read(spark), FORECAST_START)
