"""Shared test helpers: zone-proof row rendering and DuckDB views over the tables."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.functions.event_time import utc_wall_time

TABLES = ("recent_changes", "topic_records", "landed_json", "summary_prior", "feed_captures", "events")


def rows(df: DataFrame) -> list[tuple]:
    """Collected rows, with every TIMESTAMP rendered as UTC wall time so no zone shifts it."""
    cols = [
        utc_wall_time(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.TimestampType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return [tuple(r) for r in df.select(*cols).collect()]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table, in a zone other than UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'Asia/Tokyo'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def multiset(items) -> Counter:
    return Counter(items)
