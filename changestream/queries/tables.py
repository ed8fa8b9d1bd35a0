"""Access to the archived tables a query reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestream.sources.tables import Table
from changestream.sources.topic import Topic


def table_at(tables_dir: str, name: str) -> Table:
    """The archived table `name` in `tables_dir` (one Parquet file or folder per table)."""
    return Table(path=f"{tables_dir.rstrip('/')}/{name}.parquet")


def given(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The archived table `name` as a DataFrame."""
    return table_at(tables_dir, name).read(spark)


def archived_topic(tables_dir: str, name: str = "topic_records") -> Topic:
    """The archived topic table, streamed in place.

    A file stream watches a folder or a glob, never a single file; a glob that
    matches just this table's file lets the stream read it without a copy.
    """
    return Topic(path=f"{tables_dir.rstrip('/')}/{{{name}.parquet}}")
