"""Cutting a job's lineage with tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from changestream.workspace import new_run_folder


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet under the shared work folder and read again.

    A step that several later steps read is computed once, and a lost executor
    costs only its own tasks. The shuffle files behind it are dropped at once, as
    nothing reads them any more. The table's files are left for the storage's lifecycle
    rules, because the returned DataFrame reads them lazily.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
