"""Schemas of the records that flow through the engine.

A change record is what one topic payload decodes to. The same schema is used by
the streaming ingest, the JSON file backfill and every job that reads the raw
change tables, so a payload decodes identically whichever way it arrives.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The envelope of a change: event id, event time as ISO-8601 text, and site host.
META_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("domain", T.StringType(), True),
    ]
)

# The eleven top-level columns of a change record; every field is nullable and
# `meta` stays nested.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("meta", META_SCHEMA, True),
        T.StructField("id", T.LongType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("namespace", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("comment", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("user", T.StringType(), True),
        T.StructField("bot", T.BooleanType(), True),
        T.StructField("server_name", T.StringType(), True),
        T.StructField("wiki", T.StringType(), True),
    ]
)

CHANGE_COLUMNS = tuple(f.name for f in CHANGE_SCHEMA.fields)

# A record as a message-topic reader delivers it; only `value` is decoded.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# One row of the hourly summary table.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("event_hour", T.TimestampType(), True),
        T.StructField("domain", T.StringType(), True),
        T.StructField("edit_count", T.LongType(), False),
    ]
)

SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)

# The stored summary is partitioned by the UTC date of its hour and then by the hour's
# number, so one day or one hour can be replaced without touching the others.
SUMMARY_PARTITION_COLUMN = "event_date"
SUMMARY_HOUR_COLUMN = "hour_of_day"

STORED_SUMMARY_SCHEMA = T.StructType(
    list(SUMMARY_SCHEMA.fields)
    + [T.StructField(SUMMARY_PARTITION_COLUMN, T.DateType(), True), T.StructField(SUMMARY_HOUR_COLUMN, T.IntegerType(), True)]
)
