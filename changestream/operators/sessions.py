"""Working sessions: each editor's edits, split wherever the editor pauses for long.

Two edits in the same stretch of time no longer than the pause always belong to one
session. So edits are first aggregated by editor and stretch, partly before the
shuffle, and only those few rows are put in order. A bot that makes a third of all edits
costs one row per stretch, never one task with all its edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.operators.activity import of_type, with_event_time


def editor_sessions(changes: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """(user, session_start, session_end, edit_count, site_count) for every session in a change table.

    A session begins at an editor's first edit and at each edit more than
    `pause_minutes` after the one before. Editors are told apart exactly as
    written and followed across all sites. Edits without a user or a readable time are
    left out. `site_count` counts distinct sites as written, and may be 0.
    """
    pause = pause_minutes * 60_000_000
    edits = with_event_time(of_type(changes)).where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
    stretches = edits.groupBy("user", F.floor(F.unix_micros("event_time") / F.lit(pause)).alias("stretch")).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count("*").alias("edits"),
        F.collect_set("meta.domain").alias("sites"),
    )
    in_order = Window.partitionBy("user").orderBy("stretch")
    paused = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order)) > pause
    sessions = stretches.withColumn("begins", F.coalesce(paused, F.lit(True)).cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return (
        sessions.groupBy("user", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("edits").alias("edit_count"),
            F.size(F.array_distinct(F.flatten(F.collect_list("sites")))).cast("long").alias("site_count"),
        )
        .drop("session")
    )
