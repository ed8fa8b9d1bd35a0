"""How long an hour's count goes on changing: when nearly all of its edits had arrived.

Arrivals are first counted by minute, and only the minute in which the wanted share is
reached is looked at more closely. So a burst hour with a large part of all edits is never
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.functions.decode import decode_payload, payload_text
from changestream.functions.event_time import event_bucket
from changestream.operators.activity import EDIT
from changestream.sources.tables import Table
from changestream.workspace import new_run_folder

_MINUTE = 60_000_000


def hour_settling(spark: SparkSession, records: DataFrame, percent: int = 99) -> DataFrame:
    """(event_hour, edit_count, settled_at, complete_at) for every hour that edits among topic `records` belong to.

    `settled_at` is the earliest arrival by which at least `percent` of the hour's
    edits were there, and `complete_at` the last one. Late and redelivered records count each
    time. Payloads that aren't valid UTF-8 and edits without a readable time are left out.
    """
    change = F.when(F.is_valid_utf8(payload_text(F.col("value"))), decode_payload(F.col("value")))
    decoded = records.select("timestamp", change.alias("change"))
    edits = decoded.select(F.when(F.col("change.type") == EDIT, event_bucket(F.col("change.meta.dt"))).alias("event_hour"), "timestamp")
    moments = edits.groupBy("event_hour", "timestamp").agg(F.count("*").alias("edits"))
    staged = Table(path=new_run_folder(spark, "arrivals"))
    staged.replace(moments.withColumn("minute", F.floor(F.unix_micros("timestamp") / F.lit(_MINUTE))))
    arrivals = staged.read(spark).where("event_hour is not null")

    minutes = arrivals.groupBy("event_hour", "minute").agg(F.sum("edits").alias("edits"), F.max("timestamp").alias("last"))
    hour = Window.partitionBy("event_hour")
    so_far = hour.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = minutes.select(
        "event_hour",
        "minute",
        F.sum("edits").over(hour).alias("edit_count"),
        F.max("last").over(hour).alias("complete_at"),
        (F.sum("edits").over(so_far) - F.col("edits")).alias("before"),
        F.sum("edits").over(so_far).alias("upto"),
    ).where((F.col("before") * 100 < F.col("edit_count") * percent) & (F.col("upto") * 100 >= F.col("edit_count") * percent))

    within = Window.partitionBy("event_hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closer = arrivals.join(reached, ["event_hour", "minute"]).withColumn("arrived", F.col("before") + F.sum("edits").over(within))
    return (
        closer.where(F.col("arrived") * 100 >= F.col("edit_count") * percent)
        .groupBy("event_hour")
        .agg(F.first("edit_count").alias("edit_count"), F.min("timestamp").alias("settled_at"), F.first("complete_at").alias("complete_at"))
    )
