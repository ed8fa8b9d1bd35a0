"""How many different editors a site has, from sketches that can be stored and combined.

A sketch stands for a set of users in a few kilobytes at most, however large the set.
Sketches of hours can be united into one of a day or a month, in which a
user who was active in several hours counts once. So longer periods never need the raw changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions.event_time import utc_date
from changestream.operators.activity import of_type, with_time_bucket

#: Sketches have two to this power of registers, which gives a standard error of about 1.6 %.
SKETCH_BITS = 12


def hourly_editor_sketches(changes: DataFrame) -> DataFrame:
    """(event_hour, domain, editors): a sketch of the users who edited each site in each hour.

    A NULL hour or site is a group of its own. Users are told apart exactly as written; rows without one add nothing.
    """
    edits = with_time_bucket(of_type(changes), "hour")
    return edits.groupBy("event_hour", F.col("meta.domain").alias("domain")).agg(F.hll_sketch_agg("user", SKETCH_BITS).alias("editors"))


def daily_editors(hourly: DataFrame) -> DataFrame:
    """(event_date, domain, editors): the estimated number of users on each UTC day, from hourly sketches."""
    days = hourly.groupBy(utc_date(F.col("event_hour")).alias("event_date"), "domain").agg(F.hll_union_agg("editors").alias("editors"))
    return days.select("event_date", "domain", F.hll_sketch_estimate("editors").cast("double").alias("editors"))
