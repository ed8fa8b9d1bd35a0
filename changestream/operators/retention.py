"""Which editors come back: cohorts by the week of their first edit, followed over later weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions.event_time import MICROS_PER_UNIT
from changestream.operators.activity import of_type, with_event_time

#: The first Monday at or before 1970-01-01 was three days earlier.
_DAYS_TO_MONDAY = 3


def _week(instant: Column) -> Column:
    """The number of the UTC week, from Monday, that an instant lies in."""
    days = F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_UNIT["day"]))
    return F.floor((days + _DAYS_TO_MONDAY) / F.lit(7)).cast("int")


def editor_retention(changes: DataFrame) -> DataFrame:
    """(cohort_week, weeks_later, cohort_size, active_editors) for each cohort and week with edits of its members.

    Edits without a user or a readable time are left out. An editor is reduced to the set of
    weeks with edits, partly before the only large shuffle, so a very busy one costs no more than others.
    """
    edits = with_event_time(of_type(changes)).where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
    weeks = edits.groupBy("user").agg(F.collect_set(_week(F.col("event_time"))).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort", "week").agg(F.count("*").alias("active_editors"))
    # In its first week all of a cohort is active.
    first = Window.partitionBy("cohort").orderBy("week")
    return counts.select(
        F.date_from_unix_date(F.col("cohort") * 7 - _DAYS_TO_MONDAY).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).alias("weeks_later"),
        F.first("active_editors").over(first).alias("cohort_size"),
        "active_editors",
    )
