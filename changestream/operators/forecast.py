"""Expected edits per site and hour for the week ahead, from the weeks before it.

A site's hour of the week has only been seen a few times, so its own average is
mostly chance. It is therefore drawn towards what the site's overall rate and the
common rhythm of all sites' weeks suggest. How far it is drawn is learned: an
average counts as much as the hours of the week differ beyond what their changes
from week to week explain.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 168
_SECONDS_PER_HOUR = 3600


def _trust(mean: Column, expected: Column, edits: Column, squares: Column, weeks: Column, over: Window) -> Column:
    """From 0 to 1, how far the means of a week's hours are to be believed over what is expected of them.

    `edits` and `squares` are an hour's sums over `weeks` weeks of its counts and
    their squares; `over` spans all hours of the week.
    """
    spread = F.avg((mean - expected) * (mean - expected)).over(over)
    chance = F.avg((squares - edits * edits / weeks) / F.greatest(weeks - 1, F.lit(1)) / weeks).over(over)
    return F.when((weeks > 1) & (spread > chance), (spread - chance) / spread).otherwise(0.0)


def week_ahead(hourly: DataFrame, start: datetime, weeks: int = 8, complete: float = 0.5) -> DataFrame:
    """(event_hour, domain, expected_edits) for each site seen before `start` and each of the 168 hours from there.

    `hourly` is (event_hour, domain, edit_count), as `hourly_edit_counts` gives it.
    It is read several times, so store it first if it is costly to count. `start`
    carries its time zone. Rows without an hour or a site and rows from `start` on
    are ignored. Rates come from the last `weeks` weeks. Of those, a week with less
    than `complete` times the edits of the busiest one was not recorded in full and
    is left out. A site without edits in the weeks that count is expected to have none.
    """
    begin = F.lit(int(start.timestamp()))
    hours_ago = F.floor((begin - F.unix_seconds("event_hour")) / _SECONDS_PER_HOUR)
    past = (
        hourly.where(F.col("domain").isNotNull() & (F.col("event_hour") < F.timestamp_seconds(begin)))
        .withColumn("week", F.floor((hours_ago - 1) / HOURS))
        .withColumn("slot", F.pmod(-hours_ago, F.lit(HOURS)))
    )

    # At most `weeks` rows, and then 168: small however many sites and edits there are.
    everything = Window.partitionBy()
    per_week = past.where(F.col("week") < weeks).groupBy("week").agg(F.sum("edit_count").alias("edits"))
    counted = per_week.withColumn("most", F.max("edits").over(everything)).where(F.col("edits") >= complete * F.col("most"))
    counted = F.broadcast(counted.select("week", F.count("*").over(everything).alias("weeks")))
    per_slot = (
        past.join(counted, "week")
        .groupBy("slot", "week", "weeks")
        .agg(F.sum("edit_count").alias("n"))
        .groupBy("slot")
        .agg(F.sum("n").alias("edits"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.max("weeks").alias("weeks"))
    )
    slots = hourly.sparkSession.range(HOURS).select(F.col("id").alias("slot")).join(per_slot, "slot", "left")
    slots = slots.fillna(0, ["edits", "squares"]).withColumn("weeks", F.coalesce(F.max("weeks").over(everything), F.lit(1)))
    mean, usual = F.col("edits") / F.col("weeks"), F.avg(F.col("edits") / F.col("weeks")).over(everything)
    trust = _trust(mean, F.col("usual"), F.col("edits"), F.col("squares"), F.col("weeks"), everything)
    rhythm = F.when(F.col("usual") > 0, 1 + F.col("trust") * (mean / F.col("usual") - 1)).otherwise(1.0)
    slots = slots.withColumn("usual", usual).withColumn("trust", trust).select("slot", "weeks", rhythm.alias("rhythm"))

    n = F.when(F.col("weeks").isNotNull(), F.col("edit_count")).otherwise(0)
    sums = past.join(counted, "week", "left").groupBy("domain", "slot").agg(F.sum(n).alias("edits"), F.sum(n * n).alias("squares"))
    sites = sums.groupBy("domain").agg(F.map_from_entries(F.collect_list(F.struct("slot", F.struct("edits", "squares")))).alias("seen"))
    own = F.try_element_at("seen", F.col("slot"))
    grid = (
        sites.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS - 1).cast("long"))))
        .select("domain", "slot", F.coalesce(own["edits"], F.lit(0)).alias("edits"), F.coalesce(own["squares"], F.lit(0)).alias("squares"))
        .join(F.broadcast(slots), "slot")
    )
    of_site = Window.partitionBy("domain")
    expected = F.avg(mean).over(of_site) * F.col("rhythm")
    trust = _trust(mean, F.col("expected"), F.col("edits"), F.col("squares"), F.col("weeks"), of_site)
    return (
        grid.withColumn("expected", expected)
        .withColumn("trust", trust)
        .select(
            F.timestamp_seconds(begin + F.col("slot") * _SECONDS_PER_HOUR).alias("event_hour"),
            "domain",
            (F.col("expected") * (1 - F.col("trust")) + mean * F.col("trust")).alias("expected_edits"),
        )
    )
