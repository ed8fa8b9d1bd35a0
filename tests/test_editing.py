"""Sessions, rising sites, changed counts and editor sketches, on small tables made up for the test."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changestream.operators.editors import daily_editors, hourly_editor_sketches
from changestream.operators.retention import editor_retention
from changestream.operators.sessions import editor_sessions
from changestream.queries import editing
from tests.helpers import duck, rows, sql_rows

DAY = dt.datetime(2030, 3, 4)


def _edits(spark, edits):
    """Change rows from (user, instant or text, site), all edits."""
    text = [(user, at if at is None or isinstance(at, str) else at.isoformat(), site, "edit") for user, at, site in edits]
    df = spark.createDataFrame(text, "user string, dt string, domain string, type string")
    return df.select("user", "type", F.struct("dt", "domain").alias("meta"))


def _minutes(*n):
    return [DAY + dt.timedelta(minutes=m) for m in n]


def test_a_pause_of_exactly_an_hour_continues_a_session(spark):
    a, b, c = _minutes(1410, 1470, 1530)  # over midnight
    late = c + dt.timedelta(hours=1, microseconds=1)
    edits = [("ann", at, site) for at, site in ((a, "x"), (b, "X"), (c, None), (late, None))]
    edits += [("bob", b, "x"), ("bob", b, "x"), (None, b, "x"), ("ann", "junk", "x"), ("ann", None, "x")]
    got = rows(editor_sessions(_edits(spark, edits)))
    assert Counter(got) == Counter([("ann", a, c, 3, 2), ("ann", late, late, 1, 0), ("bob", b, b, 2, 1)])
    assert rows(editor_sessions(_edits(spark, []))) == []


def test_a_very_busy_user_is_aggregated_before_the_shuffle(spark):
    edits = _edits(spark, [("bot", DAY, "x")]).crossJoin(spark.range(20_000)).drop("id")
    assert rows(editor_sessions(edits)) == [("bot", DAY, DAY, 20_000, 1)]
    plan = editor_sessions(edits)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan.split("Window")[-1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (editing.sessions_of_editors, editing.EDITOR_SESSIONS_SQL),
        (editing.sites_on_the_rise, editing.TRENDING_SITES_SQL),
        (editing.editors_who_return, editing.EDITOR_RETENTION_SQL),
    ],
)
def test_queries_equal_their_sql(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert Counter(rows(query(spark, tables))) == Counter(sql_rows(duck(tables), sql))


def test_weeks_begin_on_monday(spark):
    """2030-03-04 is a Monday."""
    sunday = DAY - dt.timedelta(microseconds=1)
    edits = [("ann", sunday, "x"), ("ann", DAY, "x"), ("bob", DAY, "x"), ("bob", DAY + dt.timedelta(days=20), "x"), ("old", "1969-12-31", None)]
    monday = dt.date(2030, 3, 4)
    expected = [(monday - dt.timedelta(days=7), 0, 1, 1), (monday - dt.timedelta(days=7), 1, 1, 1), (monday, 0, 1, 1), (monday, 2, 1, 1)]
    assert Counter(rows(editor_retention(_edits(spark, edits)))) == Counter([*expected, (dt.date(1969, 12, 29), 0, 1, 1)])


def _hour(n):
    return DAY + dt.timedelta(hours=n)


def _hourly(spark, counts):
    rows = [(hour if hour is None else DAY.replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour), site, n) for hour, site, n in counts]
    return spark.createDataFrame(rows, "event_hour timestamp, domain string, edit_count long")


def test_days_are_united_from_hourly_sketches(spark):
    edits = [("ann", at, "x") for at in _minutes(0, 70, 200)] + [("bob", _minutes(80)[0], "x"), (None, DAY, "nobody"), ("ann", "junk", None)]
    hourly = hourly_editor_sketches(_edits(spark, edits))
    assert hourly.count() == 5
    assert Counter(rows(daily_editors(hourly))) == Counter([(DAY.date(), "x", 2.0), (DAY.date(), "nobody", 0.0), (None, None, 1.0)])


def test_sketches_are_near_the_true_number(spark):
    many = spark.range(60_000).select(
        F.concat(F.lit("user "), F.col("id") % 20_000).alias("user"),
        F.lit("edit").alias("type"),
        F.struct(F.format_string("2030-03-04T%02d:00:00Z", F.col("id") % 24).alias("dt"), F.lit("x").alias("domain")).alias("meta"),
    )
    hourly = hourly_editor_sketches(many)
    assert rows(daily_editors(hourly))[0][2] == pytest.approx(20_000, rel=0.05)
    assert hourly.agg(F.max(F.octet_length("editors"))).first()[0] < 5000
