import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import Row

from changestream.plans.summary import read_summary, rebuild_summary, refresh_day, refresh_hour, replace_summary
from changestream.queries import summary as queries
from changestream.schema import CHANGE_SCHEMA
from changestream.sources.tables import Table
from changestream.workspace import new_run_folder
from tests.helpers import duck, multiset, rows, sql_rows


def _changes(spark, items):
    """Raw change rows from (dt, domain, type) triples."""
    data = [Row(meta=Row(id=None, dt=d, domain=s), id=None, type=t, namespace=None, title=None, comment=None,
                timestamp=None, user=None, bot=None, server_name=None, wiki=None) for d, s, t in items]
    return spark.createDataFrame(data, CHANGE_SCHEMA)


def _summary_rows(spark, items):
    return spark.createDataFrame(items, "event_hour timestamp, domain string, edit_count long")


@pytest.fixture()
def tables(spark):
    folder = new_run_folder(spark, "test-summary")
    return Table(path=f"{folder}/raw"), Table(path=f"{folder}/summary")


UTC = dt.timezone.utc


def test_rebuild_replaces_stale_rows_and_is_idempotent(spark, tables):
    raw, summary = tables
    raw.append(_changes(spark, [("2030-03-04T08:10:00Z", "a", "edit"), ("2030-03-04T08:20:00Z", "a", "edit")]))
    stale = [(dt.datetime(2020, 1, 1, tzinfo=UTC), "gone", 5), (None, None, 3), (dt.datetime(2030, 3, 4, 8, tzinfo=UTC), "a", 9)]
    replace_summary(_summary_rows(spark, stale), summary)
    first = Counter(rows(rebuild_summary(spark, raw, summary)))
    assert first == Counter({(dt.datetime(2030, 3, 4, 8), "a", 2): 1})
    assert Counter(rows(rebuild_summary(spark, raw, summary))) == first


def test_rebuild_ignores_the_session_zone(spark, tables, zone):
    zone("Asia/Kolkata")
    raw, summary = tables
    raw.append(_changes(spark, [("2030-03-04 08:10:00", "a", "edit")]))
    assert rows(rebuild_summary(spark, raw, summary)) == [(dt.datetime(2030, 3, 4, 8), "a", 1)]


def test_day_refresh_replaces_one_day_and_clears_an_empty_one(spark, tables):
    raw, summary = tables
    day = dt.date(2030, 3, 4)
    other = (dt.datetime(2030, 3, 5, 1, tzinfo=UTC), "stale", 7)
    replace_summary(
        _summary_rows(
            spark,
            [(dt.datetime(2030, 3, 4, 8, tzinfo=UTC), "old", 4), other, (None, "x", 1), (dt.datetime(2030, 3, 6, tzinfo=UTC), "z", 1)],
        ),
        summary,
    )
    # An edit at 01:30 on the 5th written with a -02:00 offset, and one on the 4th late in the day.
    raw.append(_changes(spark, [("2030-03-04T23:30:00-02:00", "a", "edit"), ("2030-03-04T22:00:00Z", "b", "edit")]))
    got = Counter(rows(refresh_day(spark, raw, summary, day)))
    kept = {(dt.datetime(2030, 3, 5, 1), "stale", 7): 1, (None, "x", 1): 1, (dt.datetime(2030, 3, 6), "z", 1): 1}
    assert got == Counter({(dt.datetime(2030, 3, 4, 22), "b", 1): 1, **kept})
    assert Counter(rows(refresh_day(spark, raw, summary, day))) == got
    # The 5th gains the edit written with a -02:00 offset; the 6th has no edits and is cleared.
    refresh_day(spark, raw, summary, dt.date(2030, 3, 5))
    cleared = Counter(rows(refresh_day(spark, raw, summary, dt.date(2030, 3, 6))))
    assert cleared == Counter({(dt.datetime(2030, 3, 4, 22), "b", 1): 1, (dt.datetime(2030, 3, 5, 1), "a", 1): 1, (None, "x", 1): 1})


def test_hour_refresh_replaces_only_that_hour(spark, tables):
    raw, summary = tables
    hour = dt.datetime(2030, 3, 4, 8, tzinfo=UTC)
    replace_summary(
        _summary_rows(spark, [(hour, "old", 4), (dt.datetime(2030, 3, 4, 9, tzinfo=UTC), "keep", 2), (None, None, 1)]),
        summary,
    )
    raw.append(_changes(spark, [("2030-03-04T08:59:59Z", "a", "edit"), ("2030-03-04T09:00:00Z", "a", "edit")]))
    got = Counter(rows(refresh_hour(spark, raw, summary, hour)))
    expected = Counter({(dt.datetime(2030, 3, 4, 8), "a", 1): 1, (dt.datetime(2030, 3, 4, 9), "keep", 2): 1, (None, None, 1): 1})
    assert got == expected
    assert Counter(rows(refresh_hour(spark, raw, summary, hour))) == expected


def test_hour_refresh_refuses_a_time_that_is_not_an_hour(spark, tables):
    raw, summary = tables
    with pytest.raises(ValueError):
        refresh_hour(spark, raw, summary, dt.datetime(2030, 3, 4, 8, 30, tzinfo=UTC))
    with pytest.raises(ValueError):
        refresh_hour(spark, raw, summary, dt.datetime(2030, 3, 4, 8))


QUERIES = [
    ("rebuilt_summary", queries.SUMMARY_REBUILD_SQL),
    ("day_refreshed_summary", queries.DAY_REFRESH_SQL),
    ("hour_refreshed_summary", queries.HOUR_REFRESH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", QUERIES, ids=[n for n, _ in QUERIES])
def test_summary_queries_equal_their_sql(spark, data_root, scale, name, sql):
    tables_dir = f"{data_root}/{scale}"
    assert multiset(rows(getattr(queries, name)(spark, tables_dir))) == multiset(sql_rows(duck(tables_dir), sql))


def test_day_refresh_reads_only_rows_near_the_day(spark, data_root):
    from changestream.plans.summary import _raw_near

    raw = Table(path=f"{data_root}/sf0.01/recent_changes.parquet")
    plan = _raw_near(spark, raw, dt.date(2026, 3, 16), dt.date(2026, 3, 16))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(meta.dt,2026-03-15)" in plan
    assert "LessThan(meta.dt,2026-03-18)" in plan


def test_stored_summary_is_partitioned_by_utc_date(spark, tables):
    _, summary = tables
    replace_summary(_summary_rows(spark, [(dt.datetime(2030, 3, 4, 23, tzinfo=UTC), "a", 1), (None, "b", 2)]), summary)
    names = sorted(n for n in os.listdir(summary.path) if n.startswith("event_date="))
    assert names == ["event_date=2030-03-04", "event_date=__HIVE_DEFAULT_PARTITION__"]
    assert sorted(rows(read_summary(spark, summary)), key=str) == sorted(
        [(dt.datetime(2030, 3, 4, 23), "a", 1), (None, "b", 2)], key=str
    )


def test_hour_refresh_keeps_what_a_rebuild_wrote_and_writes_only_its_hour(spark, tables):
    raw, summary = tables
    times = ("2030-03-04T08:10:00Z", "2030-03-04T08:20:00Z", "2030-03-04T09:00:00Z", "2030-03-05T08:00:00Z")
    raw.append(_changes(spark, [(time, "a", "edit") for time in times]))
    rebuild_summary(spark, raw, summary)
    before = {path: os.path.getmtime(path) for path in _files(summary.path)}
    hour = dt.datetime(2030, 3, 4, 8, tzinfo=dt.timezone.utc)
    want = Counter(rows(read_summary(spark, summary)))
    assert Counter(rows(refresh_hour(spark, raw, summary, hour))) == want
    changed = set(before) ^ set(_files(summary.path))
    assert changed and all("event_date=2030-03-04/hour_of_day=8/" in path for path in changed)


def _files(folder):
    return [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.startswith("part-")]


def test_hour_refresh_can_empty_a_day(spark, tables):
    raw, summary = tables
    hour = dt.datetime(2030, 3, 4, 8, tzinfo=UTC)
    replace_summary(_summary_rows(spark, [(hour, "old", 4), (None, "n", 1)]), summary)
    raw.append(_changes(spark, [("2030-03-05T08:10:00Z", "a", "edit")]))
    assert rows(refresh_hour(spark, raw, summary, hour)) == [(None, "n", 1)]


def test_rebuild_plan_has_two_exchanges_and_no_python(spark, data_root):
    from changestream.operators.activity import hourly_edit_counts as counts
    from changestream.plans.summary import _by_hour

    raw = spark.read.parquet(f"{data_root}/sf0.01/recent_changes.parquet")
    plan = _by_hour(counts(raw))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(event_date" in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<meta:struct<dt:string,domain:string>,type:string>" in plan


def test_hour_refresh_of_a_day_the_summary_does_not_have_yet(spark, tables):
    raw, summary = tables
    replace_summary(_summary_rows(spark, [(dt.datetime(2030, 3, 3, 5, tzinfo=UTC), "old", 1)]), summary)
    raw.append(_changes(spark, [("2030-03-04T08:10:00Z", "a", "edit"), ("2030-03-04T09:10:00Z", "a", "edit")]))
    got = Counter(rows(refresh_hour(spark, raw, summary, dt.datetime(2030, 3, 4, 8, tzinfo=UTC))))
    assert got == Counter({(dt.datetime(2030, 3, 3, 5), "old", 1): 1, (dt.datetime(2030, 3, 4, 8), "a", 1): 1})
