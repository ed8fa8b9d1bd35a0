import datetime as dt

import pytest
from pyspark.sql import functions as F

from changestream.functions.event_time import event_bucket, event_instant, utc_date, utc_wall_time

CASES = [
    ("2030-03-04T08:59:59.999Z", dt.datetime(2030, 3, 4, 8)),
    ("2030-03-04T08:10:00+02:00", dt.datetime(2030, 3, 4, 6)),
    ("2030-03-04T08:10:00-05:30", dt.datetime(2030, 3, 4, 13)),
    ("2030-03-04 08:10:00", dt.datetime(2030, 3, 4, 8)),
    ("2030-03-04T08:10:00.123456", dt.datetime(2030, 3, 4, 8)),
    ("2030-03-04", dt.datetime(2030, 3, 4, 0)),
    ("2099-12-31T23:59:59Z", dt.datetime(2099, 12, 31, 23)),
    ("1900000000", None),
    ("not-a-time", None),
    ("yesterday", None),
    ("", None),
    (None, None),
    ("2030-02-30T00:00:00Z", None),
    ("2030-03-04T24:00:00Z", None),
    ("2030-03-04T08:10:00.1234567Z", None),
    ("2030-03-04T08:10Z", None),
    ("2030-3-4", None),
    (" 2030-03-04", None),
    ("2030-03-04\n", None),
    ("2030-03-04T08:10:00+25:00", None),
]


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata", "America/St_Johns", "Pacific/Kiritimati"])
def test_hour_buckets_do_not_depend_on_the_session_zone(spark, zone, session_zone):
    zone(session_zone)
    df = spark.createDataFrame([(d,) for d, _ in CASES], "dt string")
    got = df.select(utc_wall_time(event_bucket(F.col("dt"), "hour")).alias("h")).collect()
    assert [r.h for r in got] == [h for _, h in CASES]


def test_instant_keeps_fractions_and_offsets(spark, zone):
    zone("Asia/Kathmandu")
    df = spark.createDataFrame([("2026-03-04T23:30:00.25-02:00",), ("2026-03-04T23:30:00Z",)], "dt string")
    got = df.select(
        utc_wall_time(event_instant(F.col("dt"))).alias("t"),
        utc_date(event_instant(F.col("dt"))).alias("d"),
    ).collect()
    assert got[0].t == dt.datetime(2026, 3, 5, 1, 30, 0, 250000)
    assert got[0].d == dt.date(2026, 3, 5)
    assert got[1].d == dt.date(2026, 3, 4)


def test_day_bucket_is_the_utc_date(spark, zone):
    zone("America/Los_Angeles")
    df = spark.createDataFrame([("2026-03-04T23:30:00-02:00",), ("2026-03-05T00:30:00+02:00",)], "dt string")
    got = [r.d for r in df.select(utc_date(event_instant(F.col("dt"))).alias("d")).collect()]
    assert got == [dt.date(2026, 3, 5), dt.date(2026, 3, 4)]


def test_unknown_unit_is_refused():
    with pytest.raises(ValueError):
        event_bucket(F.col("dt"), "minute")


def test_counts_are_the_same_in_a_process_with_another_zone(spark, data_root):
    """A separate Spark process whose machine zone (and so its default session zone) is not UTC."""
    import json
    import os
    import subprocess
    import sys

    from changestream.queries.activity import hourly_edits
    from tests.helpers import rows

    tables = f"{data_root}/sf0.001"
    script = (
        "import json, sys\n"
        "from pyspark.sql import SparkSession\n"
        "from changestream.queries.activity import hourly_edits\n"
        "from tests.helpers import rows\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert spark.conf.get('spark.sql.session.timeZone') == 'Asia/Kathmandu'\n"
        f"out = sorted(rows(hourly_edits(spark, {tables!r})), key=str)\n"
        "print(json.dumps([[str(v) for v in r] for r in out]))\n"
    )
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, TZ="Asia/Kathmandu", PYTHONPATH=os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run([sys.executable, "-c", script], env=env, cwd=repo, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    other = json.loads(done.stdout.strip().splitlines()[-1])
    here = [[str(v) for v in r] for r in sorted(rows(hourly_edits(spark, tables)), key=str)]
    assert other == here
