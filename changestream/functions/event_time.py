"""Event-time parsing and UTC time buckets.

A change's event time is the ISO-8601 text in `meta.dt`; the numeric `timestamp`
column and the arrival time are never used. Accepted text is

    yyyy-mm-dd [('T' | ' ') hh:mm:ss [.f{1,6}] ['Z' | +hh:mm | -hh:mm]]

Text without an offset is UTC wall time and a date alone is midnight UTC.
Anything else (epoch digits, junk, empty text, fields out of range) is NULL.

Everything here is independent of the session and machine time zone: the text
is first put in a canonical form that always carries an explicit offset, so the
built-in parser never consults the session zone, and buckets are computed on
epoch microseconds instead of with `date_trunc`, which follows the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event-time grammar above, anchored at both ends of the text (\z, because $
# would also accept a trailing line end).
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)

_HAS_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_UNIT = {
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_instant(dt: Column) -> Column:
    """The instant (TIMESTAMP) that event-time text denotes, or NULL."""
    canonical = (
        F.when(F.length(dt) == 10, F.concat(dt, F.lit("T00:00:00Z")))
        .when(dt.rlike(_HAS_OFFSET), dt)
        .otherwise(F.concat(dt, F.lit("Z")))
    )
    return F.when(dt.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(canonical))


def _floor_micros(ts: Column, unit: str) -> Column:
    try:
        step = F.lit(MICROS_PER_UNIT[unit])
    except KeyError:
        raise ValueError(f"unsupported time unit {unit!r}; use one of {sorted(MICROS_PER_UNIT)}") from None
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, step)


def floor_instant(ts: Column, unit: str = "hour") -> Column:
    """`ts` rounded down to the start of its UTC hour or day, as a TIMESTAMP."""
    return F.timestamp_micros(_floor_micros(ts, unit))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date (DATE) of an instant."""
    return F.date_from_unix_date(
        (_floor_micros(ts, "day") / F.lit(MICROS_PER_UNIT["day"])).cast("int")
    )


def utc_wall_time(ts: Column) -> Column:
    """An instant as UTC wall time (TIMESTAMP_NTZ), so no zone can shift it."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def event_bucket(dt: Column, unit: str = "hour") -> Column:
    """The start of the UTC hour or day of event-time text, NULL when unparseable."""
    return floor_instant(event_instant(dt), unit)
