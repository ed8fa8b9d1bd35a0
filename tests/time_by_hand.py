"""Event-time text to epoch microseconds, worked out by hand for the tests.

It follows the accepted grammar literally and does the calendar arithmetic
itself (proleptic Gregorian, days from 0000-03-01), so it shares nothing with
the engine's parsing.
"""

from __future__ import annotations

import re

_GRAMMAR = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?",
    re.ASCII,
)

# Offsets are accepted up to 18 hours either way, the widest a zone offset can be.
MAX_OFFSET_MINUTES = 18 * 60


def _leap(year: int) -> bool:
    return year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)


def _days_in_month(year: int, month: int) -> int:
    return [31, 29 if _leap(year) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]


def _days_from_epoch(year: int, month: int, day: int) -> int:
    """Days from 1970-01-01, counting years from a March 1st so leap days fall last."""
    y = year - (1 if month <= 2 else 0)
    era = y // 400
    year_of_era = y - era * 400
    day_of_year = (153 * (month + (-3 if month > 2 else 9)) + 2) // 5 + day - 1
    day_of_era = year_of_era * 365 + year_of_era // 4 - year_of_era // 100 + day_of_year
    return era * 146097 + day_of_era - 719468


def epoch_micros(text):
    """Epoch microseconds of event-time text, or None when it is not a valid time."""
    if text is None:
        return None
    match = _GRAMMAR.fullmatch(text)
    if not match:
        return None
    year, month, day = int(match[1]), int(match[2]), int(match[3])
    hour, minute, second = (int(match[i]) if match[i] else 0 for i in (4, 5, 6))
    fraction = int((match[7] or "").ljust(6, "0")) if match[7] else 0
    zone = match[8] or "Z"
    if not (1 <= month <= 12 and 1 <= day <= _days_in_month(year, month)):
        return None
    if not (hour < 24 and minute < 60 and second < 60):
        return None
    offset = 0
    if zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if minutes >= 60 or hours * 60 + minutes > MAX_OFFSET_MINUTES:
            return None
        offset = (hours * 60 + minutes) * (1 if zone[0] == "+" else -1)
    seconds = _days_from_epoch(year, month, day) * 86400 + hour * 3600 + minute * 60 + second - offset * 60
    return seconds * 1_000_000 + fraction
