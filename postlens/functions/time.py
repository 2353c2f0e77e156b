"""Column expressions for creation times: parsing and calendar buckets.

Parsing accepts year, month, day, hour, minute and second in that order (four
digits, then two digits each) with any non-digit separators or none, an
optional fraction of a second and an optional ``Z`` or ``+HH:MM``/``-HH:MM``
offset. Impossible values (month 0, hour 25, 30 February) give null.

Buckets are computed from epoch microseconds, so they are UTC floors whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"\p{IsWhite_Space}*"
CREATED_AT_PATTERN = (
    "^" + _WS + r"(\d{4})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})"
    r"(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?" + _WS + "$"
)
# A matching value rewritten to 'yyyy-MM-dd HH:mm:ss'; the fraction and the
# offset are taken separately, each with one regex evaluation.
_BASE_TEMPLATE = "$1-$2-$3 $4:$5:$6"
_FRACTION_GROUP = 7
_OFFSET_GROUP = 8

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday: days since epoch + 4 is 0 on Sundays (mod 7).
_SUNDAY_OFFSET = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(c: Column | str) -> Column:
    """Parse a raw created_at string to a UTC timestamp; null when unusable.

    Each regex result is referenced once, so the expression stays small and is
    evaluated once per row inside generated code. The offset (or ``Z`` when
    absent) is parsed with the base, which makes the result independent of
    the session time zone.
    """
    raw = _col(c)
    base = F.regexp_replace(raw, CREATED_AT_PATTERN, _BASE_TEMPLATE)
    zone = F.coalesce(F.nullif(F.regexp_extract(raw, CREATED_AT_PATTERN, _OFFSET_GROUP), F.lit("")), F.lit("Z"))
    instant = F.try_to_timestamp(F.concat(base, zone), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    fraction = F.regexp_extract(raw, CREATED_AT_PATTERN, _FRACTION_GROUP)
    frac_micros = F.substring(F.rpad(fraction, 6, "0"), 1, 6).cast("long")
    return F.timestamp_micros(F.unix_micros(instant) + frac_micros)


def _floor_micros(ts: Column, unit_micros: int) -> Column:
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def _units_since_epoch(ts: Column, unit_micros: int) -> Column:
    """Whole units since the epoch, floored, in exact integer arithmetic."""
    m = F.unix_micros(ts)
    return ((m - F.pmod(m, F.lit(unit_micros))) / F.lit(unit_micros)).cast("long")


def floor_hours(ts: Column | str, hours: int = 1) -> Column:
    """Floor to ``hours``-hour blocks that restart at each UTC midnight.

    With hours=1 this is the start of the hour; with hours=5, 07:30 floors to
    05:00 and 23:10 to 20:00.
    """
    t = _col(ts)
    if hours == 1:
        return _floor_micros(t, MICROS_PER_HOUR)
    if not 1 <= hours <= 24:
        raise ValueError("hours must be between 1 and 24")
    midnight_micros = F.unix_micros(_floor_micros(t, MICROS_PER_DAY))
    hour_of_day = hour_of_day_utc(t)
    block = (hour_of_day - F.pmod(hour_of_day, F.lit(hours))).cast("long")
    return F.timestamp_micros(midnight_micros + block * MICROS_PER_HOUR)


def floor_week(ts: Column | str) -> Column:
    """Midnight UTC of the latest Sunday on or before the time."""
    days = _units_since_epoch(_col(ts), MICROS_PER_DAY)
    start = days - F.pmod(days + _SUNDAY_OFFSET, F.lit(7))
    return F.timestamp_micros(start * MICROS_PER_DAY)


def floor_day(ts: Column | str) -> Column:
    """Midnight UTC of the time's day."""
    return _floor_micros(_col(ts), MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_units_since_epoch(_col(ts), MICROS_PER_DAY).cast("int"))


def hour_of_day_utc(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(_units_since_epoch(_col(ts), MICROS_PER_HOUR), F.lit(24)).cast("int")


def time_bucket(ts: Column | str, unit: str = "1 hour") -> Column:
    """Floor a timestamp by a unit: '1 hour', 'N hours' (N <= 24) or 'week'."""
    u = unit.strip().lower()
    if u in ("hour", "1 hour", "1 hours"):
        return floor_hours(ts, 1)
    if u in ("week", "1 week"):
        return floor_week(ts)
    if u in ("day", "1 day"):
        return floor_day(ts)
    parts = u.split()
    if len(parts) == 2 and parts[1] in ("hour", "hours") and parts[0].isdigit():
        n = int(parts[0])
        if 1 <= n <= 24:
            return floor_hours(ts, n)
    raise ValueError(f"unsupported time unit: {unit!r}")
