"""Time keys and durations as native Column expressions.

A slot is the quarter-hour of the day (0-95) with the date dropped, which is
what the demand profiles group on. Durations use full timestamps unless the
legacy clock-only rule is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS_PER_DAY = 96


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot(ts: str | Column, minutes: int = 15) -> Column:
    """Quarter-hour of the day, floored: 00:14:59 -> 0, 00:15:00 -> 1."""
    t = _col(ts)
    return F.floor((F.hour(t) * 60 + F.minute(t)) / F.lit(minutes)).cast("int")


def slot_label(slot_col: str | Column, minutes: int = 15) -> Column:
    """Unpadded 'H:M' label of a slot: 0 -> '0:0', 21 -> '5:15', 75 -> '18:45'."""
    s = _col(slot_col)
    per_hour = 60 // minutes
    hour = F.floor(s / per_hour).cast("int")
    minute = ((s % per_hour) * minutes).cast("int")
    return F.concat_ws(":", hour.cast("string"), minute.cast("string"))


def weekday_name(ts: str | Column) -> Column:
    """English day name in upper case, MONDAY to SUNDAY, from the calendar date."""
    return F.upper(F.date_format(F.to_date(_col(ts)), "EEEE"))


def day_number(ts: str | Column) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def hour_of(ts: str | Column) -> Column:
    return F.hour(_col(ts)).cast("int")


def _seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight, fractions included, from the wall-clock fields alone."""
    seconds = F.extract(F.lit("SECOND"), ts).cast("double")
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + seconds


def wall_clock_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, never via a time zone.

    Casting a wall-clock timestamp to an instant would move times inside a
    daylight-saving gap of the session zone; days and clock fields do not.
    """
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("double") * 86400.0 + _seconds_of_day(t)


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Hours from ``start`` to ``end`` on full wall-clock timestamps."""
    return (wall_clock_seconds(end) - wall_clock_seconds(start)) / F.lit(3600.0)


def clock_duration_hours(start: str | Column, end: str | Column) -> Column:
    """Legacy duration from clock times only; negative across midnight."""
    return (_seconds_of_day(_col(end)) - _seconds_of_day(_col(start))) / F.lit(3600.0)


def speed(distance: str | Column, hours: str | Column) -> Column:
    """Distance per hour; NULL when the duration is zero or missing."""
    h = _col(hours)
    return F.when(h != 0, _col(distance) / h)


def day_index(ts: str | Column, origin: str = "2000-01-01") -> Column:
    """Whole days from ``origin`` to the date of ``ts``; works for unseen dates."""
    return F.datediff(F.to_date(_col(ts)), F.lit(origin).cast("date")).cast("double")


_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)$"
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})(:([0-5]?\d))?$"


def parse_trip_time(text: str | Column) -> Column:
    """Parse 'y-M-d H:mm:ss' or 'M/d/yyyy H:mm[:ss]' (padding optional) to timestamp_ntz.

    The line must match one of the two shapes; its digit groups are then
    assembled with ``try_make_timestamp_ntz``, so the result never depends on
    the session time zone and impossible dates give NULL instead of an error.
    """
    t = _col(text)
    nums = F.regexp_extract_all(t, F.lit(r"(\d+)"), 1)

    def g(i: int) -> Column:
        return F.get(nums, i).cast("int")

    zero = F.lit(0)
    # Nearly every text casts as it is, which is far quicker than taking its digits one by one.
    iso = F.coalesce(t.try_cast("timestamp_ntz"),
                     F.try_make_timestamp_ntz(g(0), g(1), g(2), g(3), g(4), g(5).cast("decimal(16,6)")))
    us = F.try_make_timestamp_ntz(
        g(2), g(0), g(1), g(3), g(4), F.coalesce(g(5), zero).cast("decimal(16,6)")
    )
    return (
        F.when(t.rlike(_ISO), iso)
        .when(t.rlike(_US), us)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
