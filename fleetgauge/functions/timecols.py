"""Wall-clock time columns.

Trip instants are stored as UTC instants.  Reports count days, hours and
durations in the city's wall-clock time, and every duration is wall-clock
arithmetic on ``TIMESTAMP_NTZ`` values: a day always has 86,400 seconds, and
adding seconds across a DST change does not shift the clock reading.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

DEFAULT_ZONE = "America/Chicago"


def local_wall_clock(instant: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Instant → ``TIMESTAMP_NTZ`` wall-clock reading in ``zone``.

    The reading is counted in microseconds from 1970 and never passes through
    the session's own clock, which shows one hour of each autumn twice.
    """
    return wall_clock_at(F.unix_micros(F.from_utc_timestamp(instant, zone)))


def add_seconds(wall_clock: str | Column, seconds: str | Column) -> Column:
    """Wall-clock reading plus a number of seconds, ignoring DST."""
    ts = wall_clock if isinstance(wall_clock, Column) else F.col(wall_clock)
    secs = seconds if isinstance(seconds, Column) else F.col(seconds)
    return F.timestamp_add("SECOND", secs, ts)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both wall clock), as bigint."""
    s = start if isinstance(start, Column) else F.col(start)
    e = end if isinstance(end, Column) else F.col(end)
    return F.timestamp_diff("SECOND", s, e)


def wall_micros(wall_clock: str | Column) -> Column:
    """Microseconds that a wall clock shows since 1970, as bigint."""
    ts = wall_clock if isinstance(wall_clock, Column) else F.col(wall_clock)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def wall_clock_at(micros: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` reading a number of microseconds after 1970 began."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def day_start(day: str | Column) -> Column:
    """Midnight at the start of a date, as ``TIMESTAMP_NTZ``."""
    d = day if isinstance(day, Column) else F.col(day)
    return d.cast("timestamp_ntz")


def is_weekend(day: str | Column) -> Column:
    """Saturday or Sunday."""
    d = day if isinstance(day, Column) else F.col(day)
    return F.dayofweek(d).isin(1, 7)


def weekday_number(day: str | Column) -> Column:
    """Sunday 1 to Saturday 7, as bigint."""
    d = day if isinstance(day, Column) else F.col(day)
    return F.dayofweek(d).cast("bigint")


def weekday_name(day: str | Column) -> Column:
    """Capitalised English weekday name."""
    d = day if isinstance(day, Column) else F.col(day)
    return F.date_format(d, "EEEE")
