"""Wall-clock time helpers.

Every timestamp in the job is a ``timestamp_ntz`` (a wall-clock value without a zone), so
none of these depend on the session time zone. Python values are turned into literals
through their text form, which Spark casts to ``timestamp_ntz`` and ``date`` without
consulting any zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = "dt.datetime | dt.date | str | Column"


def as_timestamp(value) -> Column:
    """A ``timestamp_ntz`` column from a datetime, a date (its midnight), text
    ``yyyy-MM-dd[ HH:mm:ss]`` or an existing column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_date(value) -> Column:
    """A ``date`` column from a date, a datetime (its calendar date), text or a column."""
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("date")
    return F.to_date(F.lit(str(value)).cast("timestamp_ntz"))


def day_start(ts: Column) -> Column:
    """Midnight at the start of the calendar day of ``ts``, as ``timestamp_ntz``."""
    return F.to_date(ts).cast("timestamp_ntz")


def days_after(ts: Column, days: int | Column) -> Column:
    """``ts`` shifted by a whole number of days (negative moves back)."""
    if isinstance(days, Column):
        return ts + F.make_dt_interval(days=days)
    return ts + F.expr(f"INTERVAL '{int(days)}' DAY")


def run_stamp(run_date: Column, run_time: dt.time) -> Column:
    """The stamp ``run_date + run_time`` of a nightly run, as ``timestamp_ntz``."""
    t = run_time
    offset = f"{t.hour:02d}:{t.minute:02d}:{t.second:02d}.{t.microsecond:06d}"
    return run_date.cast("timestamp_ntz") + F.expr(f"INTERVAL '{offset}' HOUR TO SECOND")


def in_range(col: Column, begin: Column | None, end: Column | None) -> Column:
    """Half-open ``begin <= col < end``; a missing bound is unbounded. NULL is outside."""
    cond = col.isNotNull()
    if begin is not None:
        cond = cond & (col >= begin)
    if end is not None:
        cond = cond & (col < end)
    return cond
