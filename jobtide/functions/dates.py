"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(d: Column) -> Column:
    """The Monday on or before date ``d``.

    dayofweek is 1 for Sunday through 7 for Saturday, so (dow + 5) % 7 is the
    number of days since Monday.
    """
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal that means the same wall time in any session zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal."""
    text = value.strftime("%Y-%m-%d") if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")
