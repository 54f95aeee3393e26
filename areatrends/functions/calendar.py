"""Calendar keys used by every weekly and weekday aggregate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``, as a DATE (not a timestamp)."""
    return F.trunc(date, "week")


def weekday_number(date: Column) -> Column:
    """Weekday with Sunday = 0, Monday = 1 ... Saturday = 6."""
    return F.dayofweek(date) - 1
