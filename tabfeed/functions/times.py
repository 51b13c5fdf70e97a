"""Calendar dates of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """The Monday of a timestamp's week, in UTC."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))
