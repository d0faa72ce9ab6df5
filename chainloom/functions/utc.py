"""UTC calendar buckets, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainloom.functions import ColumnOrName

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
DAY_MICROS = DAY_SECONDS * 1_000_000


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight UTC at the start of `day`."""
    return F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))


def instant(micros: int | None) -> Column:
    """Return a timestamp literal from epoch microseconds (the inverse of `unix_micros`)."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of complete periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def hour_bucket(timestamp: ColumnOrName = "block_time") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return epoch_to_timestamp(period_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def day_bucket(timestamp: ColumnOrName = "block_time") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def week_bucket(timestamp: ColumnOrName = "block_time") -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(day_bucket(timestamp), "week")


def month_bucket(timestamp: ColumnOrName = "block_time") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(day_bucket(timestamp), "month")
