"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from bagwarden.functions.columns import ColumnOrName, as_column


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_micros(epoch_micros: ColumnOrName, interval: timedelta) -> Column:
    """Round microseconds since the epoch down to a multiple of ``interval``."""
    return as_column(epoch_micros) - pmod(epoch_micros, lit(to_micros(interval)))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``, such as the start of the hour."""
    return timestamp_micros(floor_micros(unix_micros(timestamp), interval))


def add_duration(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    one_day = timedelta(days=1)
    epoch_days = floor_micros(unix_micros(timestamp), one_day) / to_micros(one_day)
    return trunc(date_from_unix_date(epoch_days.cast("int")), "month")
