"""Event time helpers. Dates are computed arithmetically in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    when,
)

from shoptrail.functions import ColumnOrName, to_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Timestamps at or above this limit (the year 2286) are assumed to use a unit other than seconds.
EPOCH_SECONDS_LIMIT = 10**10

_LAST_SECOND_OF_9999 = 253_402_300_799
_EPOCH = date(1970, 1, 1)
_DATETIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def is_epoch_seconds(timestamp: ColumnOrName = "time_stamp") -> Column:
    """Check whether a timestamp is plausible as epoch seconds: positive and not in milliseconds."""
    return to_column(timestamp).between(1, EPOCH_SECONDS_LIMIT - 1)


def period_index(seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the ``period_seconds``-long time bucket containing a timestamp, counted from the epoch."""
    return floor(to_column(seconds) / period_seconds)


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null beyond the year 9999, since other units are never inferred."""
    seconds = to_column(seconds)
    return when(seconds <= _LAST_SECOND_OF_9999, timestamp_seconds(seconds))


def utc_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_index(seconds, DAY).cast("int"))


def week_start(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to the date of that week's Monday."""
    return trunc(utc_date(seconds), "week")


def clock_date(local_time: ColumnOrName) -> Column:
    """Extract the date from a client's local time; null unless it is a valid, exact ``yyyy-MM-dd HH:mm:ss``."""
    local_time = to_column(local_time)
    return when(
        local_time.rlike(_DATETIME_PATTERN), local_time.substr(1, 10).try_cast("date")
    )


def date_to_epoch(day: date) -> int:
    """Convert a date to epoch seconds at midnight UTC."""
    return (day - _EPOCH).days * DAY
