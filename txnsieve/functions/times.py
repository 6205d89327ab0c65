"""Column expressions for event times. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the dd-MM-yyyy HH:mm format, excluding year 0000, which is not a valid calendar year.
TIME_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4} \d\d:\d\d\z"
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR


def event_time(column: str = "txn_time") -> Column:
    """Parse a string column strictly as ``dd-MM-yyyy HH:mm``, returning null for other formats or invalid dates."""
    day, month, year, time = (
        f"substring(`{column}`, {span})" for span in ("1, 2", "3, 4", "7, 4", "11, 6")
    )
    timestamp = F.expr(
        f"try_cast(concat({year}, {month}, {day}, {time}, ':00Z') AS timestamp)"
    )
    return F.when(F.col(column).rlike(TIME_PATTERN), timestamp)


def epoch_minute(timestamp: Column) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 60)


def minute_start(minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp; the inverse of :func:`epoch_minute`."""
    return F.timestamp_seconds(minute * 60)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def is_late(sent_time: Column, event_time: Column) -> Column:
    """Return whether a message was sent more than an hour after its transaction's event time."""
    return F.unix_micros(sent_time) - F.unix_micros(event_time) > 3600 * 1_000_000
