"""Date arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from a string such as `2025-03-10`."""
    return F.lit(text).cast("timestamp_ntz")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp, as a date."""
    day = F.to_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def to_epoch_minutes(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    epoch_days = F.unix_date(F.to_date(timestamp)).cast("long")
    return (epoch_days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
