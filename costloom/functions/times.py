"""Arithmetic on timezone-naive timestamps and `yyyy-MM` months.

Spark's `date_trunc` and `timestamp_diff` convert through the session time zone, which shifts timestamps that
fall into a daylight-saving gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
SECONDS_PER_DAY = 86_400


def to_month(timestamp: Column) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_to_index(month: Column | str) -> Column:
    """Convert a `yyyy-MM` month to a sequential integer index."""
    return (
        F.substring(month, 1, 4).cast("int") * 12
        + F.substring(month, 6, 2).cast("int")
        - 1
    )


def index_to_month(month_index: Column) -> Column:
    """Convert a month index to `yyyy-MM`. Inverse of `month_to_index`."""
    return F.format_string(
        "%04d-%02d", F.floor(month_index / 12), F.pmod(month_index, F.lit(12)) + 1
    )


def shift_month(month: Column | str, num_months: int) -> Column:
    return index_to_month(month_to_index(month) + num_months)


def month_start(month: Column | str) -> Column:
    return F.concat(month, F.lit("-01")).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def epoch_hours(timestamp: Column) -> Column:
    """Convert a timestamp to whole hours since 1970-01-01 00:00:00."""
    return F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Convert a local timestamp in `time_zone` to seconds since the Unix epoch."""
    utc_timestamp = (
        timestamp
        if time_zone == "UTC"
        else F.convert_timezone(F.lit(time_zone), F.lit("UTC"), timestamp)
    )
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), utc_timestamp)
