"""Wall-clock arithmetic on `timestamp_ntz` values.

`date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions are independent of the time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column

_TIME_OF_DAY_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def time_of_day(time_str: ColumnOrName) -> Column:
    """Parse a time string such as '9:5:7' or '09:05:07' into an interval since midnight, or null if invalid."""
    time_col = as_column(time_str)
    epoch_day_ts = F.concat(F.lit("1970-01-01 "), time_col).try_cast("timestamp_ntz")
    return F.when(
        time_col.rlike(_TIME_OF_DAY_PATTERN),
        epoch_day_ts - timestamp_literal(datetime(1970, 1, 1)),
    )


def time_from_parts(hour: str, minute: str, second: str) -> Column:
    """Build an interval since midnight from three integer columns, or null if they are not a valid time of day."""
    is_valid = f"{hour} BETWEEN 0 AND 23 AND {minute} BETWEEN 0 AND 59 AND {second} BETWEEN 0 AND 59"
    return F.expr(
        f"IF({is_valid}, CAST(3600 * {hour} + 60 * {minute} + {second} AS INTERVAL SECOND), NULL)"
    )


def timestamp_at(date_col: ColumnOrName, since_midnight: ColumnOrName) -> Column:
    return as_column(date_col).cast("timestamp_ntz") + as_column(since_midnight)


def format_unpadded_time(
    hour: ColumnOrName, minute: ColumnOrName, second: ColumnOrName
) -> Column:
    """Format a time without zero padding, such as '9:5:7'. Return null if any part is null."""
    hours, minutes, seconds = (
        as_column(part).cast("string") for part in (hour, minute, second)
    )
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def format_padded_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a zero-padded time string, such as '09:05:07'."""
    time_str = F.format_string(
        "%02d:%02d:%02d", F.hour(timestamp), F.minute(timestamp), F.second(timestamp)
    )
    return F.when(F.isnotnull(timestamp), time_str)


def date_to_int(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    return timestamp_at(
        as_column(timestamp).cast("date"), F.make_dt_interval(hours=F.hour(timestamp))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
