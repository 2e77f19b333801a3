"""Timestamp parsing and formatting. All expressions are independent of the session and system time zones."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName, as_column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Feed timestamp format: yyyy-MM-ddTHH:mm[:ss[.fraction]][Z|+HH:mm|-HH:mm].
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = rf"\A{DATE_PATTERN}T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d:\d\d)?\z"

_MINUTE_LENGTH = len("yyyy-MM-ddTHH:mm")
_FRACTION_LENGTH = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def parse_observation_time(column: ColumnOrName, zone: str = "Z") -> Column:
    """Parse a feed timestamp. Strings without an offset use `zone` (e.g. `Asia/Tokyo`), which defaults to UTC.

    Returns null for other formats, surrounding whitespace and invalid dates.
    """
    text = as_column(column)
    has_seconds = F.substring(text, _MINUTE_LENGTH + 1, 1) == ":"
    has_zone = text.endswith("Z") | F.substring(text, -len("+HH:mm"), 1).isin("+", "-")
    with_seconds = F.overlay(
        text, F.when(has_seconds, "").otherwise(":00"), _MINUTE_LENGTH + 1, 0
    )
    # Spark requires seconds before a time zone. Nearly all inputs end at the minute, so they get a fast path.
    normalized = F.when(
        F.octet_length(text) == _MINUTE_LENGTH, F.concat(text, F.lit(f":00{zone}"))
    ).otherwise(F.concat(with_seconds, F.when(has_zone, "").otherwise(zone)))
    return F.when(text.rlike(TIME_PATTERN), normalized.try_cast("timestamp"))


def parse_local_time(column: ColumnOrName, offset_seconds: ColumnOrName) -> Column:
    """Parse a local `yyyy-MM-ddTHH:mm` timestamp using its UTC offset (local time minus UTC; null means 0)."""
    offset_micros = (
        F.coalesce(as_column(offset_seconds), F.lit(0)).cast("bigint") * 1_000_000
    )
    timestamp = F.timestamp_micros(
        F.unix_micros(parse_observation_time(column)) - offset_micros
    )
    return F.when(F.length(column) == _MINUTE_LENGTH, timestamp)


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC window of length `interval`."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a `TIMESTAMP_NTZ` in UTC."""
    since_epoch = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


def utc_date(timestamp: ColumnOrName) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def iso_format(timestamp_ntz: ColumnOrName) -> Column:
    """Format a `TIMESTAMP_NTZ` as ISO 8601, with six fractional digits only when microseconds are non-zero."""
    text = F.replace(as_column(timestamp_ntz).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, _FRACTION_LENGTH, "0")).otherwise(
        text
    )
