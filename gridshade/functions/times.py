"""Strict date and timestamp parsing, and conversion to local time at a fixed UTC offset."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridshade.functions.values import column, is_full_match, parse_as

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_TIMESTAMP_PATTERN = _DATE_PATTERN + "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict YYYY-MM-DD format; null if invalid."""
    return parse_as(text, _DATE_PATTERN, "date")


def parse_utc(text: Column | str) -> Column:
    """Parse a UTC timestamp in strict YYYY-MM-DDTHH:MM:SSZ format; null if invalid."""
    # Summing the components is several times faster than a cast, which looks up the zone per row.
    days = F.unix_date(column(text).try_cast("date")).cast("bigint")
    hour, minute, second = (
        F.substring(text, start, 2).try_cast("int") for start in (12, 15, 18)
    )
    seconds = days * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR + minute * 60 + second
    return F.when(
        is_full_match(text, _UTC_TIMESTAMP_PATTERN), F.timestamp_seconds(seconds)
    )


def format_utc(timestamp: datetime) -> str:
    """Format a UTC timestamp as `parse_utc` expects. The resulting strings sort chronologically."""
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def local_date(timestamp: Column | str, utc_offset_hours: int) -> Column:
    """Return the timestamp's local date."""
    days = F.floor(_local_seconds(timestamp, utc_offset_hours) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_time(timestamp: Column | str, utc_offset_hours: int) -> Column:
    """Return the local wall-clock time as a TIMESTAMP_NTZ with second precision."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.expr("INTERVAL 1 SECOND") * _local_seconds(
        timestamp, utc_offset_hours
    )


def seconds_since_midnight(timestamp: Column | str, utc_offset_hours: int) -> Column:
    """Return the number of seconds elapsed since local midnight."""
    return F.pmod(_local_seconds(timestamp, utc_offset_hours), F.lit(SECONDS_PER_DAY))


def _local_seconds(timestamp: Column | str, utc_offset_hours: int) -> Column:
    return F.unix_seconds(timestamp) + utc_offset_hours * SECONDS_PER_HOUR
