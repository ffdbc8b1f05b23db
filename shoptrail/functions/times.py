"""Timestamp parsing, truncation and formatting, always in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
_ZONE = r"Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_ISO_TIMESTAMP = rf"\A *{_DATE}(?:[T ]{_TIME}(?:{_ZONE})?)? *\z"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. The time defaults to midnight and the zone to UTC.

    A plain cast is too lenient for event times: it parses ``14:05`` with today's date and ``2026`` as January 1.
    """
    trimmed = F.trim(text)
    has_zone = trimmed.endswith("Z") | F.substring(trimmed, -6, 1).isin("+", "-")
    default_suffix = (
        F.when(F.octet_length(trimmed) == 10, "T00:00:00Z")
        .when(has_zone, "")
        .otherwise("Z")
    )
    return F.when(
        F.rlike(text, F.lit(_ISO_TIMESTAMP)),
        F.concat(trimmed, default_suffix).try_cast("timestamp_ltz"),
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """UTC text with microseconds, such as ``2026-01-05T09:30:00.000000``."""
    # Avoid date_format: it converts through the session time zone, which can have daylight saving time gaps.
    utc_timestamp = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    fraction = F.lpad(
        F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND)).cast("string"),
        6,
        "0",
    )
    return F.concat(
        F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T")),
        F.lit("."),
        fraction,
    )


def epoch_period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(
        epoch_period_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the year, month and day partition columns for a date."""
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def utc_date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the year, month and day partition columns for a timestamp's UTC date."""
    return date_parts(utc_date(timestamp))


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, F.weekday(date))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)
