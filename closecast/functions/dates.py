"""Expressions for dates and exchange wall-clock times. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    trunc,
    try_to_date,
    when,
    window,
)

UNKNOWN_MONTH = "unknown"

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a date using `date_format`, or strict yyyy-MM-dd by default. Returns null for invalid input."""
    if date_format is not None:
        return try_to_date(text, date_format)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_invalid_date(text: Column, date_format: str | None = None) -> Column:
    """Check whether the text is non-empty and cannot be parsed as a date."""
    return (text != "") & parse_date(text, date_format).isNull()


def parse_date_or_fail(text: Column, date_format: str | None = None) -> Column:
    """Parse a date like `parse_date`, but fail the query on non-empty invalid input."""
    parse_error = raise_error(concat(lit("Unreadable date: "), text))
    return when(is_invalid_date(text, date_format), parse_error).otherwise(
        parse_date(text, date_format)
    )


def start_of_day(date: Column) -> Column:
    """Truncate a date or timestamp to midnight, as a `timestamp_ntz`."""
    return date.cast("date").cast("timestamp_ntz")


def floor_minutes(timestamp: Column, minutes: int) -> Column:
    """Floor a non-null timestamp to the start of its tumbling window of length `minutes`."""
    return window(timestamp, f"{minutes} minutes")["start"]


def week_start(date: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(date.cast("date"), "week")


def month_label(date: Column) -> Column:
    """Format a date as yyyy-MM, or return 'unknown' if it is null."""
    return coalesce(F.date_format(date, "yyyy-MM"), lit(UNKNOWN_MONTH))
