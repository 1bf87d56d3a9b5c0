"""Helpers for timezone-naive timestamps (`timestamp_ntz`).

Departures are wall-clock times. Spark's `date_trunc`, `date_format` and `unix_timestamp` are avoided because
they convert through the session time zone and shift timestamps that fall in a DST transition.
"""

import calendar
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND_PATTERN = rf"{_MINUTE_PATTERN}:[0-5][0-9]"
# Optional timestamp formats a load can accept, each mapped to the regex for the part after the date.
OPTIONAL_TIME_PATTERNS = {
    "fraction": rf"{_SECOND_PATTERN}\.[0-9]{{1,6}}",
    "minute": _MINUTE_PATTERN,
    "date": "",
}


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Create a date literal. Unlike `lit`, this supports years before 1000."""
    return F.lit(value.isoformat()).cast("date")


def parse_timestamp(text: ColumnOrName, extra_formats: Collection[str] = ()) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`, with a space or `T` separator. Return null for any other input.

    `extra_formats` can enable `fraction` (up to six fractional digits), `minute` (no seconds) or `date` (date only).
    """
    text = as_column(text)
    time_pattern = "|".join(
        [_SECOND_PATTERN, *(OPTIONAL_TIME_PATTERNS[name] for name in extra_formats)]
    )
    return F.when(
        text.rlike(rf"^{_DATE_PATTERN}(?:{time_pattern})\z"),
        text.try_cast("timestamp_ntz"),
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    return F.floor(
        (as_column(timestamp) - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    ).cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return timestamp_literal(EPOCH) + as_column(seconds).cast("interval second")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (
        (as_column(end) - as_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def as_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    return as_date(timestamp).cast("timestamp_ntz") + F.hour(timestamp).cast(
        "interval hour"
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    day = as_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def is_weekend(timestamp: ColumnOrName) -> Column:
    return F.weekday(as_date(timestamp)) >= calendar.SATURDAY.value


def month_start(timestamp: ColumnOrName) -> Column:
    return F.trunc(as_date(timestamp), "month")


def reporting_week(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the `week_number` and `year` grouping keys for weekly aggregates.

    The ISO week is paired with the calendar year, so 30 December 2024 maps to week 1 of 2024.
    """
    day = as_date(timestamp)
    return {"week_number": F.weekofyear(day), "year": F.year(day)}


def format_hour(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:00:00`, truncating it to the hour."""
    return F.concat(
        F.substring(as_column(timestamp).cast("string"), 1, 13), F.lit(":00:00")
    )


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, appending six fractional digits unless they are all zero."""
    text = as_column(timestamp).cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
