"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, when

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def month_start(time: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(col(time).cast("date"), "month")


def week_start(time: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return trunc(col(time).cast("date"), "week")


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` timestamp. Return null for any other input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def seconds_since_year_one(time: str) -> Column:
    """Whole seconds from 0001-01-01 00:00:00 to the time."""
    origin = lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    return (col(time) - origin).cast("bigint")
