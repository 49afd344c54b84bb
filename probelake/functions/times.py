"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
CLOCK_PATTERN = r"\d{2}:\d{2}:\d{2}"


def strict_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, or return null if invalid. A plain cast would accept `2020-5`."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def strict_timestamp(text: Column) -> Column:
    """The instant of a text like `2020-05-01 09:30:00` or `2020-05-01T09:30:00Z`, else null."""
    naive_pattern = rf"\A{DATE_PATTERN}[ T]{CLOCK_PATTERN}(\.\d+)?"
    text_with_zone = F.when(
        text.rlike(naive_pattern + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(naive_pattern + r"(Z|[+-]\d{2}:\d{2})\z"), text)
    return text_with_zone.try_cast("timestamp")


def time_slot(timestamp: Column, window_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))
