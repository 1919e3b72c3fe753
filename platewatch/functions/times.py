"""Helpers for timezone-naive timestamps, independent of the session time zone and DST changes."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.text import SPACE

# Supported formats: Y-m-d, d.m.Y, d-m-Y and d/m/Y, each with an optional H:M:S.
_YEAR = r"((?!0000)\d{4})"
_TIME_OF_DAY = rf"(?:{SPACE}++(\d\d?:\d\d?:\d\d?))?"
_YEAR_FIRST = rf"\A{SPACE}*+{_YEAR}-(\d\d?)-(\d\d?){_TIME_OF_DAY}{SPACE}*+\z"
_DAY_FIRST = rf"\A{SPACE}*+(\d\d?)([./-])(\d\d?)\2{_YEAR}{_TIME_OF_DAY}{SPACE}*+\z"


def parse_time(text: Column) -> Column:
    """Parse text as a timestamp, returning null for unsupported formats or invalid values."""
    iso = F.when(
        text.rlike(_YEAR_FIRST), F.regexp_replace(text, _YEAR_FIRST, "$1-$2-$3 $4")
    ).when(text.rlike(_DAY_FIRST), F.regexp_replace(text, _DAY_FIRST, "$4-$3-$1 $5"))
    return iso.try_cast("timestamp_ntz")


def matches_time_format(text: Column) -> Column:
    """Check whether the text matches a supported format, without validating the field values."""
    return F.translate(text, "0", "1").rlike(f"{_DAY_FIRST}|{_YEAR_FIRST}")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a `timestamp_ntz` literal, or the current local timestamp for `None`.

    `lit(datetime)` would apply the session time zone and shift timestamps that fall in a DST gap.
    """
    if timestamp is None:
        return F.localtimestamp()
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to a date."""
    return F.to_date(timestamp)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_day(timestamp), "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    interval = end - start
    truncated = interval.cast("long")
    return truncated - (interval < F.lit(timedelta(seconds=1)) * truncated).cast("long")
