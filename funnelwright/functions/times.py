"""Parsing and arithmetic for UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_sub,
    dayofweek,
    expr,
    lit,
    regexp_replace,
    timestamp_millis,
    unix_micros,
    when,
)

from funnelwright.functions.columns import ColumnOrName, as_column
from funnelwright.functions.text import is_blank, trimmed

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1)

_DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(?:\.[0-9]{1,6})?"
_UTC_PATTERN = rf"{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:Z| UTC)?)?"
_UTC_TIMESTAMP_PATTERN = rf"^{_UTC_PATTERN}\z"
_PADDED_UTC_TIMESTAMP_PATTERN = rf"(?U)^\s*{_UTC_PATTERN}\s*\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"(?U)^\s*{_DATE_PATTERN}{_TIME_PATTERN}[+-][0-9]{{2}}(?::[0-9]{{2}})?\s*\z"
)
_PADDED_DATE_PATTERN = rf"(?U)^\s*{_DATE_PATTERN}\s*\z"
_EPOCH_MILLIS_PATTERN = r"^[0-9]{13}\z"
_EPOCH_SECONDS_PATTERN = r"^[0-9]{10}\z"
_US_DATE_PATTERN = r"(?U)^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*\z"


def at(moment: datetime | Column) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal, or return an existing Column unchanged.

    Naive datetimes are treated as UTC.
    """
    if isinstance(moment, Column):
        return moment
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def date_array(dates: Iterable[date]) -> Column:
    """Build a sorted array literal of the distinct dates."""
    return expr(f"CAST(array({_format_date_literals(dates)}) AS ARRAY<DATE>)")


def is_in_dates(col_name: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on a date column that supports partition pruning."""
    return expr(f"`{col_name}` IN ({_format_date_literals(dates) or 'NULL'})")


def _format_date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))


def month_start(moment: datetime, months_back: int = 0) -> datetime:
    """Return midnight on the first day of the month `months_back` months before `moment`."""
    year, month = divmod(moment.year * 12 + moment.month - 1 - months_back, 12)
    return datetime(year, month + 1, 1)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return at(EPOCH) + unix_micros(timestamp) * lit(MICROSECOND)


def parse_time(text: ColumnOrName) -> Column:
    """Parse ISO text or 13-digit epoch milliseconds as a UTC timestamp, or return null.

    The regexes guard Spark's cast, which would otherwise also accept `12:30` or `2024`. The
    most common formats are checked first and need no trimming.
    """
    text = as_column(text)
    stripped = trimmed(text)
    return (
        when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_EPOCH_MILLIS_PATTERN),
            to_utc_ntz(timestamp_millis(text.try_cast("long"))),
        )
        .when(
            text.rlike(_OFFSET_TIMESTAMP_PATTERN),
            to_utc_ntz(stripped.try_cast("timestamp_ltz")),
        )
        .when(
            text.rlike(_PADDED_UTC_TIMESTAMP_PATTERN),
            stripped.try_cast("timestamp_ntz"),
        )
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse year-month-day text as a date. Unlike a plain cast, return null for other formats."""
    return when(
        as_column(text).rlike(_PADDED_DATE_PATTERN), trimmed(text).try_cast("date")
    )


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse month/day/year text as a date, returning null for invalid dates or other formats."""
    text = as_column(text)
    iso = regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return when(text.rlike(_US_DATE_PATTERN), iso.try_cast("date"))


def time_format(text: ColumnOrName) -> Column:
    """Return the format name of a timestamp string, without validating its value."""
    text = as_column(text)
    return (
        when(text.rlike(_PADDED_UTC_TIMESTAMP_PATTERN), "iso_utc")
        .when(text.rlike(_EPOCH_MILLIS_PATTERN), "epoch_millis")
        .when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), "iso_with_offset")
        .when(text.rlike(_US_DATE_PATTERN), "us_date")
        .when(text.rlike(_EPOCH_SECONDS_PATTERN), "epoch_seconds")
        .when(is_blank(text), "blank")
        .otherwise("other")
    )


def week_start(moment: ColumnOrName) -> Column:
    """Return the date of the Sunday on or before a date or timestamp."""
    day = as_column(moment).cast("date")
    return date_sub(day, dayofweek(day) - 1)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`, truncated toward zero."""
    return call_function("div", as_column(end) - as_column(start), lit(unit))


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def slot(moment: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    return elapsed(at(EPOCH), moment, width)


def time_bucket_start(moment: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the fixed-width time bucket containing a timestamp."""
    return at(EPOCH) + slot(moment, width) * lit(width)


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of offsets from an anchor timestamp. None leaves that side unbounded."""

    start: timedelta | None = None
    end: timedelta | None = None

    def holds(self, moment: ColumnOrName, anchor: ColumnOrName) -> Column:
        """Return whether `moment` is in the range relative to `anchor`; null if either is null."""
        offset = as_column(moment) - as_column(anchor)
        if self.start is None:
            return offset <= lit(self.end)
        if self.end is None:
            return offset >= lit(self.start)
        return offset.between(lit(self.start), lit(self.end))
