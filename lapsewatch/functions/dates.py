"""Strict date parsing for columns and parameters, plus calendar helpers."""

import calendar
import re
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches_iso_date(text: Column) -> Column:
    """Check whether the string is exactly ten ASCII characters in yyyy-MM-dd format."""
    return text.rlike(rf"\A{_ISO_DATE}\z")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null if invalid. Does not trim whitespace or infer other formats."""
    return F.when(matches_iso_date(text), text.try_cast("date"))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of whole days from ``start`` to ``end``, as a double to match the feature columns."""
    return F.datediff(end, start).cast("double")


def utc_year(timestamp: Column | str) -> Column:
    """Extract the UTC year from a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(86_400_000_000)
    epoch_days = (micros - F.pmod(micros, micros_per_day)) / micros_per_day
    return F.year(F.date_from_unix_date(epoch_days.cast("int")))


def as_date(value: date | str) -> date:
    """Convert a parameter to a date. Raises ``ValueError`` unless it is a date or a yyyy-MM-dd string."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and re.fullmatch(_ISO_DATE, value):
        return date.fromisoformat(value)
    raise ValueError(f"expected a date or yyyy-MM-dd text, got {value!r}")


def as_dates(values: Iterable[date | str]) -> list[date]:
    """Convert parameters to a deduplicated list of dates in ascending order."""
    return sorted({as_date(value) for value in values})


def add_days(day: date | str, days: int) -> date:
    return as_date(day) + timedelta(days=days)


def utc_midnight(day: date | str) -> datetime:
    return datetime.combine(as_date(day), time.min, timezone.utc)


def period_ends(
    start_date: date | str, end_date: date | str, months: int
) -> list[date]:
    """Return the month (1), quarter (3), half-year (6) or year (12) end dates in ``[start_date, end_date]``."""
    if months <= 0 or 12 % months:
        raise ValueError(f"a year does not divide into periods of {months} months")
    start_date = as_date(start_date)
    end_date = as_date(end_date)
    candidates = (
        date(year, month, calendar.monthrange(year, month)[1])
        for year in range(start_date.year, end_date.year + 1)
        for month in range(months, 13, months)
    )
    return [
        period_end for period_end in candidates if start_date <= period_end <= end_date
    ]
