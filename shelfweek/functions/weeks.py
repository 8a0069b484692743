"""Date helpers for feed weeks, ISO weeks and business weeks."""

import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    extract,
    format_string,
    lit,
    substring_index,
    weekofyear,
    when,
)

# Each week is loaded two weeks after it ends, then reloaded a week later to pick up late-arriving rows.
REPORTING_LAGS = (timedelta(weeks=3), timedelta(weeks=2))


def extract_week_start(label: Column) -> Column:
    """Extract the start date string (the third token) from a label like ``Semana 03 18-01-2021 al 24-01-2021``."""
    first_three = substring_index(label, " ", 3)
    return when(
        first_three != substring_index(label, " ", 2),
        substring_index(first_three, " ", -1),
    )


def extract_week_end(label: Column) -> Column:
    """Extract the end date string (the last token) from a week label."""
    return substring_index(label, " ", -1)


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of a date."""
    return extract(lit("YEAROFWEEK"), day)


def iso_week_token(day: Column) -> Column:
    """Format a date column as an ISO week, such as ``2021-W03``."""
    return when(
        day.isNotNull(), format_string("%04d-W%02d", iso_year(day), weekofyear(day))
    )


def business_date(week_end: Column) -> Column:
    """Shift a feed week's end date into its business week, which is numbered one week ahead."""
    return date_add(week_end, 7)


def format_iso_week(day: date) -> str:
    """Format a date as an ISO week, such as ``2021-W03``."""
    year, week, _ = day.isocalendar()
    return f"{year:04d}-W{week:02d}"


def get_week_dates(week: str) -> list[date]:
    """Return the dates from Monday to Sunday for an ISO week such as ``2021-W03``."""
    match = re.fullmatch(r"(\d{4})-W(\d\d)", week)
    if match is None:
        raise ValueError(f"expected an ISO week such as 2021-W03, got {week!r}")
    return [
        date.fromisocalendar(int(match[1]), int(match[2]), weekday)
        for weekday in range(1, 8)
    ]


def get_week_start(day: date) -> date:
    """Return the Monday of a date's ISO week."""
    return day - timedelta(days=day.weekday())


def get_lookback_dates(days: Iterable[date], lookback_days: int) -> set[date]:
    """Return the given dates plus the ``lookback_days`` days preceding each."""
    return {
        date.fromordinal(max(day.toordinal() - offset, 1))
        for day in days
        for offset in range(lookback_days + 1)
    }


def reporting_weeks(as_of: date) -> list[str]:
    """Return the ISO weeks to load for a run on ``as_of``, oldest first."""
    return [format_iso_week(as_of - lag) for lag in REPORTING_LAGS]


def get_date_variants(day: date) -> set[str]:
    """Return every string the feeds may use for a date, so that rows can be filtered before parsing."""
    return {
        f"{day.day:0{day_width}d}-{day.month:0{month_width}d}-{day.year:04d}"
        for day_width in (1, 2)
        for month_width in (1, 2)
    }
