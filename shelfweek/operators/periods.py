"""Filter raw feed rows by week. All predicates use raw columns so they can be pushed down to the scan."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, date_sub

from shelfweek.functions.keys import is_in_literals, any_of, date_literal
from shelfweek.functions.parsing import parse_date
from shelfweek.functions.weeks import (
    REPORTING_LAGS,
    get_date_variants,
    get_lookback_dates,
    get_week_dates,
)
from shelfweek.operators.conform import SALES, Feed
from shelfweek.operators.snapshots import LOOKBACK_DAYS


def get_week_end_dates(weeks: Sequence[str]) -> list[date]:
    """Return the possible sales week end dates within the given ISO weeks."""
    if not weeks:
        raise ValueError("weeks is empty; leave it out to take every week")
    return [day for week in weeks for day in get_week_dates(week)]


def is_in_load_window(
    feed: Feed, week_ends: Collection[date], lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Match raw rows dated on one of ``week_ends`` or, for stock, up to ``lookback_days`` earlier."""
    days = get_lookback_dates(week_ends, 0 if feed is SALES else lookback_days)
    date_variants = {variant for day in days for variant in get_date_variants(day)}
    # The suffix filter is logically redundant, but it enables Parquet dictionary filtering.
    month_suffixes = sorted(
        {variant[variant.index("-") :] for variant in date_variants}
    )
    return any_of(map(col(feed.period_text).endswith, month_suffixes)) & is_in_literals(
        feed.date_text(feed.period), date_variants
    )


def is_undated_in_load_window(feed: Feed, week_ends: Collection[date]) -> Column:
    """Match raw rows with no parseable date that landed between the start of these weeks and their last load."""
    start_date = date_sub(date_literal(min(week_ends)), LOOKBACK_DAYS)
    end_exclusive = date_add(date_literal(max(week_ends)), max(REPORTING_LAGS).days + 1)
    landed_at = col("landed_at")
    in_window = (landed_at >= start_date.cast("timestamp_ntz")) & (
        landed_at < end_exclusive.cast("timestamp_ntz")
    )
    return in_window & parse_date(feed.date_text(feed.period)).isNull()
