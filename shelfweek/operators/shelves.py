"""Build a time series per store-product pair (a "shelf") from the stored fact table.

After ``shelf_weeks``, each pair has at most one row per calendar date, so window
partitions stay small regardless of product popularity or store size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import first, unix_date

from shelfweek.functions.keys import all_not_null
from shelfweek.functions.measures import sum_measures
from shelfweek.operators.dimensions import build_time_id_lookup
from shelfweek.operators.joins import join_lookup
from shelfweek.schemas import FACT_KEY, FACT_MEASURES

STORE_PRODUCT_KEY = ("product_id", "store_id")


def join_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the fact rows with a complete key and a calendar match, adding ``week_end``. Duplicate keys may remain."""
    return join_lookup(
        fact.filter(all_not_null(FACT_KEY)),
        build_time_id_lookup(calendar),
        ["time_id"],
        "inner",
    )


def shelf_weeks(dated_fact: DataFrame) -> DataFrame:
    """Sum the fact measures by store, product and ``week_end``."""
    return dated_fact.groupBy(*STORE_PRODUCT_KEY, "week_end").agg(
        *sum_measures(FACT_MEASURES)
    )


def store_product_window() -> WindowSpec:
    """Return a window partitioned by store and product."""
    return Window.partitionBy(*STORE_PRODUCT_KEY)


def date_range_window(
    window: WindowSpec, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range frame from ``start_offset`` to ``end_offset`` days relative to the current ``week_end``."""
    return window.orderBy(unix_date("week_end")).rangeBetween(start_offset, end_offset)


def value_at_day_offset(
    value: Column | str, window: WindowSpec, offset_days: int
) -> Column:
    """Return the value exactly ``offset_days`` later (earlier if negative), or null if there is no such row."""
    return first(value).over(date_range_window(window, offset_days, offset_days))


def trailing_four_week_window(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the current week and the previous three, by date rather than by row count."""
    return date_range_window(window, -27, 0)
