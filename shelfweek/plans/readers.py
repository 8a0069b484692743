"""Shared readers that load job inputs from a directory of input tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfweek.concurrency import run_concurrently
from shelfweek.operators import (
    conform,
    periods,
    restate,
    sellout,
    shelves,
    snapshots,
    triage,
)
from shelfweek.operators.conform import SALES, STOCK, Feed
from shelfweek.operators.dimensions import FactLookups
from shelfweek.sources.inputs import read_checked_input, read_delivery, read_input

# Countries or ISO weeks (e.g. ``2021-W03``) to filter on. ``None`` disables the filter.
NameFilter = Sequence[str] | None


def read_raw(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    countries: NameFilter = None,
    weeks: NameFilter = None,
    lookback_days: int = 0,
) -> DataFrame:
    """Read a feed's raw rows. For stock, also include the ``lookback_days`` before the requested ``weeks``."""
    raw_df = read_checked_input(spark, data_dir, feed.table, countries)
    return (
        raw_df
        if weeks is None
        else raw_df.filter(
            periods.is_in_load_window(
                feed, periods.get_week_end_dates(weeks), lookback_days
            )
        )
    )


def read_valid_rows(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    countries: NameFilter = None,
    weeks: NameFilter = None,
    keep: Sequence[str] = (),
    lookback_days: int = 0,
) -> DataFrame:
    """Parse the valid rows from ``read_raw`` into typed columns, retaining the raw columns listed in ``keep``."""
    return conform.parse_valid_rows(
        read_raw(spark, data_dir, feed, countries, weeks, lookback_days), feed, keep
    )


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
    lookback_days: int = snapshots.LOOKBACK_DAYS,
) -> list[DataFrame]:
    """Read the valid sales and stock rows for the given weeks, including stock in the lookback window."""
    read_feed = partial(
        read_valid_rows,
        spark,
        data_dir,
        countries=countries,
        weeks=weeks,
        lookback_days=lookback_days,
    )
    return run_concurrently(spark, partial(read_feed, SALES), partial(read_feed, STOCK))


def read_raw_feeds(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
    lookback_days: int = snapshots.LOOKBACK_DAYS,
) -> list[DataFrame]:
    """Read the raw sales and stock rows for the given weeks, including stock in the lookback window."""
    read_feed = partial(read_raw, spark, data_dir, countries=countries, weeks=weeks)
    return run_concurrently(
        spark,
        partial(read_feed, SALES),
        partial(read_feed, STOCK, lookback_days=lookback_days),
    )


def read_sales_and_stock(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Return the union of each week's sales and selected stock snapshots, excluding undefined barcodes."""
    return sellout.drop_undefined_barcodes(
        sellout.union_raw_feeds(*read_raw_feeds(spark, data_dir, countries, weeks))
    )


def read_lookups(
    spark: SparkSession, data_dir: str, countries: NameFilter = None
) -> FactLookups:
    """Return the store, product and time lookups."""
    return FactLookups.of(
        read_input(spark, data_dir, "store_listing", countries),
        read_input(spark, data_dir, "product_dim", countries),
        read_input(spark, data_dir, "calendar_dim"),
    )


def read_triage(
    spark: SparkSession, data_dir: str, countries: NameFilter = None
) -> DataFrame:
    """Return the triage status of each listed store that has no ID."""
    table_names = ("store_listing", "chain_catalog", "store_master")
    return triage.triage(
        *[read_input(spark, data_dir, name, countries) for name in table_names]
    )


def read_dated_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact rows that have a complete key and a matching calendar date."""
    return shelves.join_calendar(
        read_delivery(spark, data_dir, 0), read_input(spark, data_dir, "calendar_dim")
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact table aggregated to one row per store, product and week."""
    return shelves.shelf_weeks(read_dated_fact(spark, data_dir))


def read_corrected_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_history``, but with all later deliveries applied."""
    fact_df = restate.replay_deliveries(
        read_input(spark, data_dir, "fact_versions"), restate.FACT_RULES
    )
    return shelves.join_calendar(
        fact_df, read_input(spark, data_dir, "calendar_dim")
    ).drop("time_id", "last_delivery_no")
