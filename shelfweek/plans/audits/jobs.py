"""Pre-load and post-load data quality checks. None of them writes a table.

The ``countries`` and ISO ``weeks`` filters restrict a check and are pushed down to the feed scans.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from shelfweek.concurrency import run_concurrently
from shelfweek.operators import (
    feed_audits,
    load_audits,
    periods,
    sellout,
    snapshots,
    spelling,
)
from shelfweek.operators.conform import FEEDS, SALES, STOCK, Feed
from shelfweek.operators.dimensions import build_product_id_lookup, build_time_id_lookup
from shelfweek.plans.feeds.jobs import enrich_sellout
from shelfweek.plans.readers import (
    NameFilter,
    read_valid_rows,
    read_feeds,
    read_sales_and_stock,
)
from shelfweek.sources.inputs import read_input
from shelfweek.sources.scratch import materialize


def reconcile_totals(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Compare totals before and after the joins for each country, week and measure, reporting any difference.

    Each feed is read once and pre-aggregated by chain, period and barcode before the joins, which preserves the totals.
    """

    def aggregate_feed(feed: Feed) -> DataFrame:
        valid_rows = read_valid_rows(
            spark,
            data_dir,
            feed,
            countries,
            weeks,
            lookback_days=snapshots.LOOKBACK_DAYS,
        )
        totals = materialize(
            snapshots.aggregate_by_chain(valid_rows, feed, also_by=["barcode"])
        )
        return totals.withColumns(dict.fromkeys(("sub_chain", "store_name"), lit("")))

    sales, stock = run_concurrently(
        spark, *[partial(aggregate_feed, feed) for feed in FEEDS]
    )
    chain_weeks = snapshots.build_chain_weeks(sales, stock)
    sales_and_stock = sellout.aggregate_sellout(
        sellout.union_sales_and_stock(sales, snapshots.chosen_stock(stock, chain_weeks))
    )
    products = build_product_id_lookup(
        read_input(spark, data_dir, "product_dim", countries)
    )
    return load_audits.reconcile(
        sellout.with_product_id(sales_and_stock, products), chain_weeks
    )


def stock_coverage_pivot(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Pivot each week's store stock by chain and snapshot day, to show which snapshot was used for each chain."""
    return load_audits.pivot_stock_by_lag(
        snapshots.build_chain_weeks(*read_feeds(spark, data_dir, countries, weeks))
    )


def null_profile(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Count nulls per column in each week's joined sales and stock."""
    return load_audits.null_counts(
        enrich_sellout(spark, data_dir, countries, weeks).drop("found_in"),
        within=load_audits.BATCH_KEY,
    )


def batch_id_checks(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Validate each country-week batch before loading: row count, ID ranges and rows with missing IDs."""
    time_id_lookup = build_time_id_lookup(read_input(spark, data_dir, "calendar_dim"))
    return load_audits.check_batch_ids(
        enrich_sellout(spark, data_dir, countries, weeks), time_id_lookup
    )


def unmapped_barcodes(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """List barcodes with no product ID, with the sales and stock excluded from the fact table as a result."""
    return load_audits.find_unmapped_barcodes(
        read_sales_and_stock(spark, data_dir, countries, weeks),
        read_input(spark, data_dir, "product_dim"),
    )


def unmapped_stores(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """List store names in the listing or the feeds that have no valid ID, with the affected sales."""
    return load_audits.find_unmapped_stores(
        read_sales_and_stock(spark, data_dir, countries, weeks),
        read_input(spark, data_dir, "store_listing", countries),
    )


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every fact delivery against the dimensions and list the orphaned foreign keys."""
    dimension_tables = {
        "product_id": "product_dim",
        "store_id": "store_master",
        "time_id": "calendar_dim",
    }
    dimensions = {
        column: read_input(spark, data_dir, table)
        for column, table in dimension_tables.items()
    }
    return load_audits.find_orphan_ids(
        read_input(spark, data_dir, "fact_versions"), dimensions
    )


def chain_delivery_coverage(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Report whether sales and stock arrived for each chain and week, and the age of the stock snapshot used."""
    sales, stock = read_feeds(spark, data_dir, countries, weeks)
    store_count = count_distinct("store_name").alias("sales_stores")
    weekly_sales, daily_stock = run_concurrently(
        spark,
        lambda: materialize(snapshots.aggregate_by_chain(sales, SALES, store_count)),
        lambda: materialize(snapshots.aggregate_by_chain(stock, STOCK)),
    )
    return feed_audits.delivery_coverage(weekly_sales, daily_stock)


def repeated_feed_keys(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Find duplicate keys in each feed, since the load sums them without deduplicating."""
    sales, stock = (
        feed_audits.repeated_keys(
            read_valid_rows(spark, data_dir, feed, countries, weeks), feed
        )
        for feed in FEEDS
    )
    return sales.union(stock)


def stock_total_mismatch(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Measure the difference between the reported stock total and the sum of its components, per chain and day."""
    return feed_audits.total_mismatches(
        read_valid_rows(spark, data_dir, STOCK, countries, weeks)
    )


def delivery_lateness(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Measure each chain's arrival delay, to check that the rolling load covers late-arriving rows."""
    sales, stock = (
        feed_audits.lateness(
            read_valid_rows(spark, data_dir, feed, countries, weeks, ["landed_at"]),
            feed,
        )
        for feed in FEEDS
    )
    return sales.union(stock)


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    factor: int = 5,
    min_rows: int = 5,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Flag sales whose unit price differs from the barcode's median by more than a factor of ``factor``.

    This catches errors such as a dropped decimal comma. Barcodes with fewer than ``min_rows`` priced sales are skipped.
    """
    return feed_audits.outlying_prices(
        read_valid_rows(spark, data_dir, SALES, countries, weeks), factor, min_rows
    )


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Compute approximate unit price quantiles per barcode and country."""
    return feed_audits.price_quantiles(
        read_valid_rows(spark, data_dir, SALES, countries, weeks)
    )


def approx_feed_coverage(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Estimate distinct stores, barcodes and store-product pairs per stock day, to detect partial deliveries cheaply."""
    return feed_audits.daily_coverage(
        read_valid_rows(spark, data_dir, STOCK, countries, weeks)
    )


def store_name_suggestions(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Suggest the closest listed store name for each misspelt store name in the sales feed."""
    raw_sales, listing = (
        read_input(spark, data_dir, name, countries)
        for name in ("sellout_feed", "store_listing")
    )
    if weeks is not None:
        raw_sales = raw_sales.filter(
            periods.is_in_load_window(SALES, periods.get_week_end_dates(weeks))
        )
    return spelling.suggest_store_names(raw_sales, listing)
