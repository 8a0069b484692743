"""The steps of the weekly load as standalone jobs."""

import json
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shelfweek.concurrency import run_concurrently
from shelfweek.operators import conform, dimensions, sellout, snapshots
from shelfweek.operators.conform import FEEDS, SALES, STOCK, Feed
from shelfweek.plans.readers import NameFilter, read_feeds, read_raw_feeds
from shelfweek.schemas import FEED_MEASURES, INPUT_SCHEMAS
from shelfweek.sources.databases import JdbcSource
from shelfweek.sources.inputs import read_checked_input, read_input, table_path
from shelfweek.sources.scratch import resolve_output_dir
from shelfweek.sources.tables import save


def conform_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw sales feed into a typed table, partitioned by country and week.

    Writes valid rows to ``sales`` and malformed rows, unmodified, to ``sales_quarantine``.
    """
    return _conform_feed(
        spark, data_dir, SALES, resolve_output_dir(spark, out_dir, "conform_sales")
    )


def conform_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw stock feed into a typed table, partitioned by country and snapshot date.

    Writes valid rows to ``stock`` and malformed rows, unmodified, to ``stock_quarantine``.
    """
    return _conform_feed(
        spark, data_dir, STOCK, resolve_output_dir(spark, out_dir, "conform_stock")
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the malformed rows of both feeds with the invalid field, so that they can be resubmitted.

    Writes the full raw rows to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "feed_quarantine")
    malformed = conform.union_malformed_rows(
        *[_read_validated_feed(spark, data_dir, feed) for feed in FEEDS]
    )
    period_text = coalesce(*[feed.period_text for feed in FEEDS]).alias("period_text")
    quarantined = save(malformed, f"{output_dir}/quarantine")
    return quarantined.select(
        "feed",
        "country",
        period_text,
        "chain",
        "store_name",
        "barcode",
        "bad_column",
        "bad_value",
    )


def stock_asof(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = snapshots.LOOKBACK_DAYS,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Select stock as of each sales week's last day, falling back to the chain's latest earlier snapshot."""
    return snapshots.stock_asof(
        *read_raw_feeds(spark, data_dir, countries, weeks, lookback_days), lookback_days
    )


def assign_snapshot_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each snapshot date to its sales week, reporting dates that match no week or multiple weeks."""
    return snapshots.assign_weeks(*read_feeds(spark, data_dir))


def enrich_sellout(
    spark: SparkSession,
    data_dir: str,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Combine each week's sales and stock, and enrich them with store and product IDs where available."""
    sales_and_stock = sellout.drop_undefined_barcodes(
        sellout.aggregate_raw_feeds(*read_raw_feeds(spark, data_dir, countries, weeks))
    )
    stores = dimensions.build_store_id_lookup(
        read_input(spark, data_dir, "store_listing", countries)
    )
    products = dimensions.build_product_id_lookup(
        read_input(spark, data_dir, "product_dim", countries)
    )
    enriched = sellout.with_product_id(
        sellout.with_store_id(sales_and_stock, stores), products
    )
    return enriched.select(
        *sellout.SELLOUT_KEY,
        "found_in",
        "sub_chain",
        "store_id",
        "product_id",
        *FEED_MEASURES,
    )


def load_dimension_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: NameFilter = None,
) -> DataFrame:
    """Build lookups from the five dimensions, flagging keys that map to no ID or to multiple IDs.

    Writes ``lookups``, partitioned by dimension, and the ``conflicts`` report.
    """
    output_dir = resolve_output_dir(spark, out_dir, "load_dimension_lookups")
    dimension_keys = [
        dimensions.get_product_keys(
            read_input(spark, data_dir, "product_dim", countries)
        ),
        dimensions.get_listing_keys(
            read_input(spark, data_dir, "store_listing", countries)
        ),
        dimensions.get_master_keys(
            read_input(spark, data_dir, "store_master", countries)
        ),
        dimensions.get_chain_keys(
            read_input(spark, data_dir, "chain_catalog", countries)
        ),
        dimensions.get_calendar_keys(read_input(spark, data_dir, "calendar_dim")),
    ]
    statuses = dimensions.classify_key_status(reduce(DataFrame.union, dimension_keys))
    lookups = save(statuses, f"{output_dir}/lookups", partition_by=["dimension_name"])
    save(lookups.filter(col("status") == "conflict"), f"{output_dir}/conflicts")
    return lookups


def import_database_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    url: str,
    table: str,
    options_file: str | None = None,
    countries: NameFilter = None,
    split_by: str | None = None,
) -> DataFrame:
    """Import a dimension over JDBC into ``data_dir`` as input table ``name``, which must not exist yet.

    ``table`` is a table name or parenthesized subquery whose column names match the input table's.
    ``options_file`` holds a JSON object of JDBC options, which keeps passwords off the command line.
    ``split_by`` is an integer partition column for parallel reads.
    """
    options = (
        json.loads(Path(options_file).read_text(encoding="utf-8"))
        if options_file
        else {}
    )
    df = JdbcSource(url, options).read(
        spark, table, INPUT_SCHEMAS[name], countries, split_by
    )
    df.write.parquet(table_path(data_dir, name))
    return read_input(spark, data_dir, name)


def _read_validated_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return conform.validate_feed(read_checked_input(spark, data_dir, feed.table), feed)


def _conform_feed(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str
) -> DataFrame:
    validated_feed = _read_validated_feed(spark, data_dir, feed)
    partition_by = ["country", feed.period]
    valid_rows, _ = run_concurrently(
        spark,
        lambda: save(
            conform.filter_valid_rows(validated_feed),
            f"{output_dir}/{feed.name}",
            partition_by,
            rebalance=True,
        ),
        lambda: save(
            conform.union_malformed_rows(validated_feed),
            f"{output_dir}/{feed.name}_quarantine",
        ),
    )
    return valid_rows
