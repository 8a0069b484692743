"""Build the weekly fact table from accepted sales and selected stock snapshots.

The intermediate sell-out table has one row per week, chain, store name and barcode, with both
sales and stock measures. Each of its rows is either loaded into the fact table or rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, row_number, some, when

from shelfweek.functions.keys import all_not_null, is_undefined
from shelfweek.functions.measures import sum_measures, zero_totals
from shelfweek.operators.conform import SALES, parse_valid_rows
from shelfweek.operators.dimensions import BARCODE_KEY, STORE_NAME_KEY, FactLookups
from shelfweek.operators.joins import join_lookup, materialize_if_large
from shelfweek.operators.lanes import BUCKET_COLUMN, aggregate_by_key
from shelfweek.operators.snapshots import stock_asof
from shelfweek.schemas import (
    FACT_SCHEMA,
    FACT_KEY,
    FACT_MEASURES,
    FEED_MEASURES,
    SALES_MEASURES,
    STOCK_MEASURES,
)

SELLOUT_KEY = ("country", "week_end", "chain", "store_name", "barcode")
STORE_WEEK_KEY = ("week_end", *STORE_NAME_KEY)


def union_sales_and_stock(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Union accepted sales and selected stock without aggregating. ``from_stock`` marks each row's source."""
    common_cols = (*SELLOUT_KEY, "sub_chain")
    return sales.select(
        *common_cols, *SALES_MEASURES, lit(False).alias("from_stock")
    ).unionByName(
        stock.select(*common_cols, *STOCK_MEASURES, lit(True).alias("from_stock")),
        allowMissingColumns=True,
    )


def union_raw_feeds(raw_sales: DataFrame, raw_stock: DataFrame) -> DataFrame:
    """Union the valid rows of a raw sales feed with the stock snapshots selected for their weeks."""
    return union_sales_and_stock(
        parse_valid_rows(raw_sales, SALES), stock_asof(raw_sales, raw_stock)
    )


def aggregate_sellout(unioned: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate unioned sales and stock by key; ``found_in`` records which feeds contain the key.

    This is equivalent to a full outer join of two aggregates but needs only one shuffle. Keys
    containing a null never match, so their sales and stock stay in separate rows.
    """
    from_stock = col("from_stock")
    null_key_source = when(~all_not_null(SELLOUT_KEY), from_stock).alias("own_side")
    found_in = (
        when(every(from_stock), "stock")
        .when(some(from_stock), "both")
        .otherwise("sales")
    )
    sub_chain = coalesce(F.max(when(from_stock, col("sub_chain"))), F.max("sub_chain"))
    return (
        unioned.groupBy(*SELLOUT_KEY, *per, null_key_source)
        .agg(
            found_in.alias("found_in"),
            sub_chain.alias("sub_chain"),
            *sum_measures(FEED_MEASURES)
        )
        .drop("own_side")
    )


def aggregate_raw_feeds(raw_sales: DataFrame, raw_stock: DataFrame) -> DataFrame:
    """Run ``aggregate_sellout`` on raw feeds, for callers that need ``sub_chain``.

    Taking the maximum of a string column forces a sort aggregate on both sides of the shuffle. To allow a
    hash aggregate, each sub-chain is encoded as its rank within its country and decoded afterwards.
    """
    key = ["country", "sub_chain"]
    sub_chains = raw_sales.select(key).union(raw_stock.select(key)).dropna().distinct()
    ranks = materialize_if_large(
        sub_chains.withColumn(
            "rank",
            row_number().over(Window.partitionBy("country").orderBy("sub_chain")),
        )
    )
    encoded = join_lookup(union_raw_feeds(raw_sales, raw_stock), ranks, key).withColumn(
        "sub_chain", col("rank")
    )
    aggregated = aggregate_sellout(encoded)
    decoded = join_lookup(
        aggregated.withColumnRenamed("sub_chain", "rank"), ranks, ["country", "rank"]
    )
    return decoded.select(aggregated.columns)


def drop_undefined_barcodes(df: DataFrame) -> DataFrame:
    """Drop the rows whose barcode the source feed marked as undefined. Null barcodes are kept."""
    return df.filter(~is_undefined(col("barcode")))


def with_store_id(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``store_id`` from the output of ``build_store_id_lookup``.

    If the lookup has one row per store and week and is bucketed like ``df``, the join does not shuffle ``df``.
    """
    if BUCKET_COLUMN in stores.columns:
        return df.join(
            stores.hint("shuffle_hash"), [BUCKET_COLUMN, *STORE_WEEK_KEY], "left"
        )
    return join_lookup(df, stores, STORE_NAME_KEY)


def with_product_id(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_id`` from the output of ``build_product_id_lookup``."""
    return join_lookup(df, products, BARCODE_KEY)


def with_time_id(df: DataFrame, times: DataFrame) -> DataFrame:
    """Add ``time_id`` from the output of ``build_time_id_lookup``."""
    return join_lookup(df, times, ["week_end"])


def with_fact_key(df: DataFrame, lookups: FactLookups) -> DataFrame:
    """Add ``store_id``, ``product_id`` and ``time_id``, each null where its lookup has no match."""
    with_ids = with_product_id(with_store_id(df, lookups.stores), lookups.products)
    return with_time_id(with_ids, lookups.times)


def build_fact(
    sellout: DataFrame, per: Sequence[str] = (), period: str | None = None
) -> DataFrame:
    """Sum the unioned or aggregated rows that have a complete fact key. Measures missing from the feeds are 0.

    For a stored sell-out table, pass the key's ``period`` column to shuffle only rows that may have duplicate keys.
    """
    missing_measures = [name for name in FACT_MEASURES if name not in FEED_MEASURES]
    keyed = drop_undefined_barcodes(sellout).filter(all_not_null(FACT_KEY))
    if period:
        aggregated = aggregate_by_key(keyed, [*FACT_KEY, *per], period, FEED_MEASURES)
    else:
        aggregated = keyed.groupBy(*FACT_KEY, *per).agg(*sum_measures(FEED_MEASURES))
    return aggregated.withColumns(zero_totals(missing_measures)).select(
        *FACT_SCHEMA.names, *per
    )


def rejects(sellout: DataFrame) -> DataFrame:
    """Return the sell-out rows that ``build_fact`` excludes, with the first applicable reject reason."""
    with_reason = sellout.select(
        *SELLOUT_KEY, "found_in", _reject_reason().alias("reason"), *FEED_MEASURES
    )
    return with_reason.filter(col("reason").isNotNull())


def _reject_reason() -> Column:
    return (
        when(is_undefined(col("barcode")), "undefined_barcode")
        .when(col("product_id").isNull(), "no_product")
        .when(col("store_id").isNull(), "no_store")
        .when(col("time_id").isNull(), "no_time")
    )
