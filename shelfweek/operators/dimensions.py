"""Lookups with one row per key, built from dimensions that may contain duplicate or conflicting rows.

Joining to a dimension directly would fan out feed rows on duplicate keys. A key with conflicting
IDs resolves to null, so its rows are explicitly rejected rather than assigned the wrong ID.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from shelfweek.functions.keys import (
    all_not_null,
    format_master_key,
    unique_value_or_null,
)
from shelfweek.functions.parsing import normalize_barcode, parse_warehouse_id

STORE_NAME_KEY = ("country", "store_name")
BARCODE_KEY = ("country", "barcode")
MASTER_KEY = ("country", "chain_id", "store_code")


def build_store_id_lookup(listing: DataFrame) -> DataFrame:
    """Return ``store_id`` per country and listed store name."""
    return listing.groupBy(*STORE_NAME_KEY).agg(
        unique_value_or_null(parse_warehouse_id(col("store_id"))).alias("store_id")
    )


def build_product_id_lookup(products: DataFrame) -> DataFrame:
    """Return ``product_id`` per country and canonical barcode."""
    by_barcode = with_canonical_barcode(products).groupBy(*BARCODE_KEY)
    return by_barcode.agg(unique_value_or_null("product_id").alias("product_id"))


def build_time_id_lookup(calendar: DataFrame) -> DataFrame:
    """Return ``time_id`` per ``week_end``. Calendar dates and IDs are already unique."""
    return calendar.select(col("cal_date").alias("week_end"), "time_id")


def with_canonical_barcode(df: DataFrame) -> DataFrame:
    """Normalize the ``barcode`` column to its canonical form."""
    return df.withColumn("barcode", normalize_barcode(col("barcode")))


@dataclass(frozen=True)
class FactLookups:
    """The store, product and time lookups that resolve a feed row's fact table key."""

    stores: DataFrame
    products: DataFrame
    times: DataFrame

    @classmethod
    def of(
        cls, listing: DataFrame, products: DataFrame, calendar: DataFrame
    ) -> "FactLookups":
        return cls(
            build_store_id_lookup(listing),
            build_product_id_lookup(products),
            build_time_id_lookup(calendar),
        )


def build_master_id_lookup(master: DataFrame) -> DataFrame:
    """Return the minimum (first registered) ``store_id`` per country, chain and store code."""
    registered = master.filter(all_not_null((*MASTER_KEY, "store_id")))
    return registered.groupBy(*MASTER_KEY).agg(F.min("store_id").alias("store_id"))


def build_chain_lookup(catalog: DataFrame) -> DataFrame:
    """Return the first complete catalog entry, in sort order, per country and sub-chain."""
    name = col("sub_chain_name")
    entry = struct("chain_id", "group_name", name.isNull().alias("is_unnamed"), name)
    return (
        catalog.filter(all_not_null(("chain_id", "group_name")))
        .groupBy("country", "sub_chain")
        .agg(F.min(entry).alias("entry"))
        .select(
            "country",
            "sub_chain",
            "entry.chain_id",
            "entry.group_name",
            "entry.sub_chain_name",
        )
    )


def get_store_attributes(master: DataFrame) -> DataFrame:
    """Return ``country`` and ``chain_id`` per store ID."""
    return _min_attributes_per_id(master, "store_id", "country", "chain_id")


def get_product_attributes(products: DataFrame) -> DataFrame:
    """Return barcode, brand, group and name per product ID."""
    normalized = with_canonical_barcode(products)
    return _min_attributes_per_id(
        normalized, "product_id", "barcode", "brand", "product_group", "product_name"
    )


def get_chain_attributes(catalog: DataFrame) -> DataFrame:
    """Return ``channel`` and ``group_name`` per chain ID."""
    return _min_attributes_per_id(catalog, "chain_id", "channel", "group_name")


def get_product_keys(products: DataFrame) -> DataFrame:
    """Return the product IDs keyed by canonical barcode, for ``classify_key_status``."""
    return _select_lookup_keys(
        products, "product", normalize_barcode(col("barcode")), col("product_id")
    )


def get_listing_keys(listing: DataFrame) -> DataFrame:
    """Return the mapped store IDs keyed by store name, for ``classify_key_status``."""
    return _select_lookup_keys(
        listing, "listing", col("store_name"), parse_warehouse_id(col("store_id"))
    )


def get_master_keys(master: DataFrame) -> DataFrame:
    """Return the store IDs keyed by store code and chain, for ``classify_key_status``."""
    return _select_lookup_keys(
        master,
        "master",
        format_master_key(col("store_code"), col("chain_id")),
        col("store_id"),
    )


def get_chain_keys(catalog: DataFrame) -> DataFrame:
    """Return the chain IDs keyed by sub-chain, for ``classify_key_status``."""
    return _select_lookup_keys(catalog, "chain", col("sub_chain"), col("chain_id"))


def get_calendar_keys(calendar: DataFrame) -> DataFrame:
    """Return the time IDs keyed by ISO date, with country set to ``All``, for ``classify_key_status``."""
    global_calendar = calendar.withColumn("country", lit("All"))
    return _select_lookup_keys(
        global_calendar, "calendar", col("cal_date").cast("string"), col("time_id")
    )


def classify_key_status(keys: DataFrame) -> DataFrame:
    """Classify each key from ``get_*_keys`` as ``unmapped`` (no ID), ``ok`` (one) or ``conflict`` (several)."""
    distinct_ids = col("distinct_ids")
    key_stats = keys.groupBy("dimension_name", "country", "lookup_key").agg(
        count("*").alias("source_rows"),
        count_distinct("id").alias("distinct_ids"),
        unique_value_or_null("id").alias("resolved_id"),
    )
    status = (
        when(distinct_ids == 0, "unmapped")
        .when(distinct_ids == 1, "ok")
        .otherwise("conflict")
    )
    return key_stats.withColumn("status", status)


def _select_lookup_keys(
    dimension: DataFrame, name: str, key: Column, identifier: Column
) -> DataFrame:
    lookup_keys = dimension.select(
        lit(name).alias("dimension_name"),
        "country",
        key.alias("lookup_key"),
        identifier.alias("id"),
    )
    return lookup_keys.filter(all_not_null(("country", "lookup_key")))


def _min_attributes_per_id(
    dimension: DataFrame, id_column: str, *attributes: str
) -> DataFrame:
    """Deduplicate by ID, taking each attribute's minimum so the result is independent of row order."""
    rows_with_id = dimension.filter(col(id_column).isNotNull())
    return rows_with_id.groupBy(id_column).agg(
        *[F.min(name).alias(name) for name in attributes]
    )
