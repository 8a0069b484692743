"""Classify and resolve listed stores that have no warehouse ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, some, when

from shelfweek.functions.keys import unique_value_or_null
from shelfweek.functions.parsing import parse_warehouse_id
from shelfweek.operators.dimensions import (
    MASTER_KEY,
    STORE_NAME_KEY,
    build_chain_lookup,
    build_master_id_lookup,
)
from shelfweek.operators.joins import join_lookup

RESOLVED = "resolved"
NEW = "new"
UNKNOWN_CHAIN = "unknown_chain"

LISTED_STORE_KEY = ("country", "store_name", "sub_chain", "store_code")
_SUB_CHAIN_KEY = ("country", "sub_chain")


def find_candidate_stores(listing: DataFrame) -> DataFrame:
    """Return unmapped stores and any stores with the same name, since the feeds identify stores by name only."""
    is_unmapped = parse_warehouse_id(col("store_id")).isNull()
    stores = listing.groupBy(*LISTED_STORE_KEY).agg(
        some(is_unmapped).alias("is_unmapped")
    )
    unmapped_names = (
        listing.filter(is_unmapped)
        .select(*STORE_NAME_KEY, lit(True).alias("is_namesake"))
        .distinct()
    )
    flagged = join_lookup(stores, unmapped_names, STORE_NAME_KEY)
    return flagged.filter(col("is_unmapped") | col("is_namesake")).select(
        *LISTED_STORE_KEY
    )


def triage(listing: DataFrame, catalog: DataFrame, master: DataFrame) -> DataFrame:
    """Assign each candidate a ``status``: uncatalogued sub-chain, new store, or resolved from the store master."""
    with_chain = join_lookup(
        find_candidate_stores(listing), build_chain_lookup(catalog), _SUB_CHAIN_KEY
    )
    status = (
        when(col("chain_id").isNull(), UNKNOWN_CHAIN)
        .when(col("store_id").isNull(), NEW)
        .otherwise(RESOLVED)
    )
    return join_lookup(with_chain, build_master_id_lookup(master), MASTER_KEY).select(
        *LISTED_STORE_KEY,
        "chain_id",
        "group_name",
        "sub_chain_name",
        "store_id",
        status.alias("status")
    )


def filter_by_status(triaged: DataFrame, status: str) -> DataFrame:
    """Return the triaged stores with the given status."""
    return triaged.filter(col("status") == status)


def held_back(triaged: DataFrame) -> DataFrame:
    """Return the stores that can be neither matched nor registered, with the ``reason``."""
    reason = when(col("status") == UNKNOWN_CHAIN, UNKNOWN_CHAIN).when(
        col("store_code").isNull(), "missing_code"
    )
    return triaged.select(*LISTED_STORE_KEY, reason.alias("reason")).dropna(
        subset="reason"
    )


def country_outcomes(listing: DataFrame, triaged: DataFrame) -> DataFrame:
    """Count stores by status per country and report the first issue blocking that country's load."""
    status = col("status")
    countries = listing.select("country").distinct()
    counts = (
        countries.unionByName(
            triaged.select("country", status), allowMissingColumns=True
        )
        .groupBy("country")
        .agg(
            count(status).alias("candidates"),
            count_if(status == UNKNOWN_CHAIN).alias("unknown_chain"),
            count_if(status == NEW).alias("new_stores"),
            count_if(status == RESOLVED).alias("resolved"),
        )
    )
    outcome = (
        when(col("candidates") == 0, "nothing_unmapped")
        .when(col("unknown_chain") > 0, "unknown_chain")
        .when(col("new_stores") > 0, "stores_to_register")
        .otherwise("all_resolved")
    )
    return counts.withColumn("outcome", outcome)


def find_uncatalogued_sub_chains(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count candidate stores for each sub-chain whose catalogue entry is ``absent`` or ``incomplete``."""
    store_counts = (
        find_candidate_stores(listing)
        .groupBy(*_SUB_CHAIN_KEY)
        .agg(count("*").alias("stores"))
    )
    unmatched = join_lookup(
        store_counts, build_chain_lookup(catalog), _SUB_CHAIN_KEY, "left_anti"
    )
    catalog_entries = catalog.select(
        *_SUB_CHAIN_KEY, lit("incomplete").alias("reason")
    ).distinct()
    return join_lookup(unmatched, catalog_entries, _SUB_CHAIN_KEY).fillna(
        {"reason": "absent"}
    )


def store_patches(triaged: DataFrame) -> DataFrame:
    """Return the master ID for each store name that resolves to exactly one ID."""
    by_name = filter_by_status(triaged, RESOLVED).groupBy(*STORE_NAME_KEY)
    return by_name.agg(unique_value_or_null("store_id").alias("store_id")).dropna()


def build_patches_with_onboarded(triaged: DataFrame, onboarded: DataFrame) -> DataFrame:
    """Build patches as in ``store_patches``, also resolving new stores to their IDs in ``onboarded``."""
    join_keys = ["chain_id", "store_code"]
    registered = join_lookup(
        filter_by_status(triaged, NEW).drop("store_id"),
        onboarded.select(*join_keys, "store_id"),
        join_keys,
        "inner",
    )
    return store_patches(
        triaged.unionByName(registered.withColumn("status", lit(RESOLVED)))
    )


def apply_store_patches(stores: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply patches to the store lookup, which is much smaller than the feed it is later joined to."""
    patched = join_lookup(
        stores, patches.withColumnRenamed("store_id", "patch"), STORE_NAME_KEY
    )
    return patched.select(
        *STORE_NAME_KEY, coalesce("patch", "store_id").alias("store_id")
    )
