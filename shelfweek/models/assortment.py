"""Assortment recommendations: products a store does not carry that sell well in similar stores.

To avoid pairwise comparisons, stores are assigned to peer groups. A country's products are ranked once
per peer group, and each store is recommended the highest-ranked products it does not already carry.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    first,
    lit,
    row_number,
    sequence,
)

from shelfweek.functions.measures import null_to_zero
from shelfweek.models.demand import non_negative
from shelfweek.operators.dimensions import get_product_attributes, get_store_attributes
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.shelves import STORE_PRODUCT_KEY

# Weight of the country-average prior, in stores. This smoothing stabilizes the rankings of small peer groups.
PRIOR_STORES = 2

_PEER_GROUP = ("country", "leading_group")
_UNGROUPED = "(no group)"


def build_store_assortment(
    fact: DataFrame, store_master: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``weekly_units`` per store-product, with the store's peer group (country and best-selling product group).

    ``fact`` must have one row per key.
    """
    product_groups = get_product_attributes(products).select(
        "product_id", "product_group"
    )
    avg_sales = fact.groupBy(*STORE_PRODUCT_KEY).agg(
        avg(non_negative("sold_units")).cast("decimal(28,4)").alias("weekly_units")
    )
    store_products = join_lookup(avg_sales, product_groups, ["product_id"]).fillna(
        {"product_group": _UNGROUPED}
    )
    store_products = join_lookup(
        store_products,
        get_store_attributes(store_master).select("store_id", "country"),
        ["store_id"],
        "inner",
    )
    store_window = Window.partitionBy("store_id")
    # Using a range frame for the product group within the store partition lets both windows share one shuffle.
    group_units = F.sum("weekly_units").over(
        store_window.orderBy("product_group").rangeBetween(0, 0)
    )
    leading_group = first("product_group").over(
        store_window.orderBy(desc("group_units"), "product_group")
    )
    assortment = store_products.withColumn("group_units", group_units).withColumn(
        "leading_group", leading_group
    )
    return assortment.select(*_PEER_GROUP, *STORE_PRODUCT_KEY, "weekly_units")


def recommend_products(
    assortment: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products each store does not carry, by expected sales. Reads ``assortment`` repeatedly."""
    ranking = _rank_products_by_peer_group(assortment, products)
    # For a store with k products, the first k + top_n ranks include at least top_n products it does not carry.
    candidate_ranks = sequence(lit(1), (col("count") + top_n).cast("int"))
    store_ranks = (
        assortment.groupBy(*_PEER_GROUP, "store_id")
        .count()
        .withColumn("place", explode(candidate_ranks))
    )
    candidates = join_lookup(store_ranks, ranking, [*_PEER_GROUP, "place"], "inner")
    rank = row_number().over(Window.partitionBy("store_id").orderBy("place"))
    return (
        candidates.join(assortment, list(STORE_PRODUCT_KEY), "left_anti")
        .select(
            "store_id",
            rank.alias("recommendation_rank"),
            "product_id",
            *_PEER_GROUP,
            "peer_stores",
            "peers_carrying",
            "expected_weekly_units",
        )
        .filter(col("recommendation_rank") <= top_n)
    )


def _rank_products_by_peer_group(
    assortment: DataFrame, products: DataFrame
) -> DataFrame:
    """For each peer group, rank the products listed and sold in its country by smoothed sales per store."""
    group_sizes = assortment.groupBy(*_PEER_GROUP).agg(
        count_distinct("store_id").alias("peer_stores")
    )
    group_sizes = group_sizes.withColumn(
        "country_stores", F.sum("peer_stores").over(Window.partitionBy("country"))
    )
    peer_sales = assortment.groupBy(*_PEER_GROUP, "product_id").agg(
        F.sum("weekly_units").alias("peer_units"), count("*").alias("peers_carrying")
    )
    country_sales = (
        assortment.groupBy("country", "product_id")
        .agg(F.sum("weekly_units").cast("double").alias("country_units"))
        .filter(col("country_units") > 0)
        .join(products, ["country", "product_id"], "left_semi")
    )
    prior_units = col("country_units") / col("country_stores") * PRIOR_STORES
    expected_units = (null_to_zero("peer_units") + prior_units) / (
        col("peer_stores") + PRIOR_STORES
    )
    rank_window = Window.partitionBy(*_PEER_GROUP).orderBy(
        desc("expected_weekly_units"), "product_id"
    )
    return (
        group_sizes.join(country_sales, "country")
        .join(peer_sales, [*_PEER_GROUP, "product_id"], "left")
        .fillna({"peers_carrying": 0})
        .withColumn("expected_weekly_units", expected_units)
        .withColumn("place", row_number().over(rank_window))
    )
