"""Entity resolution for store IDs that refer to the same physical store.

Connected components are found with the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and the
number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from shelfweek.operators.dimensions import MASTER_KEY, build_master_id_lookup
from shelfweek.operators.joins import join_lookup
from shelfweek.sources.scratch import materialize


def cluster_store_ids(master: DataFrame) -> DataFrame:
    """Return ``canonical_id`` and ``cluster_size`` per store ID. IDs that share a master key are connected."""
    min_ids = build_master_id_lookup(master).withColumnRenamed("store_id", "low")
    edges = join_lookup(master, min_ids, MASTER_KEY, "inner").select(
        col("store_id").alias("high"), "low"
    )
    stars = contract_to_stars(edges.filter(col("high") > col("low")))
    members = stars.select(
        col("high").alias("store_id"), col("low").alias("canonical_id")
    )
    cluster_sizes = members.groupBy("canonical_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    stores = master.select("store_id").dropna().distinct()
    assigned = join_lookup(stores, members, ["store_id"])
    assigned = assigned.withColumn("canonical_id", coalesce("canonical_id", "store_id"))
    clusters = join_lookup(assigned, cluster_sizes, ["canonical_id"]).fillna(
        {"cluster_size": 1}
    )
    return clusters.select("store_id", "canonical_id", "cluster_size")


def with_canonical_store(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each ``store_id`` with its canonical ID. The join lookup holds only the few IDs that change."""
    id_mapping = clusters.filter(col("store_id") != col("canonical_id")).select(
        "store_id", "canonical_id"
    )
    joined = join_lookup(df, materialize(id_mapping), ["store_id"])
    return joined.withColumn("store_id", coalesce("canonical_id", "store_id")).select(
        *df.columns
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``high``-to-``low`` edges until each points directly to the minimum ID of its connected component."""
    while True:
        edges = materialize(edges.distinct())
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy(col("high").alias("id")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_lookup(edges, min_neighbors.withColumnRenamed("id", "low"), ["low"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return join_lookup(edges, min_neighbors, ["high"]).select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
