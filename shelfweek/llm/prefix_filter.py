"""Exact candidate generation for highly overlapping sets, using prefix and positional filtering.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With each set
sorted by ascending shingle frequency, the overlap of two sets is bounded by the suffix starting at their
first shared shingle. A passage common to many sets sorts last, so it only pairs sets that consist mostly of it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, floor, least, row_number

from shelfweek.sources.scratch import materialize


def find_cross_component_pairs(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return (``node``, ``other``) candidates covering all cross-component pairs at least ``percent`` similar.

    ``shingle_sets`` has columns ``node``, ``component``, ``size`` and ``shingles``. Sets are first joined to one
    aggregate row per shingle, component and size, so the members of a large component are never paired with each other.
    """
    prefixes = materialize(_build_prefixes(shingle_sets, percent))
    index = prefixes.filter(col("size") <= col("room")).toDF(
        "shingle", "other", "its_component", "its_size", "its_room"
    )
    group_keys = ["shingle", "its_component", "its_size"]
    size_bounds = index.groupBy(*group_keys).agg(F.max("its_room").alias("most_room"))
    probes = prefixes.join(size_bounds, "shingle").filter(
        (col("component") != col("its_component"))
        & (col("its_size") <= least("size", "room"))
        & (col("size") <= col("most_room"))
    )
    return (
        materialize(probes)
        .join(index, group_keys)
        .filter(col("size") <= col("its_room"))
        .select("node", "other")
    )


def _build_prefixes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first one it shares with a matching set.

    ``room`` is the maximum size of a matching set, given that this is their first shared shingle.
    """
    exploded = shingle_sets.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("spans"),
    )
    shared = materialize(shingle_stats.filter("spans").drop("spans"))
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    ranked = exploded.join(shared, "shingle").withColumn(
        "overlap", row_number().over(frequency_window).cast("long")
    )
    max_match_size = floor(col("overlap") * (100 + percent) / percent) - col("size")
    return ranked.filter(100 * col("overlap") >= percent * col("size")).select(
        "shingle", "node", "component", "size", max_match_size.alias("room")
    )
