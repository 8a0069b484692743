"""Store segmentation by product group sales mix."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from shelfweek.functions.measures import null_to_zero, safe_divide, sum_measure
from shelfweek.operators.dimensions import get_product_attributes
from shelfweek.operators.joins import join_lookup

# Maximum fraction of stores that may remain closer to another segment's mean than to their own.
CONVERGENCE_TOLERANCE = 0.005
SEED = 20210113
# Squared distances that differ by less than this are floating-point noise.
_EPSILON = 1e-24


def get_product_groups(products: DataFrame) -> list[str | None]:
    """Collect the profile dimensions: the catalog's few product groups, then ``None`` for ungrouped products."""
    groups = (
        get_product_attributes(products).select("product_group").dropna().distinct()
    )
    return [*sorted(row.product_group for row in groups.collect()), None]


def build_store_profiles(
    history: DataFrame, products: DataFrame, groups: list[str | None]
) -> DataFrame:
    """Return units sold and a ``profile`` of unit shares across ``groups`` for each store with sales."""
    group_lookup = get_product_attributes(products).select(
        "product_id", "product_group"
    )
    units = col("sold_units")
    group_totals = [
        null_to_zero(F.sum(when(col("product_group").eqNullSafe(group), units)))
        for group in groups
    ]
    profile = array(
        *[safe_divide(group_total, F.sum(units)) for group_total in group_totals]
    )
    sales = join_lookup(history.filter(units > 0), group_lookup, ["product_id"])
    return sales.groupBy("store_id").agg(
        sum_measure(units).alias("sold_units"), profile.alias("profile")
    )


def segment_stores(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add each store's ``segment`` and the ``squared_distance`` of its profile to that segment's mean.

    K-means provides the initial centroids, but may stop early or leave a segment empty, so assignments are
    checked against the actual means and refined until convergence. ``profiles`` is read many times.
    """
    if profiles.isEmpty():
        return _assign_segments(profiles, {0: [0.0]})
    vectors = profiles.select(array_to_vector(col("profile")).alias("features"))
    model = KMeans(k=num_segments, seed=SEED, maxIter=100, tol=1e-4).fit(vectors)
    centroids = dict(enumerate(np.array(model.clusterCenters()).tolist()))
    while True:
        assigned = _assign_segments(profiles, centroids)
        means = {
            row.segment: row.mean_profile
            for row in compute_segment_means(assigned, len(centroids[0])).collect()
        }
        distance = coalesce(
            *[
                when(col("segment") == key, _squared_distance(mean))
                for key, mean in means.items()
            ]
        )
        with_distance = assigned.withColumn("squared_distance", distance)
        is_misassigned = _nearest_centroid(means)["distance"] + _EPSILON < col(
            "squared_distance"
        )
        misassigned_fraction, farthest = with_distance.agg(
            avg(is_misassigned.cast("int")),
            F.max(struct("squared_distance", "profile")),
        ).first()
        empty_segments = [key for key in range(num_segments) if key not in means]
        if empty_segments and farthest.squared_distance > _EPSILON:
            centroids = dict(enumerate([*means.values(), farthest.profile]))
        elif misassigned_fraction > CONVERGENCE_TOLERANCE:
            centroids = dict(enumerate(means.values()))
        else:
            return with_distance


def compute_segment_means(assigned: DataFrame, width: int) -> DataFrame:
    """Return the number of ``stores`` and the ``mean_profile`` of each segment."""
    mean = array(*[avg(col("profile")[index]) for index in range(width)])
    return assigned.groupBy("segment").agg(
        count("*").alias("stores"), mean.alias("mean_profile")
    )


def describe_segments(assigned: DataFrame, groups: list[str | None]) -> DataFrame:
    """Return each segment's size and mean share of each product group."""
    shares = compute_segment_means(assigned, len(groups)).select(
        "*", posexplode("mean_profile").alias("place", "mean_share")
    )
    group_name = lit(groups).cast("array<string>")[col("place")]
    return shares.select(
        "segment", "stores", group_name.alias("product_group"), "mean_share"
    )


def _assign_segments(
    profiles: DataFrame, centroids: dict[int, list[float]]
) -> DataFrame:
    nearest = _nearest_centroid(centroids)
    return profiles.withColumns(
        {"segment": nearest["segment"], "squared_distance": nearest["distance"]}
    )


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    candidates = [
        struct(_squared_distance(centroid).alias("distance"), lit(key).alias("segment"))
        for key, centroid in centroids.items()
    ]
    return array_min(array(*candidates))


def _squared_distance(centroid: list[float]) -> Column:
    return expr(
        " + ".join(
            f"pow(profile[{index}] - {share!r}D, 2)"
            for index, share in enumerate(centroid)
        )
    )
