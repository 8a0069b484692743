"""Store stock imputation for weeks in which a chain reported sales but no stock snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    first,
    last,
    lit,
    struct,
    when,
)

from shelfweek.functions.keys import all_not_null, is_product_barcode
from shelfweek.functions.measures import safe_divide
from shelfweek.models.demand import non_negative
from shelfweek.operators.dimensions import BARCODE_KEY
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.sellout import SELLOUT_KEY

# Fraction of a deviation from a store-product's mean stock that is assumed to persist after one week.
# Stock fluctuates between deliveries, so it mostly reverts to the mean within that time.
WEEKLY_PERSISTENCE = 0.35
# Prior weight, in store-product weeks, for shrinking a barcode's weeks of cover towards its country's.
COUNTRY_COVER_WEIGHT = 30

_FEED_SHELF_KEY = ("country", "chain", "store_name", "barcode")


def build_shelf_observations(sellout: DataFrame, chain_weeks: DataFrame) -> DataFrame:
    """Compute imputation features from the store-product history of each sell-out row with a valid key.

    ``is_gap`` flags rows whose chain has no snapshot that week. ``own_estimate`` is the store-product's
    mean stock, adjusted towards the previous and next observations with exponentially decaying weights.
    """
    chain_week_key = ("country", "chain", "week_end")
    gap_flags = chain_weeks.select(
        *chain_week_key, col("snapshot_date").isNull().alias("is_gap")
    )
    valid_rows = sellout.filter(
        all_not_null(_FEED_SHELF_KEY) & is_product_barcode(col("barcode"))
    )
    window = Window.partitionBy(*_FEED_SHELF_KEY).orderBy("week_end")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stock = col("observed_stock")
    observation = when(stock.isNotNull(), struct("week_end", stock))
    prev_obs = last(observation, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_obs = first(observation, ignorenulls=True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    mean = col("mean_stock")
    adjustments = [
        (obs["observed_stock"] - mean)
        * F.pow(WEEKLY_PERSISTENCE, F.abs(datediff(obs["week_end"], "week_end")) / 7)
        for obs in (col("before"), col("after"))
    ]
    history_estimate = sum(
        (coalesce(adjustment, lit(0.0)) for adjustment in adjustments), mean
    )
    return (
        join_lookup(valid_rows, gap_flags, chain_week_key, "inner")
        .withColumn(
            "observed_stock",
            when(col("found_in") != "sales", non_negative("store_units")),
        )
        .withColumns(
            {
                "before": prev_obs,
                "after": next_obs,
                "mean_stock": avg(stock).over(full_window),
                "weekly_rate": avg(non_negative("sold_units")).over(full_window),
            }
        )
        .select(
            *SELLOUT_KEY,
            "sold_units",
            "is_gap",
            stock,
            "weekly_rate",
            history_estimate.alias("own_estimate")
        )
    )


def impute_stock_gaps(observations: DataFrame) -> DataFrame:
    """Estimate the stock of each gap row and record the imputation ``method``.

    A store-product with no observed stock falls back to its sales rate times the typical weeks of cover
    for its barcode and country. ``observations`` is read three times.
    """
    observed = observations.filter(
        col("observed_stock").isNotNull() & (col("weekly_rate") > 0)
    )
    cover = safe_divide(F.sum("observed_stock"), F.sum("weekly_rate"))
    barcode_stats = observed.groupBy(*BARCODE_KEY).agg(
        cover.alias("barcode_cover"), count("*").alias("seen")
    )
    gaps = join_lookup(
        observations.filter("is_gap"), barcode_stats, BARCODE_KEY
    ).fillna(0, ["barcode_cover", "seen"])
    gaps = join_lookup(
        gaps, observed.groupBy("country").agg(cover.alias("country_cover")), ["country"]
    )
    weight = col("seen") / (col("seen") + COUNTRY_COVER_WEIGHT)
    estimates = {
        "shelf_history": when(col("own_estimate") < 0, 0.0).otherwise(
            col("own_estimate")
        ),
        "usual_cover": col("weekly_rate")
        * (weight * col("barcode_cover") + (1 - weight) * col("country_cover")),
    }
    method = coalesce(
        *[when(units.isNotNull(), name) for name, units in estimates.items()],
        lit("none")
    )
    return gaps.select(
        *SELLOUT_KEY,
        "sold_units",
        coalesce(*estimates.values()).alias("estimated_units"),
        method.alias("method")
    )
