"""Demand models for store-product pairs: baseline sales, price elasticity and forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    expm1,
    greatest,
    last,
    lead,
    least,
    lit,
    log,
    log1p,
    posexplode,
    regr_sxx,
    regr_sxy,
    some,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelfweek.functions.measures import safe_divide
from shelfweek.models.linear import LinearModel, fit_least_squares
from shelfweek.operators.dimensions import get_store_attributes
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.shelves import (
    STORE_PRODUCT_KEY,
    date_range_window,
    trailing_four_week_window,
    value_at_day_offset,
    store_product_window,
)

# Exponential smoothing weight of the latest week, and the multiple of the level used to cap weekly demand.
SMOOTHING = 0.3
PEAK_FACTOR = 3

# Minimum sample size and price variation required to estimate a product's elasticity.
MIN_PRICE_OBSERVATIONS = 10
MIN_PRICE_VARIATION = 0.0001

# A shortfall that exceeds an integer by less than this is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-6

HORIZONS = (1, 2, 3, 4)
# Weekly decay factor for an observation's weight in the forecast level.
WEEKLY_DECAY = 0.85
# Features with a constant effect across horizons, and features whose effect decays with the horizon.
_PERSISTENT_FEATURES = (
    "level",
    "stocked_gap",
    "recent_gap",
    "recently_empty",
    "stock_gap",
)
_DECAYING_FEATURES = ("last_gap", "is_empty", "has_transit")


def non_negative(col_name: str) -> Column:
    """Cast a measure to double, clipping negative values (net returns, negative book stock) to 0."""
    return greatest(col(col_name).cast("double"), lit(0.0))


def latest_week(df: DataFrame) -> Column:
    """Return the latest ``week_end`` as a date literal."""
    [max_week_end] = df.agg(F.max("week_end").cast("string")).first()
    return lit(max_week_end).cast("date")


def holdout_cutoff(df: DataFrame) -> Column:
    """Return the inclusive training cutoff for a backtest: four weeks before the latest week."""
    return date_sub(latest_week(df), 7 * len(HORIZONS))


def estimate_baseline(history: DataFrame) -> DataFrame:
    """Exponentially smooth each store-product's sales over its in-stock weeks, capping promotion peaks.

    The cap depends on the previous level, so it cannot be expressed as a window function. Instead, each
    store-product's weeks (at most one per calendar date) are collected into an array and reduced in order.
    """

    def update_level(level: Column, week: Column) -> Column:
        capped_demand = least(week["demand"], level * PEAK_FACTOR + 1)
        return coalesce(
            level * (1 - SMOOTHING) + capped_demand * SMOOTHING, week["demand"]
        )

    weekly_demand = sort_array(
        collect_list(struct("week_end", non_negative("sold_units").alias("demand")))
    )
    return (
        history.filter(col("store_units") > 0)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            count("*").cast("int").alias("weeks_used"),
            F.max("week_end").alias("last_week"),
            aggregate(weekly_demand, lit(None).cast("double"), update_level).alias(
                "baseline_units"
            ),
        )
    )


def estimate_elasticity(history: DataFrame) -> DataFrame:
    """Regress log units on log price per product, with store fixed effects.

    Central moments per store-product give the centred sums directly, without a second pass.
    """
    units = col("sold_units")
    amount = col("sold_amount")
    log_price = log(safe_divide(amount, units))
    log_units = log(units.cast("double"))
    has_sufficient_data = (F.sum("weeks") >= MIN_PRICE_OBSERVATIONS) & (
        F.sum("sum_xx") >= MIN_PRICE_VARIATION
    )
    return (
        history.filter((units > 0) & (amount > 0))
        .select(*STORE_PRODUCT_KEY, log_price.alias("x"), log_units.alias("y"))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            count("*").alias("weeks"),
            regr_sxx("y", "x").alias("sum_xx"),
            regr_sxy("y", "x").alias("sum_xy"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("weeks").alias("observations"),
            count("*").alias("stores"),
            when(has_sufficient_data, F.sum("sum_xy") / F.sum("sum_xx")).alias(
                "elasticity"
            ),
        )
    )


def build_forecast_origins(history: DataFrame, cutoff: Column) -> DataFrame:
    """Build features and future ``outcomes`` for each store-product and week, using only data up to the cutoff.

    Quantities are on the ln(1 + units) scale. ``level`` is an exponentially weighted mean of past sales,
    and the ``*_gap`` features are the deviations of other sales and stock measures from it.
    """
    log_sales = col("log_sales")
    is_out_of_stock = col("is_empty")
    series_window = store_product_window()
    expanding_window = date_range_window(series_window, Window.unboundedPreceding, 0)
    trailing_window = trailing_four_week_window(series_window)
    weight = col("weight")
    level = coalesce(
        try_divide(
            F.sum(log_sales * weight).over(expanding_window),
            F.sum(weight).over(expanding_window),
        ),
        log_sales,
    )
    training_history = history.filter(col("week_end") <= cutoff).withColumns(
        {
            "log_sales": log1p(non_negative("sold_units")),
            "is_empty": (col("store_units") <= 0).cast("double"),
            "weight": F.pow(lit(WEEKLY_DECAY), datediff(cutoff, "week_end") / 7),
        }
    )
    gap_inputs = {
        "stocked_gap": coalesce(
            avg(when(is_out_of_stock == 0, log_sales)).over(expanding_window), log_sales
        ),
        "recent_gap": avg(log_sales).over(trailing_window),
        "stock_gap": log1p(non_negative("store_units")),
        "last_gap": log_sales,
    }
    features = training_history.select(
        *STORE_PRODUCT_KEY,
        "sold_units",
        "is_empty",
        (col("transit_units") > 0).cast("double").alias("has_transit"),
        avg(is_out_of_stock).over(trailing_window).alias("recently_empty"),
        level.alias("level"),
        *[expr.alias(name) for name, expr in gap_inputs.items()],
        array(
            *[
                value_at_day_offset(log_sales, series_window, 7 * horizon)
                for horizon in HORIZONS
            ]
        ).alias("outcomes"),
        lead("week_end")
        .over(series_window.orderBy(unix_date("week_end")))
        .isNull()
        .alias("is_latest"),
    )
    return features.withColumns({name: col(name) - col("level") for name in gap_inputs})


def fit_forecast(origins: DataFrame) -> LinearModel:
    """Fit the residual of future log sales from ``level``, pooled across store-products, origins and horizons."""
    examples = _explode_horizons(origins).withColumn(
        "surprise", col("outcome") - col("level")
    )
    return fit_least_squares(
        examples.dropna(subset="surprise"),
        _PERSISTENT_FEATURES + _DECAYING_FEATURES,
        "surprise",
    )


def forecast(origins: DataFrame, model: LinearModel, cutoff: Column) -> DataFrame:
    """Forecast the four weeks after the cutoff from each store-product's latest origin."""
    return _explode_horizons(origins.filter("is_latest")).select(
        *STORE_PRODUCT_KEY,
        "horizon",
        date_add(cutoff, col("horizon") * 7).alias("week_end"),
        col("sold_units").alias("naive_units"),
        greatest(expm1(col("level") + model.score()), lit(0.0)).alias("forecast_units"),
    )


def with_actuals(forecasts: DataFrame, history: DataFrame, cutoff: Column) -> DataFrame:
    """Left-join actual sales from the holdout period to the forecasts."""
    holdout = history.filter(col("week_end") > cutoff)
    actuals = holdout.select(
        *STORE_PRODUCT_KEY, "week_end", col("sold_units").alias("actual_units")
    )
    backtest = forecasts.join(actuals, [*STORE_PRODUCT_KEY, "week_end"], "left")
    return backtest.select(
        *STORE_PRODUCT_KEY,
        "horizon",
        "week_end",
        "actual_units",
        "naive_units",
        "forecast_units",
    )


def forward_fill_stock(history: DataFrame, store_master: DataFrame) -> DataFrame:
    """Forward-fill each store-product's stock over weeks in which its entire chain has zero stock.

    Such weeks indicate a missing snapshot rather than a chain-wide stockout. ``stock_week`` is the
    week of the snapshot used, or null if the store-product's stock has never been reported.
    """
    df = join_lookup(
        history,
        get_store_attributes(store_master).select("store_id", "chain_id"),
        ["store_id"],
    )
    # A struct join key is null-safe, so stores with a null chain_id match as one group.
    df = df.withColumn("chain_week", struct("chain_id", "week_end"))
    reporting_status = df.groupBy("chain_week").agg(
        some(col("store_units") != 0).alias("is_reported")
    )
    snapshot = when(col("is_reported"), struct("week_end", "store_units"))
    latest_snapshot = last(snapshot, ignorenulls=True).over(
        date_range_window(store_product_window(), Window.unboundedPreceding, 0)
    )
    filled_cols = {
        "stock_week": col("latest.week_end"),
        "store_units": coalesce("latest.store_units", "store_units"),
    }
    df = join_lookup(df, reporting_status, ["chain_week"]).withColumn(
        "latest", latest_snapshot
    )
    return df.withColumns(filled_cols).select(*history.columns, "stock_week")


def propose_orders(
    forecasts: DataFrame, current_stock: DataFrame, cover_weeks: int
) -> DataFrame:
    """Return order quantities, rounded up, where forecast demand exceeds on-hand plus in-transit stock.

    Rows with a null ``stock_week`` get null ``order_units``, since they may need anything up to the full forecast.
    """
    if cover_weeks not in HORIZONS:
        raise ValueError(f"cover_weeks must be one of {HORIZONS}")
    grouped_forecasts = forecasts.filter(col("horizon") <= cover_weeks).groupBy(
        *STORE_PRODUCT_KEY
    )
    demand = grouped_forecasts.agg(F.sum("forecast_units").alias("forecast_units"))
    shortfall = (
        col("forecast_units")
        - non_negative("store_units")
        - non_negative("transit_units")
    )
    order_units = ceil(shortfall - ROUNDING_TOLERANCE)
    inventory = current_stock.select(
        *STORE_PRODUCT_KEY, "week_end", "stock_week", "store_units", "transit_units"
    )
    understocked = inventory.join(demand, list(STORE_PRODUCT_KEY)).filter(
        order_units > 0
    )
    return understocked.withColumn(
        "order_units", when(col("stock_week").isNotNull(), order_units)
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return the mean absolute error in ln(1 + units) per horizon, for the model and a naive last-week forecast."""

    def log_mae(col_name: str) -> Column:
        return avg(
            F.abs(log1p(non_negative(col_name)) - log1p(non_negative("actual_units")))
        )

    per_horizon = backtest.filter(col("actual_units").isNotNull()).groupBy("horizon")
    return per_horizon.agg(
        count("*").alias("shelves"),
        log_mae("forecast_units").alias("forecast_error"),
        log_mae("naive_units").alias("naive_error"),
    )


def _explode_horizons(origins: DataFrame) -> DataFrame:
    horizon = col("place") + 1
    exploded = origins.select("*", posexplode("outcomes").alias("place", "outcome"))
    return exploded.withColumns(
        {
            "horizon": horizon,
            **{name: col(name) / horizon for name in _DECAYING_FEATURES},
        }
    )
