"""Inventory reports on the fact table, as aggregated by ``shelf_weeks``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    greatest,
    lag,
    lit,
    max_by,
    some,
    when,
)

from shelfweek.functions.measures import safe_divide, sum_measure
from shelfweek.operators.dimensions import get_store_attributes
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.shelves import (
    STORE_PRODUCT_KEY,
    trailing_four_week_window,
    value_at_day_offset,
    store_product_window,
)


def compute_weeks_of_cover(history: DataFrame) -> DataFrame:
    """Divide each week's store stock by the mean sales of the reported weeks in a trailing four-week window."""
    trailing_window = trailing_four_week_window(store_product_window())
    weeks_seen = count("*").over(trailing_window)
    return history.select(
        *STORE_PRODUCT_KEY,
        "week_end",
        "store_units",
        weeks_seen.cast("int").alias("weeks_seen"),
        (F.sum("sold_units").over(trailing_window).cast("double") / weeks_seen).alias(
            "weekly_rate"
        ),
    ).withColumn(
        "cover_weeks", safe_divide(greatest("store_units", lit(0)), col("weekly_rate"))
    )


def compute_out_of_stock_rates(history: DataFrame, master: DataFrame) -> DataFrame:
    """Compute the out-of-stock rate per chain and week. All-zero stock means a missing snapshot and a null rate."""
    has_supply = col("dc_units") + col("transit_units") > 0
    return (
        join_lookup(
            history,
            get_store_attributes(master).select("store_id", "chain_id"),
            ["store_id"],
        )
        .groupBy("chain_id", "week_end")
        .agg(
            count("*").alias("shelves"),
            count_if(_is_out_of_stock()).alias("empty_shelves"),
            count_if(_is_out_of_stock() & has_supply).alias("empty_with_supply"),
            some(col("store_units") != 0).alias("stock_reported"),
        )
        .withColumn(
            "empty_rate",
            when(col("stock_reported"), col("empty_shelves") / col("shelves")),
        )
    )


def find_stockout_periods(history: DataFrame) -> DataFrame:
    """Find consecutive out-of-stock weeks per store and product, and estimate lost sales from the in-stock sales rate."""
    ordered_window = store_product_window().orderBy("week_end")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_stockout_week = lag(when(_is_out_of_stock(), col("week_end"))).over(
        ordered_window
    )
    in_stock_sales = when(~_is_out_of_stock(), col("sold_units"))
    flagged = history.withColumns(
        {
            "may_open_spell": ~previous_stockout_week.eqNullSafe(
                date_sub("week_end", 7)
            ),
            "stocked_units": F.sum(in_stock_sales).over(unbounded_window),
            "stocked_weeks": count(in_stock_sales).over(unbounded_window),
        }
    )
    stocked_units = col("stocked_units")
    stocked_weeks = col("stocked_weeks")
    # Use decimal arithmetic and divide last, so that a stockout with no lost sales yields exactly 0.
    scaled_shortfall = (
        stocked_units * col("spell_weeks") - col("sold_units") * stocked_weeks
    )
    return (
        flagged.withColumn(
            "first_week",
            F.max(when(col("may_open_spell"), col("week_end"))).over(cumulative_window),
        )
        .filter(_is_out_of_stock())
        .groupBy(*STORE_PRODUCT_KEY, "first_week", stocked_units, stocked_weeks)
        .agg(
            F.max("week_end").alias("last_week"),
            count("*").cast("int").alias("spell_weeks"),
            sum_measure("sold_units").alias("sold_units"),
        )
        .withColumns(
            {
                "normal_rate": safe_divide(stocked_units, stocked_weeks),
                "lost_units": safe_divide(
                    greatest(scaled_shortfall, lit(0)), stocked_weeks
                ),
            }
        )
        .drop("stocked_units", "stocked_weeks")
    )


def find_idle_stock(history: DataFrame, min_weeks: int) -> DataFrame:
    """Return the store-product pairs with stock but no sales in their last ``min_weeks`` or more reported weeks."""
    week_end = col("week_end")
    has_sales = col("sold_units") > 0
    last_non_idle_week = F.max(when(has_sales | _is_out_of_stock(), week_end)).over(
        store_product_window()
    )
    idle_week = when(
        col("last_break").isNull() | (week_end > col("last_break")), week_end
    )
    return (
        history.withColumn("last_break", last_non_idle_week)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.min(idle_week).alias("idle_since"),
            F.max(week_end).alias("last_week"),
            count(idle_week).cast("int").alias("idle_weeks"),
            max_by("store_units", week_end).alias("store_units"),
            F.max(when(has_sales, week_end)).alias("last_sale_week"),
        )
        .filter(col("idle_weeks") >= min_weeks)
    )


def compute_stock_balances(history: DataFrame) -> DataFrame:
    """Reconcile week-over-week stock changes with sales: a surplus counts as receipts, a deficit as shrinkage."""
    balance = col("balance")
    stock_change = col("store_units") - value_at_day_offset(
        "store_units", store_product_window(), -7
    )
    return (
        history.withColumn("balance", stock_change + col("sold_units"))
        .filter(balance.isNotNull())
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            count("*").cast("int").alias("step_count"),
            count_if(balance > 0).cast("int").alias("receipt_weeks"),
            sum_measure(when(balance > 0, balance)).alias("received_units"),
            sum_measure(when(balance < 0, -balance)).alias("vanished_units"),
            sum_measure("sold_units").alias("sold_units"),
        )
    )


def _is_out_of_stock() -> Column:
    return col("store_units") <= 0
