"""The channel report: sales and stock per business week, channel, customer group and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    weekofyear,
)

from shelfweek.functions.keys import all_not_null
from shelfweek.functions.measures import (
    cast_to_total_type,
    null_to_zero,
    merge_stock_measure,
    sum_measure,
    sum_measures,
)
from shelfweek.functions.weeks import business_date, iso_year
from shelfweek.operators import dimensions
from shelfweek.operators.joins import join_lookup, salted_join
from shelfweek.schemas import (
    REPORT_ATTRIBUTES,
    REPORT_KEY,
    REPORT_LEVELS,
    SALES_MEASURES,
)

ALL = "All"


def roll_up_fact(
    fact: DataFrame, master: DataFrame, catalog: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate dated fact rows to the report grain, dropping rows without a channel, customer group or barcode."""
    chains = dimensions.get_chain_attributes(catalog).dropna()
    stores = join_lookup(
        dimensions.get_store_attributes(master), chains, ["chain_id"], "inner"
    )
    product_attributes = dimensions.get_product_attributes(products).filter(
        col("barcode").isNotNull()
    )
    business_day = business_date(col("week_end"))
    aggregated = (
        join_lookup(
            fact,
            stores.select("store_id", "channel", "group_name"),
            ["store_id"],
            "inner",
        )
        .groupBy(
            iso_year(business_day).alias("report_year"),
            weekofyear(business_day).alias("report_week"),
            "channel",
            "group_name",
            "product_id",
        )
        .agg(
            *sum_measures(SALES_MEASURES),
            sum_measure("total_units").alias("stock_units"),
            sum_measure("total_amount").alias("stock_amount"),
        )
    )
    report = join_lookup(aggregated, product_attributes, ["product_id"], "inner")
    return report.select(
        *REPORT_KEY, *REPORT_ATTRIBUTES, *SALES_MEASURES, *REPORT_LEVELS
    )


def reconcile_inventory(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Left-join the new report to the old one and compute the stock difference and final stock.

    Neither input is aggregated first, so duplicate keys produce one row per matching pair. Keys found
    only in the old report are dropped.
    """
    old_units = col("old_units")
    new_units = col("new_units")
    joined = salted_join(
        new_report.select(*REPORT_KEY, col("stock_units").alias("new_units")),
        old_report.select(*REPORT_KEY, col("stock_units").alias("old_units")),
        REPORT_KEY,
    )
    return joined.select(
        *REPORT_KEY,
        old_units,
        new_units,
        cast_to_total_type(old_units - new_units).alias("difference"),
        merge_stock_measure(old_units, new_units).alias("final_units"),
    )


def build_inventory_cube(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Total the final stock of ``reconcile_inventory`` by customer group, by week, by both and overall.

    Pre-aggregating by key avoids the many-to-many join: a new row with stock counts once per matching
    old row, and one with null or zero stock contributes the key's old stock.
    """
    units = col("stock_units")
    old_totals = old_report.groupBy(*REPORT_KEY).agg(
        count("*").alias("old_rows"), F.sum(units).alias("old_units")
    )
    new_totals = (
        new_report.filter(all_not_null(("group_name", "report_week")))
        .groupBy(*REPORT_KEY)
        .agg(
            count_if(null_to_zero(units) == 0).alias("blank_rows"),
            sum_measure(units).alias("new_units"),
        )
    )
    restated = col("new_units") * coalesce("old_rows", lit(1))
    carried_over = null_to_zero("old_units") * col("blank_rows")
    cell_kinds = lit(["cell", "group_total", "week_total", "grand_total"])
    return (
        new_totals.join(old_totals, list(REPORT_KEY), "left")
        .cube("group_name", "report_week")
        .agg(
            cell_kinds[grouping_id()].alias("cell_kind"),
            sum_measure(restated + carried_over).alias("final_units"),
        )
        .select(
            "cell_kind",
            coalesce("group_name", lit(ALL)).alias("group_label"),
            coalesce(col("report_week").cast("string"), lit(ALL)).alias("week_label"),
            "final_units",
        )
    )


def pivot_by_week(cube: DataFrame) -> DataFrame:
    """Pivot the output of ``build_inventory_cube`` to one row per customer group and one column per week number."""
    week_totals = cube.filter(col("cell_kind") == "week_total").select("week_label")
    weeks = sorted((row.week_label for row in week_totals.collect()), key=int)
    is_total = col("cell_kind").isin("week_total", "grand_total").alias("is_total")
    return (
        cube.groupBy("group_label", is_total)
        .pivot("week_label", [*weeks, ALL])
        .sum("final_units")
    )
