"""Report jobs on the stored fact table: delivery 0, excluding rows with a missing ID or date."""

from pyspark.sql import DataFrame, SparkSession

from shelfweek.operators import channel_report, sales_reports, stock_reports
from shelfweek.plans.readers import (
    read_corrected_history,
    read_dated_fact,
    read_history,
)
from shelfweek.sources.inputs import read_input
from shelfweek.sources.scratch import resolve_output_dir
from shelfweek.sources.tables import save


def build_channel_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the stored fact table by business week, channel, customer group and product.

    Writes ``channel_report``.
    """
    dimension_dfs = [
        read_input(spark, data_dir, name)
        for name in ("store_master", "chain_catalog", "product_dim")
    ]
    report_df = channel_report.roll_up_fact(
        read_dated_fact(spark, data_dir), *dimension_dfs
    )
    return save(
        report_df,
        f"{resolve_output_dir(spark, out_dir, 'build_channel_report')}/channel_report",
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by country, chain and brand, with subtotals and counts of selling stores."""
    store_master_df, products_df = (
        read_input(spark, data_dir, name) for name in ("store_master", "product_dim")
    )
    return sales_reports.compute_monthly_rollup(
        read_history(spark, data_dir), store_master_df, products_df
    )


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week growth per product, for all stores and for those that reported it in both weeks."""
    return sales_reports.compute_weekly_growth(read_history(spark, data_dir))


def top_products_per_chain(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank the best-selling products per chain and week, with their share of the chain's sales."""
    return sales_reports.rank_best_sellers(
        read_dated_fact(spark, data_dir),
        read_input(spark, data_dir, "store_master"),
        top,
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify store-product pairs by cumulative share of country sales: A up to 80 percent, B up to 95, else C."""
    return sales_reports.assign_abc_classes(
        read_dated_fact(spark, data_dir), read_input(spark, data_dir, "store_master")
    )


def product_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weekly distribution: the share of stores that carry it, unweighted and sales-weighted."""
    return sales_reports.compute_distribution(
        read_history(spark, data_dir), read_input(spark, data_dir, "store_master")
    )


def promotion_uplift(
    spark: SparkSession, data_dir: str, min_discount_percent: int = 10
) -> DataFrame:
    """Compute each product's sales uplift in the weeks when a store discounts it.

    Unlike the other reports, this reads the fact table with all deliveries applied.
    """
    return sales_reports.compute_promotion_uplift(
        read_corrected_history(spark, data_dir), min_discount_percent
    )


def approx_selling_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct stores that sold each product, per month and overall.

    Writes ``weekly_store_sketches``, which can be merged over any longer period without rescanning the fact table.
    """
    output_dir = resolve_output_dir(spark, out_dir, "approx_selling_stores")
    sketches_df = sales_reports.build_weekly_store_sketches(
        read_history(spark, data_dir)
    )
    return sales_reports.selling_stores(
        save(sketches_df, f"{output_dir}/weekly_store_sketches")
    )


def weeks_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weeks of stock cover per store, product and week, based on the recent sales rate."""
    return stock_reports.compute_weeks_of_cover(read_history(spark, data_dir))


def out_of_stock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's weekly out-of-stock rate and the number of stockouts with stock available upstream."""
    return stock_reports.compute_out_of_stock_rates(
        read_history(spark, data_dir), read_input(spark, data_dir, "store_master")
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive out-of-stock weeks per store and product, and estimate the lost sales."""
    return stock_reports.find_stockout_periods(read_history(spark, data_dir))


def idle_stock(spark: SparkSession, data_dir: str, min_weeks: int = 4) -> DataFrame:
    """Find recorded stock that has stopped selling, a sign of phantom or dead inventory."""
    return stock_reports.find_idle_stock(read_history(spark, data_dir), min_weeks)


def implied_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive implied receipts and unexplained shrinkage per store and product from stock and sales."""
    return stock_reports.compute_stock_balances(read_history(spark, data_dir))
