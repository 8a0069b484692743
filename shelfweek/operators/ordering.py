"""Ranks, running totals and exact quantiles over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from shelfweek.functions.measures import null_to_zero
from shelfweek.operators.joins import join_lookup
from shelfweek.sources.scratch import materialize


def add_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>``, the running total of each amount, and ``<name>_overall``, its group's total.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned,
    summed cumulatively within each partition, and offset by the totals of the preceding partitions.
    The partitions are materialized first so that later stages and retries see the same boundaries.
    ``order_by`` must leave no ties within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", struct(spark_partition_id().alias("number"), *within)
        )
    )
    range_totals = partitioned.groupBy("_range").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    group_window = Window.partitionBy(*[f"_range.{name}" for name in within])
    preceding_window = group_window.orderBy("_range.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = range_totals.select(
        "_range",
        *[
            null_to_zero(F.sum(name).over(preceding_window)).alias(name)
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_overall") for name in amounts],
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_lookup(partitioned, offsets, ["_range"], "inner")
        .withColumns(
            {
                name: col(name) + F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .drop("_range")
    )


def add_row_numbers(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1 without gaps."""
    return add_running_totals(df, {name: lit(1)}, order_by, within).drop(
        f"{name}_overall"
    )


def percentile_from_histogram(
    value_col: str, cumulative_count: Column, total_count: Column, percent: int
) -> Column:
    """Aggregate a cumulative histogram to an exact percentile: the value at rank ceiling(n * percent / 100)."""
    return F.min(when(cumulative_count * 100 >= total_count * percent, col(value_col)))


def compute_exact_medians(
    df: DataFrame, value_col: str, within: Sequence[str]
) -> DataFrame:
    """Return each group's lower ``median`` of ``value_col`` and its number of ``observations``."""
    histogram = df.groupBy(*within, value_col).count()
    cumulative = add_running_totals(
        histogram, {"seen": col("count")}, [value_col], within
    )
    return cumulative.groupBy(*within).agg(
        percentile_from_histogram(
            value_col, col("seen"), col("seen_overall"), 50
        ).alias("median"),
        F.sum("count").alias("observations"),
    )
