"""Data quality checks for a load: reconcile totals after joins and find rows with missing IDs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    some,
    when,
)

from shelfweek.functions.keys import all_not_null, is_product_barcode
from shelfweek.functions.measures import sum_measure, sum_measures
from shelfweek.functions.parsing import parse_warehouse_id
from shelfweek.functions.weeks import iso_week_token
from shelfweek.operators import sellout, snapshots
from shelfweek.operators.dimensions import (
    BARCODE_KEY,
    STORE_NAME_KEY,
    with_canonical_barcode,
)
from shelfweek.operators.joins import join_lookup
from shelfweek.schemas import FEED_MEASURES, SALES_MEASURES

BATCH_KEY = ("country", "week_end")


def reconcile(joined: DataFrame, chain_weeks: DataFrame) -> DataFrame:
    """Compare each measure's total over the joined rows with its source total in ``chain_weeks``.

    Rows with an undefined barcode count only towards the source total, so they show up as a difference.
    """

    def total_by_measure(df: DataFrame, value_column: str) -> DataFrame:
        totals = df.groupBy(*BATCH_KEY).agg(*sum_measures(FEED_MEASURES))
        return totals.unpivot(BATCH_KEY, FEED_MEASURES, "measure_name", value_column)

    valid_rows = sellout.drop_undefined_barcodes(joined)
    difference = col("joined_total") - col("source_total")
    return (
        total_by_measure(chain_weeks, "source_total")
        .unionByName(
            total_by_measure(valid_rows, "joined_total"), allowMissingColumns=True
        )
        .groupBy(*BATCH_KEY, "measure_name")
        .agg(*sum_measures(("source_total", "joined_total")))
        .withColumns({"difference": difference, "is_equal": difference == 0})
    )


def weeks_without_sales(
    expected: DataFrame, loaded: DataFrame, weeks: Sequence[str]
) -> DataFrame:
    """Return the combinations of ``expected`` countries and ISO ``weeks`` with no ``week_end`` in ``loaded``."""
    expected_weeks = (
        expected.select("country")
        .distinct()
        .withColumn("feed_week", explode(lit(list(weeks))))
    )
    loaded_weeks = loaded.select(
        "country", iso_week_token(col("week_end")).alias("feed_week")
    )
    return expected_weeks.join(loaded_weeks, expected_weeks.columns, "left_anti")


def pivot_stock_by_lag(chain_weeks: DataFrame) -> DataFrame:
    """Pivot the selected snapshot's store stock into one column per day of lag, for each non-null chain."""
    lag_columns = [
        when(snapshots.lag_days() == lag, col("store_units")).alias(f"lag_{lag}")
        for lag in range(snapshots.LOOKBACK_DAYS + 1)
    ]
    return chain_weeks.filter(all_not_null(("chain", "snapshot_date"))).select(
        *BATCH_KEY, "chain", *lag_columns
    )


def null_counts(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Group by ``within`` and count the nulls in each remaining column."""
    columns = [name for name in df.columns if name not in within]
    null_counts = [count_if(col(name).isNull()).alias(name) for name in columns]
    return (
        df.groupBy(*within)
        .agg(count("*").alias("total_rows"), *null_counts)
        .unpivot([*within, "total_rows"], columns, "column_name", "null_rows")
        .select(*within, "column_name", "null_rows", "total_rows")
    )


def check_batch_ids(enriched: DataFrame, time_lookup: DataFrame) -> DataFrame:
    """Summarize ID coverage per country and week, and flag whether all rows in the batch can be loaded."""
    metrics = {
        "total_rows": count("*"),
        "min_store_id": F.min("store_id"),
        "max_store_id": F.max("store_id"),
        "min_product_id": F.min("product_id"),
        "max_product_id": F.max("product_id"),
        "rows_without_store": count_if(col("store_id").isNull()),
        "rows_without_product": count_if(col("product_id").isNull()),
        "loadable_rows": count_if(all_not_null(("store_id", "product_id"))),
    }
    batches = enriched.groupBy(*BATCH_KEY).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return (
        sellout.with_time_id(batches, time_lookup)
        .withColumn(
            "loadable_rows",
            when(col("time_id").isNull(), 0).otherwise(col("loadable_rows")),
        )
        .select(
            *BATCH_KEY,
            "time_id",
            *metrics,
            (col("loadable_rows") == col("total_rows")).alias("is_complete"),
        )
    )


def find_unmapped_barcodes(feed_rows: DataFrame, products: DataFrame) -> DataFrame:
    """Return barcodes that do not map to exactly one product, with the reason and affected volume."""
    min_id = F.min("product_id")
    max_id = F.max("product_id")
    status = (
        when(min_id.isNull(), "no_id")
        .when(min_id < max_id, "conflict")
        .otherwise("mapped")
    )
    barcode_statuses = (
        with_canonical_barcode(products)
        .groupBy(*BARCODE_KEY)
        .agg(status.alias("reason"))
    )
    return (
        join_lookup(
            feed_rows.filter(is_product_barcode(col("barcode"))),
            barcode_statuses,
            BARCODE_KEY,
        )
        .fillna({"reason": "unknown"})
        .filter(col("reason") != "mapped")
        .groupBy(*BARCODE_KEY, "reason")
        .agg(
            F.min("week_end").alias("first_week"),
            F.max("week_end").alias("last_week"),
            count_distinct("store_name").alias("stores"),
            *sum_measures((*SALES_MEASURES, "store_units")),
        )
    )


def find_unmapped_stores(feed_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Return store names with a missing, partial or conflicting ID mapping, with the reason and affected sales."""
    store_id = parse_warehouse_id(col("store_id"))
    has_unmapped_row = count(store_id) < count("*")
    status = (
        when(count(store_id) == 0, "unmapped")
        .when(F.min(store_id) < F.max(store_id), "conflict")
        .when(has_unmapped_row, "partly_mapped")
        .otherwise("mapped")
    )
    store_statuses = listing.groupBy(*STORE_NAME_KEY).agg(
        status.alias("reason"), has_unmapped_row.alias("has_unmapped_row")
    )
    is_mapped = col("reason") == "mapped"
    mapped_names = store_statuses.filter(is_mapped).select(*STORE_NAME_KEY)
    return (
        sellout.aggregate_sellout(
            join_lookup(feed_rows, mapped_names, STORE_NAME_KEY, "left_anti")
        )
        .unionByName(store_statuses, allowMissingColumns=True)
        .filter(col("store_name").isNotNull())
        .groupBy(*STORE_NAME_KEY)
        .agg(
            coalesce(F.max("reason"), lit("not_listed")).alias("reason"),
            count("found_in").alias("joined_rows"),
            *sum_measures(SALES_MEASURES),
            some("has_unmapped_row").alias("has_unmapped_row"),
        )
        .filter(~is_mapped & (col("has_unmapped_row") | (col("joined_rows") > 0)))
        .drop("has_unmapped_row")
    )


def find_orphan_ids(
    deliveries: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys in each delivery that are null or missing from the corresponding dimension."""
    dimension_ids = [
        dimension.select(lit(name).alias("id_column"), col(name).alias("id_value"))
        for name, dimension in dimensions.items()
    ]
    referenced_ids = (
        deliveries.unpivot(
            ["delivery_no", "sold_units"], list(dimensions), "id_column", "id_value"
        )
        .groupBy("delivery_no", "id_column", "id_value")
        .agg(
            count("*").alias("fact_rows"), sum_measure("sold_units").alias("sold_units")
        )
    )
    known_ids = reduce(DataFrame.union, dimension_ids).distinct()
    return join_lookup(
        referenced_ids, known_ids, ["id_column", "id_value"], "left_anti"
    ).select(*referenced_ids.columns)
