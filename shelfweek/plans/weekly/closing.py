"""Weekly close: a load that also writes all data quality checks and exports the fact rows."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shelfweek.concurrency import run_concurrently
from shelfweek.functions.keys import all_not_null
from shelfweek.functions.measures import null_to_zero, sum_measure, sum_measures
from shelfweek.layouts import WAREHOUSE_FACT
from shelfweek.operators import load_audits, sellout
from shelfweek.operators.dimensions import STORE_NAME_KEY
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.load_audits import BATCH_KEY
from shelfweek.plans.weekly.load import SELLOUT_SCHEMA, Load, Warehouse
from shelfweek.schemas import FACT_KEY, FEED_MEASURES, TEXT, struct, types_of
from shelfweek.sources import exports
from shelfweek.sources.scratch import materialize
from shelfweek.sources.tables import Table


class WeeklyClose(Warehouse):
    """A warehouse for loads with a patched store lookup. Its additional tables are overwritten by country and week.

    ``listed_stores`` is the store lookup before patching, and ``outcomes`` holds the triage outcome per
    country. After ``apply``, ``summary`` has one row per closed country and week.
    """

    sellout_schema = struct(**types_of(SELLOUT_SCHEMA), sub_chain=TEXT)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed_stores: DataFrame,
        outcomes: DataFrame,
    ):
        super().__init__(spark, folder)
        self._listed_ids = listed_stores.withColumnRenamed("store_id", "listed_id")
        self._outcomes = outcomes.select(
            "country", col("outcome").alias("store_outcome")
        )
        self.summary: DataFrame | None = None

    def write_checks(
        self, load: Load, joined: DataFrame, chain_weeks: DataFrame, week_filter: Column
    ) -> None:
        def write_check(name: str, df: DataFrame) -> DataFrame:
            table = Table.like(df, f"{self.folder}/{name}", ["country"])
            table.replace_rows(df, week_filter, load.has_country())
            return table.read().filter(week_filter & load.has_country())

        enriched = sellout.drop_undefined_barcodes(joined)
        flagged = enriched.withColumns(
            {
                "joined_rows": lit(1),
                "lacks_product": col("product_id").isNull(),
                "is_loaded": all_not_null(FACT_KEY),
            }
        )
        store_totals = materialize(
            _aggregate_volumes(
                flagged, "store_name", "store_id", "lacks_product", "is_loaded"
            )
        )
        store_audit = join_lookup(store_totals, self._listed_ids, STORE_NAME_KEY)
        store_audit = store_audit.withColumn(
            "is_patched", ~col("store_id").eqNullSafe(col("listed_id"))
        )
        checks = {
            "closed_weeks": self._summarized(
                store_audit, load_audits.reconcile(joined, chain_weeks)
            ),
            "stock_coverage": load_audits.pivot_stock_by_lag(chain_weeks),
            "null_counts": load_audits.null_counts(
                enriched.drop("found_in", "time_id"), within=BATCH_KEY
            ),
            "id_ranges": load_audits.check_batch_ids(enriched, load.lookups.times),
            "unmapped_barcodes": _aggregate_volumes(
                flagged.filter("lacks_product"), "barcode"
            ),
            "unmapped_stores": _aggregate_volumes(
                store_totals.filter(col("store_id").isNull()), "store_name"
            ),
            "store_patches": _aggregate_volumes(
                store_audit.filter("is_patched"), "store_name", "listed_id", "store_id"
            ),
        }
        self.summary, *_ = run_concurrently(
            self.spark,
            *[partial(write_check, name, df) for name, df in checks.items()],
            partial(super().write_checks, load, joined, chain_weeks, week_filter),
            partial(self._export, joined, week_filter & load.has_country()),
        )

    def _summarized(
        self, store_audit: DataFrame, reconciliation: DataFrame
    ) -> DataFrame:
        """Summarize each country and week. The inputs are unioned, as a week may have totals but no remaining rows."""

        def count_rows_where(condition: Column) -> Column:
            return null_to_zero(F.sum(when(condition, col("joined_rows"))))

        is_loaded = col("is_loaded")
        combined = store_audit.unionByName(
            reconciliation.select(*BATCH_KEY, "is_equal"), allowMissingColumns=True
        )
        metrics = combined.groupBy(*BATCH_KEY).agg(
            count_rows_where(lit(True)).alias("joined_rows"),
            count_rows_where(col("is_patched")).alias("patched_rows"),
            count_rows_where(col("store_id").isNull()).alias("rows_without_store"),
            count_rows_where(col("lacks_product")).alias("rows_without_product"),
            count_rows_where(is_loaded).alias("loaded_rows"),
            *[
                sum_measure(when(is_loaded, col(name))).alias(name)
                for name in ("sold_units", "sold_amount", "total_units")
            ],
            count_if(~col("is_equal")).alias("unequal_measures"),
        )
        return join_lookup(metrics, self._outcomes, ["country"])

    def _export(self, joined: DataFrame, partition_filter: Column) -> None:
        export_df = exports.to_headers(
            sellout.build_fact(joined, per=BATCH_KEY, period="time_id"), WAREHOUSE_FACT
        )
        path = f"{self.folder}/export"
        table = Table.like(
            export_df,
            path,
            BATCH_KEY,
            file_format="csv",
            options=exports.DEFAULT_CSV_OPTIONS,
        )
        table.replace_partitions(export_df, partition_filter)


def _aggregate_volumes(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*BATCH_KEY, *keys).agg(
        F.sum("joined_rows").alias("joined_rows"), *sum_measures(FEED_MEASURES)
    )
