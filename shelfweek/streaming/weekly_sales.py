"""Maintain running weekly sales totals per chain and barcode, with late-arrival metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from shelfweek.functions.measures import sum_measure, sum_measures
from shelfweek.operators import conform, sellout
from shelfweek.schemas import DATE, LONG, SALES_MEASURES, TEXT, TOTAL, struct
from shelfweek.sources.scratch import materialize
from shelfweek.sources.tables import MergeTable, build_partition_filter
from shelfweek.streaming.maintainer import Maintainer

# Rows that arrive more than this many days after the week ends have missed its initial load.
LATE_AFTER_DAYS = 14

_KEY_FIELDS = {"country": TEXT, "week_end": DATE, "chain": TEXT, "barcode": TEXT}
_TOTALS_SCHEMA = struct(
    **_KEY_FIELDS,
    sales_rows=LONG,
    sold_units=TOTAL,
    sold_amount=TOTAL,
    late_rows=LONG,
    late_units=TOTAL,
)


class WeeklySalesMaintainer(Maintainer):
    """Adds each batch of raw sales to the totals of the affected weeks. State is kept in the table itself."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeTable(
            spark,
            f"{folder}/weekly_sales",
            _TOTALS_SCHEMA,
            ["week_end"],
            rebalance=True,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sellout.drop_undefined_barcodes(
            conform.parse_valid_rows(stream_df, conform.SALES, keep=["landed_at"])
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = datediff(col("landed_at").cast("date"), "week_end") > LATE_AFTER_DAYS
        deltas_df = materialize(
            batch_df.groupBy(*_KEY_FIELDS).agg(
                count("*").alias("sales_rows"),
                *sum_measures(SALES_MEASURES),
                count_if(is_late).alias("late_rows"),
                sum_measure(when(is_late, col("sold_units"))).alias("late_units"),
            )
        )

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            grouped = (
                existing_df.filter(build_partition_filter(deltas_df, "week_end"))
                .unionByName(deltas_df)
                .groupBy(*_KEY_FIELDS)
            )
            return grouped.agg(
                *[
                    F.sum(name).alias(name)
                    for name in _TOTALS_SCHEMA.names
                    if name not in _KEY_FIELDS
                ]
            )

        self.table.merge_once(f"batch-{batch_id}", apply_deltas)

    def read(self) -> DataFrame:
        return self.table.read()
