"""Maintain the latest stock snapshot for each chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from shelfweek.functions.measures import sum_measures
from shelfweek.operators import conform
from shelfweek.operators.joins import join_lookup
from shelfweek.schemas import DATE, LONG, STOCK_MEASURES, TEXT, TOTAL, struct
from shelfweek.sources.scratch import materialize
from shelfweek.sources.tables import MergeTable, build_partition_filter
from shelfweek.streaming.maintainer import Maintainer

_KEY_FIELDS = {
    **dict.fromkeys(("country", "chain", "store_name", "barcode"), TEXT),
    "snapshot_date": DATE,
    "chain_key": LONG,
}
_CURRENT_STOCK_SCHEMA = struct(**_KEY_FIELDS, **dict.fromkeys(STOCK_MEASURES, TOTAL))


class LatestStockMaintainer(Maintainer):
    """Maintains each chain's latest snapshot from the raw stock stream.

    A newer snapshot replaces all of the chain's rows, late rows for the current snapshot are added to it,
    and older snapshots are ignored. State is kept in the table itself, because a chain's stock is too large
    for a single state store key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeTable(
            spark,
            f"{folder}/current_stock",
            _CURRENT_STOCK_SCHEMA,
            ["chain_key"],
            rebalance=True,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        stock_df = (
            conform.parse_valid_rows(stream_df, conform.STOCK)
            .dropna(subset="chain")
            .drop("sub_chain")
        )
        # Chain names are free text and unsuitable for directory names, so partition by a hash instead.
        return stock_df.withColumn("chain_key", xxhash64("country", "chain"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge_once(
            f"batch-{batch_id}",
            lambda df: _compute_chain_updates(df, materialize(batch_df)),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("chain_key")


def _compute_chain_updates(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return updated rows for the chains the batch changes. For its other chains, only the snapshot date is read."""
    combined_df = existing_df.filter(
        build_partition_filter(batch_df, "chain_key")
    ).withColumn("is_new", lit(False))
    combined_df = combined_df.unionByName(batch_df.withColumn("is_new", lit(True)))
    latest = F.max("snapshot_date")
    batch_latest = F.max(when(col("is_new"), col("snapshot_date")))
    chain_keys = ("chain_key", "country", "chain")
    latest_dates_df = materialize(
        combined_df.groupBy(*chain_keys).agg(
            latest.alias("snapshot_date"), (batch_latest == latest).alias("is_changed")
        )
    )
    is_changed = build_partition_filter(
        latest_dates_df.filter("is_changed"), "chain_key"
    )
    latest_df = join_lookup(
        combined_df.filter(is_changed),
        latest_dates_df,
        [*chain_keys, "snapshot_date"],
        "left_semi",
    )
    return latest_df.groupBy(*_KEY_FIELDS).agg(*sum_measures(STOCK_MEASURES))
