"""Incrementally maintain the weekly fact table as sales and stock arrive in any order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, trunc, when

from shelfweek import schemas
from shelfweek.concurrency import run_concurrently
from shelfweek.functions.keys import all_not_null, is_in_literals
from shelfweek.functions.measures import sum_measure, zero_totals
from shelfweek.functions.weeks import get_week_start
from shelfweek.operators import conform, sellout, snapshots
from shelfweek.operators.conform import FEEDS, SALES, STOCK, Feed
from shelfweek.operators.dimensions import FactLookups
from shelfweek.operators.joins import join_lookup, materialize_if_large
from shelfweek.operators.lanes import aggregate_by_key
from shelfweek.schemas import (
    DATE,
    FACT_KEY,
    FEED_MEASURES,
    LONG,
    QUANTITY,
    STOCK_MEASURES,
    TEXT,
    struct,
    types_of,
)
from shelfweek.sources.scratch import materialize
from shelfweek.sources.tables import MergeTable, distinct_values, build_partition_filter
from shelfweek.streaming.maintainer import Journal, Maintainer

_FACT_SCHEMA = struct(**types_of(schemas.FACT_SCHEMA), feed_rows=LONG)
_CHAIN_DAY_FIELDS = {"feed": TEXT, "country": TEXT, "chain": TEXT, "day": DATE}
_STOCK_SCHEMA = struct(
    **dict.fromkeys(("country", "chain", "store_name", "barcode"), TEXT),
    **dict.fromkeys(STOCK_MEASURES, QUANTITY),
    day=DATE,
    monday=DATE,
)


def combine_feeds(raw_sales_df: DataFrame, raw_stock_df: DataFrame) -> DataFrame:
    """Validate the two raw feeds and union them into one stream, so that a single query writes the fact table."""
    return _screen_and_tag_feed(raw_sales_df, SALES).unionByName(
        _screen_and_tag_feed(raw_stock_df, STOCK), allowMissingColumns=True
    )


class WeeklyFactMaintainer(Maintainer):
    """Applies each batch from ``combine_feeds`` to the fact table as a delta.

    Sales are additive, as is stock for a snapshot already selected for a week. However, a later snapshot
    supersedes an earlier one, and a chain's first sale makes its older stock eligible. A small table of each
    chain's reported dates detects when a batch changes the selection; only then are those snapshots' stored
    rows read, to be added or retracted. A fact row is deleted when its ``feed_rows`` count reaches 0.
    """

    def __init__(self, spark: SparkSession, folder: str, lookups: FactLookups):
        super().__init__(spark, folder)
        self.lookups = replace(lookups, stores=materialize_if_large(lookups.stores))
        self.fact = MergeTable(spark, f"{folder}/fact", _FACT_SCHEMA, ["time_id"])
        self.chain_days = MergeTable(
            spark,
            f"{folder}/chain_days",
            struct(**_CHAIN_DAY_FIELDS, batch_id=LONG),
            ["feed"],
        )
        self.stock = Journal(
            spark, f"{folder}/stock", _STOCK_SCHEMA, ["monday"], rebalance=False
        )
        self.quarantine = Journal(
            spark, f"{folder}/quarantine", schemas.MALFORMED_ROWS_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(batch_df)
        incoming_df = conform.filter_valid_rows(validated_df).withColumn(
            "batch_id", lit(batch_id)
        )
        selections_df, *_ = run_concurrently(
            self.spark,
            lambda: self._choose_snapshots(incoming_df, batch_id),
            lambda: self.stock.add(
                incoming_df.filter(col("feed") == STOCK.name), batch_id
            ),
            lambda: self.quarantine.add(
                conform.union_malformed_rows(validated_df), batch_id
            ),
        )
        deltas_df = materialize(self._changes(incoming_df, selections_df, batch_id))
        partition_filter = build_partition_filter(deltas_df, "time_id")

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.filter(partition_filter).unionByName(
                deltas_df, allowMissingColumns=True
            )
            totals_df = aggregate_by_key(
                combined_df,
                FACT_KEY,
                "time_id",
                schemas.FACT_MEASURES,
                counts=["feed_rows"],
            )
            return totals_df.filter(col("feed_rows") > 0)

        self.fact.merge_once(
            f"batch-{batch_id}", apply_deltas, covering=partition_filter
        )

    def read(self) -> DataFrame:
        return self.fact.read().drop("feed_rows")

    def _choose_snapshots(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each week's selected snapshots, with 0/1 flags for selection ``before`` and ``after`` the batch."""

        def merge_chain_days(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(
                incoming_df.select(*existing_df.columns)
            )
            return combined_df.groupBy(*_CHAIN_DAY_FIELDS).agg(
                F.min("batch_id").alias("batch_id")
            )

        self.chain_days.merge_once(f"batch-{batch_id}", merge_chain_days)
        chain_days_df = self.chain_days.read()
        before_df = _select_snapshots(
            chain_days_df.filter(col("batch_id") < batch_id)
        ).withColumn("is_after", lit(False))
        grouped = before_df.union(
            _select_snapshots(chain_days_df).withColumn("is_after", lit(True))
        ).groupBy(*snapshots.SNAPSHOT_SELECTION_COLUMNS)
        return materialize(
            grouped.agg(
                count_if(~col("is_after")).alias("before"),
                count_if("is_after").alias("after"),
            )
        )

    def _changes(
        self, incoming_df: DataFrame, selections_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the batch's delta for each fact key. Superseded snapshots are retracted with negated amounts."""
        changed_dates = distinct_values(
            selections_df.filter(col("before") != col("after")), "snapshot_date"
        )
        is_prior_batch = col("batch_id") < batch_id
        history_df = self.stock.read_folders(
            set(map(get_week_start, changed_dates))
        ).filter(is_in_literals(col("day"), changed_dates) & is_prior_batch)
        stock_df = history_df.unionByName(
            incoming_df.filter(col("feed") == STOCK.name).select(*history_df.columns)
        )

        # Wrap the join key in a struct so that null chains match (null-safe join).
        join_key = F.struct("country", "chain", "day").alias("snapshot")
        lookup_df = selections_df.withColumnRenamed("snapshot_date", "day").select(
            join_key, "week_end", "before", "after"
        )
        stock_df = join_lookup(
            stock_df.select("*", join_key), lookup_df, ["snapshot"], "inner"
        )
        stock_df = stock_df.withColumn(
            "sign", col("after") - when(is_prior_batch, col("before")).otherwise(0)
        )
        sales_df = incoming_df.filter(col("feed") == SALES.name).withColumns(
            {"week_end": col("day"), "sign": lit(1)}
        )

        sign = col("sign")
        signed_df = sellout.drop_undefined_barcodes(
            sales_df.unionByName(stock_df, allowMissingColumns=True).filter(sign != 0)
        )
        signed_sums = [
            sum_measure(when(sign > 0, col(name)).otherwise(-col(name))).alias(name)
            for name in FEED_MEASURES
        ]
        keyed_df = sellout.with_fact_key(signed_df, self.lookups).filter(
            all_not_null(FACT_KEY)
        )
        return keyed_df.groupBy(*FACT_KEY).agg(
            *signed_sums, F.sum(sign).alias("feed_rows")
        )


def _screen_and_tag_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    validated_df = (
        conform.validate_feed(raw_df, feed)
        .withColumnRenamed(feed.period, "day")
        .drop("sub_chain", "week_start")
    )
    return validated_df.withColumns(
        {"feed": lit(feed.name), "monday": trunc("day", "week")}
    )


def _select_snapshots(chain_days_df: DataFrame) -> DataFrame:
    """Select snapshots from each chain's reported dates. Measure values do not affect the selection."""
    feed_dfs = [
        chain_days_df.filter(col("feed") == feed.name)
        .select("country", "chain", col("day").alias(feed.period))
        .withColumns({"feed_rows": lit(1), **zero_totals(feed.measures)})
        for feed in FEEDS
    ]
    return (
        snapshots.choose_snapshots(*feed_dfs)
        .select(*snapshots.SNAPSHOT_SELECTION_COLUMNS)
        .dropna(subset="snapshot_date")
    )
