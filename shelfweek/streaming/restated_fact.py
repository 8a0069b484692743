"""Incrementally restate the fact table as re-deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, max_by, when

from shelfweek.functions.keys import is_in_literals, any_of
from shelfweek.functions.measures import merge_stock_measure
from shelfweek.operators import restate
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.lanes import (
    BUCKET_COLUMN,
    repartition_into_buckets,
    get_period_sizes,
    split_by_keys,
)
from shelfweek.schemas import (
    FACT_SCHEMA,
    FACT_FLOWS,
    FACT_KEY,
    FACT_LEVELS,
    FACT_MEASURES,
    INT,
    struct,
    types_of,
)
from shelfweek.sources.scratch import materialize
from shelfweek.sources.tables import MergeTable, distinct_values
from shelfweek.streaming.maintainer import Journal, Maintainer

_LEVELS_SCHEMA = struct(**types_of(FACT_SCHEMA, FACT_LEVELS))
_RESTATED_SCHEMA = struct(
    **types_of(FACT_SCHEMA, FACT_KEY),
    last_delivery_no=INT,
    **types_of(FACT_SCHEMA, FACT_MEASURES),
    delivered_levels=_LEVELS_SCHEMA,
    earlier_levels=_LEVELS_SCHEMA,
)


class RestatedFactMaintainer(Maintainer):
    """Upserts each batch into the fact table, using only the batch and the existing rows for its keys.

    A delivery can span batches, and its parts must be summed before the restatement rules apply: two stock
    rows that net to zero preserve the previous stock. Each key therefore also stores the stock levels received
    so far in its latest delivery, and the levels in effect before it. The delivery journal is read only for
    weeks with an out-of-order row, i.e. one that arrives after a later delivery for the same key.

    ``delivered_levels`` is null when it equals the row's own levels; ``earlier_levels`` is null when there were none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fact = MergeTable(spark, f"{folder}/fact", _RESTATED_SCHEMA, ["time_id"])
        delivery_schema = struct(delivery_no=INT, **types_of(FACT_SCHEMA))
        self.deliveries = Journal(
            spark, f"{folder}/deliveries", delivery_schema, ["time_id"], rebalance=False
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            restate.aggregate_version(
                batch_df, restate.FACT_RULES, per=["delivery_no"], period="time_id"
            )
        )
        self.deliveries.add(updates_df, batch_id)
        self.fact.merge_once(
            f"batch-{batch_id}", lambda df: self._upserted(df, updates_df, batch_id)
        )

    def read(self) -> DataFrame:
        return self.fact.read().drop("delivered_levels", "earlier_levels")

    def _upserted(
        self, existing_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the updated partitions for the batch's weeks. Rows that need no merge are copied without a shuffle."""
        has_one_delivery = F.min("delivery_no") == F.max("delivery_no")
        weeks = dict(updates_df.groupBy("time_id").agg(has_one_delivery).collect())
        existing_df = existing_df.filter(is_in_literals(col("time_id"), weeks))
        matched_df, unchanged_df = split_by_keys(
            existing_df, updates_df, FACT_KEY, "time_id", len(weeks)
        )
        matched_weeks = set(distinct_values(matched_df, "time_id"))
        is_insert_only = is_in_literals(
            col("time_id"), {week for week in weeks if weeks[week]} - matched_weeks
        )
        inserts_df = updates_df.filter(is_insert_only).withColumnRenamed(
            "delivery_no", "last_delivery_no"
        )
        passthrough_df = unchanged_df.unionByName(inserts_df, allowMissingColumns=True)
        if not matched_weeks and all(weeks.values()):
            return passthrough_df
        return passthrough_df.unionByName(
            self._restated(matched_df, updates_df.filter(~is_insert_only), batch_id)
        )

    def _restated(
        self, existing_df: DataFrame, updates_df: DataFrame, batch_id: int
    ) -> DataFrame:
        keys_df = updates_df.select(*FACT_KEY, "delivery_no")
        out_of_order_df = join_lookup(existing_df, keys_df, FACT_KEY, "inner").filter(
            col("delivery_no") < col("last_delivery_no")
        )
        replay_weeks = distinct_values(out_of_order_df, "time_id")

        journal_df = (
            self.deliveries.read_folders(replay_weeks)
            .filter(col("batch_id") < batch_id)
            .drop("batch_id")
        )
        needs_replay = is_in_literals(col("time_id"), replay_weeks)
        retained_df = existing_df.filter(~needs_replay).unionByName(
            join_lookup(
                existing_df.filter(needs_replay), keys_df, FACT_KEY, "left_anti"
            )
        )
        history_df = _to_deliveries(retained_df).unionByName(
            join_lookup(journal_df, keys_df, FACT_KEY, "left_semi")
        )
        return _merge_deliveries(history_df.unionByName(updates_df))


def _to_deliveries(existing_df: DataFrame) -> DataFrame:
    """Expand each stored row into one or two deliveries that are equivalent to its full delivery history."""
    last_delivery_no = col("last_delivery_no")
    previous = F.struct(
        (last_delivery_no - 1).alias("delivery_no"),
        *FACT_FLOWS,
        *[f"earlier_levels.{name}" for name in FACT_LEVELS],
    )
    delivered_levels = [
        coalesce(f"delivered_levels.{name}", name).alias(name) for name in FACT_LEVELS
    ]
    latest = F.struct(
        last_delivery_no.alias("delivery_no"), *FACT_FLOWS, *delivered_levels
    )
    versions = when(col("earlier_levels").isNull(), array(latest)).otherwise(
        array(previous, latest)
    )
    return existing_df.select(*FACT_KEY, inline(versions))


def _merge_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Merge deliveries into one restated row per key."""
    version = col("delivery_no")
    latest_version = col("last_delivery_no")
    prior_levels = [
        max_by(
            name, when((version < latest_version) & (col(name) != 0), version)
        ).alias(name)
        for name in FACT_LEVELS
    ]
    levels = {
        name: merge_stock_measure(col("earlier_levels")[name], col(name))
        for name in FACT_LEVELS
    }
    state_columns = {
        "delivered_levels": when(
            any_of(levels[name] != col(name) for name in FACT_LEVELS),
            F.struct(*FACT_LEVELS),
        ),
        "earlier_levels": when(
            any_of(col("earlier_levels")[name].isNotNull() for name in FACT_LEVELS),
            col("earlier_levels"),
        ),
    }
    bucketed_df = repartition_into_buckets(
        deliveries_df, FACT_KEY, "time_id", get_period_sizes(deliveries_df, "time_id")
    )
    return (
        restate.aggregate_version(
            bucketed_df, restate.FACT_RULES, per=["delivery_no", BUCKET_COLUMN]
        )
        .withColumn(
            "last_delivery_no",
            F.max(version).over(Window.partitionBy(*FACT_KEY, BUCKET_COLUMN)),
        )
        .groupBy(*FACT_KEY, BUCKET_COLUMN, latest_version)
        .agg(
            *[max_by(name, version).alias(name) for name in FACT_MEASURES],
            F.struct(*prior_levels).alias("earlier_levels"),
        )
        .select(
            *FACT_KEY,
            latest_version,
            *FACT_FLOWS,
            *[expr.alias(name) for name, expr in (levels | state_columns).items()],
        )
    )
