"""In-place upserts into the stored fact table, which is partitioned by week."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfweek import schemas
from shelfweek.functions.keys import is_in_literals
from shelfweek.operators import restate
from shelfweek.operators.lanes import split_by_keys
from shelfweek.sources.inputs import read_delivery
from shelfweek.sources.tables import MergeTable, distinct_values


@dataclass(frozen=True)
class MergeResult:
    """The fact table after a merge: the rewritten weeks, as returned by ``restate.merge``, and the unaffected weeks."""

    merged_weeks: DataFrame
    other_weeks: DataFrame

    def all_rows(self) -> DataFrame:
        unchanged_df = self.other_weeks.withColumns(
            {"origin": lit("old"), "is_changed": lit(False)}
        )
        return self.merged_weeks.unionByName(unchanged_df)


def open_stored_fact(spark: SparkSession, data_dir: str, output_dir: str) -> MergeTable:
    """Open the ``stored_fact`` table in ``output_dir``, initializing it from delivery 0 if it does not exist."""
    table = MergeTable(
        spark, f"{output_dir}/stored_fact", schemas.FACT_SCHEMA, ["time_id"]
    )
    if not table.is_created():
        table.create_once(
            restate.aggregate_version(
                read_delivery(spark, data_dir, 0), restate.FACT_RULES, period="time_id"
            )
        )
    return table


def upsert_weeks(
    table: MergeTable, updates_df: DataFrame, change_id: str
) -> MergeResult:
    """Upsert ``updates_df``, which must have one row per key. Only the affected week partitions are read and written."""
    week_ids = distinct_values(updates_df, "time_id")
    is_affected_week = is_in_literals(col("time_id"), week_ids)

    def apply_updates(stored_df: DataFrame) -> DataFrame:
        affected_df, unaffected_df = split_by_keys(
            stored_df.filter(is_affected_week),
            updates_df,
            schemas.FACT_KEY,
            "time_id",
            len(week_ids),
        )
        merged_df = restate.merge(affected_df, updates_df, restate.FACT_RULES).hint(
            "rebalance", "time_id"
        )
        # Spark optimizes away a join with an empty relation, so the unaffected rows are not shuffled.
        return merged_df.unionByName(
            restate.merge(unaffected_df, updates_df.limit(0), restate.FACT_RULES)
        )

    merged_weeks_df = table.merge(change_id, apply_updates)
    return MergeResult(merged_weeks_df, table.read().filter(~is_affected_week))
