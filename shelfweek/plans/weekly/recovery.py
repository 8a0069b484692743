"""Recover rejected rows into the fact table once their store IDs are available."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfweek.concurrency import run_concurrently
from shelfweek.functions.keys import all_not_null
from shelfweek.operators import sellout
from shelfweek.operators.dimensions import FactLookups
from shelfweek.operators.lanes import aggregate_by_key
from shelfweek.schemas import FACT_KEY, FACT_MEASURES
from shelfweek.sources.scratch import materialize
from shelfweek.sources.storage import MarkerStore
from shelfweek.sources.tables import Table, build_partition_filter, save


class RejectRecovery:
    """Updates a fact table and its rejects table together. Both are partitioned by week.

    The new partitions of both tables are staged next to the rejects table and recorded as a plan
    before either table is modified. Applying a plan is idempotent, so an interrupted run
    is completed by the next one. Assumes a single writer.
    """

    def __init__(self, fact: Table, rejects: Table):
        self._spark = fact.spark
        self._fact = fact
        self._rejects = rejects
        self._folder = f"{rejects.path}.recoveries"
        self._planned, self._applied = (
            MarkerStore(self._spark, f"{self._folder}/{name}")
            for name in ("planned", "applied")
        )

    def run(self, lookups: FactLookups) -> DataFrame:
        """Recover rejects missing only a store ID, and return the fact rows changed by the latest recovery."""
        self._apply_plans()
        enriched = sellout.with_fact_key(self._rejects.read(), lookups)
        is_recovered = col("reason").eqNullSafe("no_store") & all_not_null(FACT_KEY)
        recovered = materialize(
            enriched.filter(is_recovered).hint("rebalance", "time_id")
        )
        fact_weeks = _merge_recovered_rows(
            self._fact.read().filter(build_partition_filter(recovered, "time_id")),
            recovered,
        )
        if not recovered.isEmpty():
            plan_id = str(len(self._planned.items()) + 1)
            reject_weeks = enriched.filter(
                build_partition_filter(recovered, "week_end")
            ).withColumn("is_recovered", is_recovered)
            run_concurrently(
                self._spark,
                lambda: save(fact_weeks, f"{self._folder}/{plan_id}/fact"),
                lambda: save(
                    reject_weeks.hint("rebalance", "week_end"),
                    f"{self._folder}/{plan_id}/rejects",
                ),
            )
            self._planned.add(plan_id)
            self._apply_plans()
        if plan_ids := self._planned.items():
            fact_weeks = self._planned_rows(max(plan_ids, key=int), "fact")
        return fact_weeks.filter(col("recovered_rows") > 0)

    def _apply_plans(self) -> None:
        for plan_id in self._planned.items() - self._applied.items():
            self._fact.replace_partitions(self._planned_rows(plan_id, "fact"))
            rejects = self._planned_rows(plan_id, "rejects")
            self._rejects.replace_partitions(
                rejects.filter(~col("is_recovered")),
                build_partition_filter(rejects, "week_end"),
            )
            self._applied.add(plan_id)

    def _planned_rows(self, plan_id: str, table_name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{plan_id}/{table_name}")


def _merge_recovered_rows(fact: DataFrame, recovered: DataFrame) -> DataFrame:
    combined = fact.unionByName(recovered, allowMissingColumns=True)
    count_conditions = {
        "recovered_rows": col("reason").isNotNull(),
        "stored_rows": col("reason").isNull(),
    }
    flagged = combined.withColumns(
        {name: condition.cast("int") for name, condition in count_conditions.items()}
    )
    aggregated = aggregate_by_key(
        flagged, FACT_KEY, "time_id", FACT_MEASURES, counts=list(count_conditions)
    )
    outcome = when(col("stored_rows") > 0, "added").otherwise("inserted")
    return aggregated.select(
        *FACT_KEY, "recovered_rows", outcome.alias("outcome"), *FACT_MEASURES
    )
