"""Merge corrected versions of a table into earlier ones.

Flow measures are always overwritten. Level measures are overwritten unless the new value is zero.
Each level is merged independently, so a total is never recomputed from its components. Attributes
take the new value, falling back to the old one if it is null.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from shelfweek import schemas
from shelfweek.functions.keys import all_not_null, any_of
from shelfweek.functions.measures import (
    null_to_zero,
    merge_flow_measure,
    merge_stock_measure,
    sum_measure,
    sum_measures,
)
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.lanes import aggregate_by_key


@dataclass(frozen=True)
class MergeRules:
    """The key, measure and attribute columns used to restate a table."""

    key: Sequence[str]
    flows: Sequence[str]
    levels: Sequence[str]
    attributes: Sequence[str] = ()

    @property
    def measures(self) -> tuple[str, ...]:
        return (*self.flows, *self.levels)


FACT_RULES = MergeRules(schemas.FACT_KEY, schemas.FACT_FLOWS, schemas.FACT_LEVELS)
FACT_WITH_CURRENCY_RULES = replace(FACT_RULES, attributes=("currency_id",))
CHANNEL_REPORT_RULES = MergeRules(
    schemas.REPORT_KEY,
    schemas.SALES_MEASURES,
    schemas.REPORT_LEVELS,
    schemas.REPORT_ATTRIBUTES,
)


def keyless_rows(df: DataFrame, rules: MergeRules) -> DataFrame:
    """Return the rows that cannot be restated because a key column is null."""
    return df.filter(~all_not_null(rules.key))


def aggregate_version(
    df: DataFrame, rules: MergeRules, per: Sequence[str] = (), period: str | None = None
) -> DataFrame:
    """Aggregate a version by its key and any ``per`` columns, summing measures and taking each attribute's maximum.

    For a large stored version, pass the key's ``period`` column to shuffle only rows that may have duplicate keys.
    """
    keyed = df.filter(all_not_null(rules.key))
    if period:
        return aggregate_by_key(
            keyed, [*rules.key, *per], period, rules.measures, rules.attributes
        )
    attributes = [F.max(name).alias(name) for name in rules.attributes]
    return keyed.groupBy(*rules.key, *per).agg(
        *attributes, *sum_measures(rules.measures)
    )


def restate(
    old: DataFrame, new: DataFrame, rules: MergeRules, period: str | None = None
) -> DataFrame:
    """Upsert ``new`` into ``old``, giving one row per key. Both may have duplicate keys; see ``aggregate_version``."""
    old, new = (
        aggregate_version(version, rules, period=period) for version in (old, new)
    )
    return merge(old, new, rules).drop("origin", "is_changed")


def merge(old: DataFrame, new: DataFrame, rules: MergeRules) -> DataFrame:
    """Merge two versions that already have one row per key.

    ``origin`` indicates whether a key is in the ``old`` version, the ``new`` one or ``both``, and
    ``is_changed`` whether the merge updated an existing measure value.
    """
    merged_cols = {
        name: coalesce(_new_col(name), _old_col(name)) for name in rules.attributes
    }
    merged_cols |= {name: _restated(name, rules) for name in rules.measures}
    origin = (
        when(_new_col("present").isNull(), "old")
        .when(_old_col("present").isNull(), "new")
        .otherwise("both")
    )
    has_changes = any_of(merged_cols[name] != _old_col(name) for name in rules.measures)
    return _join_versions(old, new, rules, "full").select(
        *rules.key,
        origin.alias("origin"),
        ((origin == "both") & has_changes).alias("is_changed"),
        *[value.alias(name) for name, value in merged_cols.items()],
    )


def build_change_log(old: DataFrame, new: DataFrame, rules: MergeRules) -> DataFrame:
    """Return one row per matched key and measure that differs between versions, with the merge outcome."""
    matched = _join_versions(
        aggregate_version(old, rules), aggregate_version(new, rules), rules, "inner"
    )
    stack_args = [
        expr
        for name in rules.measures
        for expr in (lit(name), _old_col(name), _new_col(name))
    ]
    per_measure = stack(lit(len(rules.measures)), *stack_args).alias(
        "measure_name", "old_value", "new_value"
    )
    old_value = col("old_value")
    new_value = col("new_value")
    keep_old = col("measure_name").isin(*rules.levels) & (new_value == 0)
    return (
        matched.select(*rules.key, per_measure)
        .filter(old_value != new_value)
        .withColumns(
            {
                "difference": old_value - new_value,
                "final_value": when(keep_old, old_value).otherwise(new_value),
                "outcome": when(keep_old, "kept_old").otherwise("replaced"),
            }
        )
    )


def replay_deliveries(deliveries: DataFrame, rules: MergeRules) -> DataFrame:
    """Apply any number of deliveries in ``delivery_no`` order.

    Sequential restatement leaves each flow at its last value and each level at its last non-zero
    value, so a single aggregation gives the same result for any number of deliveries.
    """
    delivery_no = col("delivery_no")
    flows = [max_by(name, delivery_no).alias(name) for name in rules.flows]
    levels = [
        null_to_zero(max_by(name, when(col(name) != 0, delivery_no))).alias(name)
        for name in rules.levels
    ]
    per_delivery = aggregate_version(deliveries, rules, per=["delivery_no"])
    return per_delivery.groupBy(*rules.key).agg(
        F.max(delivery_no).alias("last_delivery_no"), *flows, *levels
    )


def build_version_history(deliveries: DataFrame, rules: MergeRules) -> DataFrame:
    """Build each key's SCD Type 2 history by delivery: ``valid_from`` is inclusive and ``valid_to`` exclusive."""
    versions = _compute_key_states(deliveries, rules).filter("is_changed")
    valid_to = lead("delivery_no").over(_delivery_window(rules))
    return versions.select(
        *rules.key,
        col("delivery_no").alias("valid_from"),
        valid_to.alias("valid_to"),
        *rules.measures,
    )


def compute_delivery_impact(
    deliveries: DataFrame,
    rules: MergeRules,
    per: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Count the keys that each delivery added, changed and confirmed, and sum its net change to ``measures``."""
    is_new = col("before").isNull()
    changes = [
        sum_measure(col(name) - null_to_zero(f"before.{name}")).alias(f"{name}_change")
        for name in measures
    ]
    return (
        _compute_key_states(deliveries, rules)
        .groupBy("delivery_no", *per)
        .agg(
            count_if(is_new).alias("added_keys"),
            count_if(~is_new & col("is_changed")).alias("changed_keys"),
            count_if(~col("is_changed")).alias("confirmed_keys"),
            *changes,
        )
    )


def attribute_conflicts(df: DataFrame, rules: MergeRules, version: str) -> DataFrame:
    """Return the attributes with conflicting values within a key and ``version``, compared as strings.

    An initial aggregation finds the few conflicting keys, so only their rows are unpivoted.
    """
    group_cols = [version, *rules.key]
    has_conflict = any_of(F.min(name) < F.max(name) for name in rules.attributes)
    conflict_flags = (
        df.filter(all_not_null(group_cols))
        .groupBy(*group_cols)
        .agg(has_conflict.alias("disagrees"))
    )
    string_cols = [col(name).cast("string").alias(name) for name in rules.attributes]
    return (
        join_lookup(df, conflict_flags.filter("disagrees"), group_cols, "left_semi")
        .unpivot(group_cols, string_cols, "attribute_name", "value")
        .filter(col("value").isNotNull())
        .distinct()
        .groupBy(*group_cols, "attribute_name")
        .agg(
            count("*").alias("distinct_values"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter(col("distinct_values") > 1)
    )


def _compute_key_states(deliveries: DataFrame, rules: MergeRules) -> DataFrame:
    """Return each key's measures after every delivery containing it, its prior state (``before``) and ``is_changed``.

    Duplicate keys are aggregated first, so the windows process at most one row per key and delivery.
    """
    delivery_window = _delivery_window(rules)
    running_window = delivery_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    levels = {
        name: null_to_zero(
            last(when(col(name) != 0, col(name)), ignorenulls=True).over(running_window)
        )
        for name in rules.levels
    }
    state = struct(*rules.measures)
    return (
        aggregate_version(deliveries, rules, per=["delivery_no"])
        .withColumns(levels)
        .withColumn("before", lag(state).over(delivery_window))
        .withColumn("is_changed", ~state.eqNullSafe(col("before")))
    )


def _delivery_window(rules: MergeRules) -> WindowSpec:
    return Window.partitionBy(*rules.key).orderBy("delivery_no")


def _join_versions(
    old: DataFrame, new: DataFrame, rules: MergeRules, how: str
) -> DataFrame:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        values = [
            col(name).alias(f"{prefix}_{name}")
            for name in (*rules.attributes, *rules.measures)
        ]
        return df.select(*rules.key, lit(True).alias(f"{prefix}_present"), *values)

    return prefix_columns(old, "old").join(
        prefix_columns(new, "new"), list(rules.key), how
    )


def _restated(name: str, rules: MergeRules) -> Column:
    merge_fn = merge_flow_measure if name in rules.flows else merge_stock_measure
    return merge_fn(_old_col(name), _new_col(name))


def _old_col(name: str) -> Column:
    return col(f"old_{name}")


def _new_col(name: str) -> Column:
    return col(f"new_{name}")
