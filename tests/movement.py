"""Helpers for counting the rows with measure (decimal) columns that a job shuffles when writing its tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pytest
from pyspark.sql import DataFrame, SparkSession


@dataclass
class WriteMetrics:
    """The physical plan of each write and the number of rows with decimal columns that it shuffled."""

    plans: list[str] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)


@contextmanager
def capture_writes(spark: SparkSession) -> Iterator[WriteMetrics]:
    """Record every DataFrame write inside the context. Each query runs one extra time to collect its metrics."""
    metrics = WriteMetrics()
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def instrumented_write(df: DataFrame):
        probe_df = df.select("*")
        metrics.plans.append(probe_df._jdf.queryExecution().executedPlan().toString())
        metrics.shuffled.append(count_shuffled_rows(probe_df))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(instrumented_write))
        yield metrics


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and count the rows written by shuffles that include a decimal column."""
    df.collect()
    return _count_shuffled_rows_in_plan(df._jdf.queryExecution().executedPlan())


def _count_shuffled_rows_in_plan(node) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _count_shuffled_rows_in_plan(node.executedPlan())
    if name.endswith("QueryStage"):
        return _count_shuffled_rows_in_plan(node.plan())
    is_decimal_shuffle = (
        name == "Exchange" and "decimal" in node.schema().catalogString()
    )
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if is_decimal_shuffle
        else 0
    )
    children = node.children()
    return records_written + sum(
        _count_shuffled_rows_in_plan(children.apply(i)) for i in range(children.size())
    )
