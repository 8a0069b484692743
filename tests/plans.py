"""Helpers for controlling and inspecting the physical plan of a DataFrame."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

# Disable broadcast joins and shuffle partition coalescing to get the plans that large tables would produce.
NO_BROADCAST_CONF = {
    "spark.shelfweek.broadcastLimitBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_operators(df: DataFrame, operator: str) -> int:
    """Count the occurrences of ``operator`` in a physical plan that has not been executed yet."""
    return sum(
        line.partition(") ")[2].strip() == operator
        for line in explain_plan(df).splitlines()
    )
