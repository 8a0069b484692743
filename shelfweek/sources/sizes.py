"""DataFrame size estimates and heuristics that use the query plan without running a job."""

from pyspark.sql import DataFrame

SPLIT_BYTES = 128 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and assumes no rows are filtered out."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan scans a single source, with only filters and projections on top."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` across all cores, unless the input is large enough for one split per core.

    Spark splits a scan by file size, which leaves cores idle when each row later explodes into hundreds.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimate_size_bytes(df) < num_cores * SPLIT_BYTES
        else df
    )
