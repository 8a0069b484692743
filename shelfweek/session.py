"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache holds only 100 classes, so repeated loads and micro-batches would recompile theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs or files to its session, so isolated class loaders are unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(
    app_name: str = "shelfweek", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )
