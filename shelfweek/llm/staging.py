"""Staging tables and training samples for the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from shelfweek.llm.expressions import uniform_hash
from shelfweek.sources.scratch import materialize, scratch_scope
from shelfweek.sources.sizes import is_plain_scan

# Neither setting affects query results, so both are safe for other jobs sharing the session.
STEP_SETTINGS = {
    # Each step is materialized, so its shuffle files can be deleted immediately instead of accumulating until GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Temporarily apply ``STEP_SETTINGS`` and, on exit, drop the tables created by ``materialize``.

    Yields a function that materializes the final result in the enclosing scope, so it survives the cleanup.
    """
    outer_context = copy_context()
    original_conf = {name: spark.conf.get(name) for name in STEP_SETTINGS}
    try:
        for name, value in STEP_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope(spark):
            yield lambda df: outer_context.run(materialize, df)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize_if_derived(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is a plain scan, so row order is stable across passes and task retries."""
    return df if is_plain_scan(df) else materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``limit`` labelled documents, sampled by ID hash.

    Labels with a null ID or a value other than 0 or 1 are ignored. Duplicate IDs are resolved
    by taking the maximum label and the minimum text.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    doc_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    # Downsample first so that merging the per-task top rows stays cheap regardless of the number of tasks.
    candidates = doc_labels.filter(
        uniform_hash("doc_id") * doc_labels.count() < 2 * limit
    )
    sampled_labels = candidates.orderBy(uniform_hash("doc_id"), "doc_id").limit(limit)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
