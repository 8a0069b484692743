"""Intermediate tables and default output directories, stored in the cluster's shared directory."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfweek.sources.storage import ManagedDirectory

logger = logging.getLogger(__name__)

_scratch_dir: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors: the session's ``spark.checkpoint.dir``.

    A checkpoint directory is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfweek-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir``, defaulting to a unique path under the shared directory."""
    resolved_dir = out_dir.rstrip("/") if out_dir else _new_path(spark, job_name)
    logger.info("%s writes its tables to %s", job_name, resolved_dir)
    return resolved_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning, and has a known
    rather than estimated size. It is deleted when the enclosing ``scratch_scope`` exits or,
    if there is none, when the application exits.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory with the same lifetime as a ``materialize`` table."""
    parent_path = _scratch_dir.get()
    if parent_path is None:
        directory = ManagedDirectory(spark, _new_path(spark, "scratch"))
        directory.remove_at_exit()
        parent_path = directory.path
    return f"{parent_path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    directory = ManagedDirectory(spark, _new_path(spark, "scratch"))
    token = _scratch_dir.set(directory.path)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        directory.remove()


def _new_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark)}/shelfweek/{prefix}-{uuid.uuid4().hex}"
