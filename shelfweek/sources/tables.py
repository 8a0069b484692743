"""Job output tables, stored as plain directories of Parquet or CSV files that any tool can read."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any, Self
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from shelfweek.functions.keys import is_in_literals
from shelfweek.sources.scratch import materialize
from shelfweek.sources.storage import Location, ManagedDirectory

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 64
_unsorted_writes: Counter[str] = Counter()
_unsorted_writes_lock = threading.Lock()


@dataclass(frozen=True)
class Table:
    """A file-based table with a declared schema and optional partition columns.

    ``rebalance`` shuffles by the partition columns before writing, splitting large partitions and
    coalescing small ones. Use it when each task would otherwise write a small file to every partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    rebalance: bool = False
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, partition_by: Sequence[str] = (), **kwargs: Any
    ) -> Self:
        """Define a table with a nullable version of the schema of ``rows``."""
        return cls(
            rows.sparkSession, path, rows.schema.toNullable(), partition_by, **kwargs
        )

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        if not self.exists():
            return self._no_rows()
        df = self.spark.read.load(
            self.path, self.file_format, self.schema, **self.options
        )
        return self._with_countries(df.select(*self.schema.names))

    def read_folders(self, partition_values: Iterable) -> DataFrame:
        """Read partitions by date or numeric value of the first partition column, without listing the others."""
        partition_dirs = [
            f"{self.path}/{self.partition_by[0]}={value}" for value in partition_values
        ]
        existing_dirs = [
            directory
            for directory in partition_dirs
            if Location(self.spark, directory).exists()
        ]
        if not existing_dirs:
            return self._no_rows()
        df = self.spark.read.load(
            existing_dirs,
            self.file_format,
            self.schema,
            basePath=self.path,
            **self.options,
        )
        return self._with_countries(df.select(*self.schema.names))

    def write(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._overwrite(rows, "static")

    @contextmanager
    def superseding(self) -> Iterator[Self]:
        """Yield a staging table to write to, and swap it in for this table when the block succeeds.

        The block may read this table, which is left unchanged on failure. The previous version is
        retained under ``<path>.versions``.
        """
        prefix = f"{self.path}.versions/{uuid.uuid4().hex}"
        yield replace(self, path=f"{prefix}-new")
        current, old, new = (
            Location(self.spark, path)
            for path in (self.path, f"{prefix}-old", f"{prefix}-new")
        )
        try:
            if current.exists():
                current.move_to(old)
            new.move_to(current)
        finally:
            if old.exists() and not current.exists():
                old.move_to(current)

    def divide(self) -> None:
        """Rewrite an unpartitioned table into its declared partition layout."""
        if any(
            name.endswith(f".{self.file_format}")
            for name in Location(self.spark, self.path).children()
        ):
            with self.superseding() as staging_table:
                staging_table.write(self.read())

    def replace_rows(
        self, rows: DataFrame, covering: Column, partition_filter: Column
    ) -> None:
        """Replace the rows matching ``covering``.

        The partitions matching ``partition_filter`` are rewritten in full, so they should be small.
        """
        if self.exists():
            unchanged_df = self.read().filter(
                partition_filter & ~covering.eqNullSafe(True)
            )
            rows = materialize(
                unchanged_df.unionByName(rows.select(*self.schema.names))
            )
        self.replace_partitions(rows, covering=partition_filter)

    def replace_partitions(
        self, rows: DataFrame, covering: Column | None = None
    ) -> None:
        """Dynamically overwrite the partitions present in ``rows``, leaving the others untouched.

        ``covering`` is a predicate on the partition columns that defines the scope of the overwrite.
        Matching partitions that receive no rows are truncated so they do not retain stale data.
        """
        previous_files = (
            self._one_file_per_partition(covering) if covering is not None else []
        )
        self._overwrite(rows, "dynamic")
        for file in previous_files:
            if Location(self.spark, file).exists():
                self._empty_partition(folder=file.rsplit("/", 1)[0])

    def _with_countries(self, rows: DataFrame) -> DataFrame:
        # Partition paths do not distinguish an empty string from null, and country is never null.
        return rows.fillna({"country": ""}) if "country" in self.partition_by else rows

    def _overwrite(self, rows: DataFrame, partition_mode: str) -> None:
        with _enable_concurrent_writers(rows.sparkSession):
            self._writer(rows).mode("overwrite").option(
                "partitionOverwriteMode", partition_mode
            ).save(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.select(*self.schema.names).to(self.schema)
        if self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        return (
            rows.write.format(self.file_format)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.schema
        ]
        return self.spark.range(1).limit(0).selectExpr(*null_exprs)

    def _one_file_per_partition(self, predicate: Column) -> list[str]:
        """Return one file per partition matching ``predicate``, using partition paths without opening any files."""
        input_files = Table.read(self).inputFiles() if self.exists() else []
        file_by_dir = {
            file.rsplit("/", 1)[0]: file for file in map(unquote, input_files)
        }
        if not file_by_dir:
            return []
        partitions = [
            {
                "file": file,
                **dict(
                    unquote(part).split("=", 1)
                    for part in path.split("/")[-len(self.partition_by) :]
                ),
            }
            for path, file in file_by_dir.items()
        ]
        cast_exprs = {
            name: nullif(name, lit(_NULL_PARTITION)).cast(self.schema[name].dataType)
            for name in self.partition_by
        }
        partitions_df = self.spark.createDataFrame(
            pa.Table.from_pylist(partitions)
        ).withColumns(cast_exprs)
        return [
            row.file
            for row in self._with_countries(partitions_df)
            .filter(predicate)
            .select("file")
            .collect()
        ]

    def _empty_partition(self, folder: str) -> None:
        empty_df = self._no_rows().drop(*self.partition_by)
        empty_df.write.save(folder, self.file_format, "overwrite", **self.options)


class MergeTable(Table):
    """A partitioned table that supports crash-safe read-modify-write updates.

    Overwriting partitions in place would lose data if the job failed between deleting the old
    files and moving in the new ones. A merge therefore stages its partitions next to the table and
    marks them pending before publishing them. While a merge is pending, ``read`` serves the
    staged partitions, and the next merge finishes publishing them. Assumes a single writer.
    """

    def read(self) -> DataFrame:
        df = super().read()
        for marker in self._pending():
            staged_df = self._staged(marker, self.schema)
            partitions_df = staged_df.select(*self.partition_by).distinct()
            df = staged_df.unionByName(
                df.join(partitions_df, list(self.partition_by), "left_anti")
            )
        return df

    def merge(
        self, change_id: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite partitions with the result of ``merge_fn(existing_df)`` and return the staged rows.

        The staged rows may have extra columns, such as each row's merge action. If an interrupted merge has
        the same ``change_id``, it is completed instead and its staged rows are returned.
        """
        interrupted_markers = [
            marker
            for marker in self._pending()
            if _parse_change_id(marker) == change_id
        ]
        self._complete_pending()
        merged_df = merge_fn(self.read())
        if interrupted_markers:
            return self._staged(interrupted_markers[0], merged_df.schema)
        marker, staging_dir = self._stage(change_id, merged_df)
        self._publish(marker)
        staging_dir.remove_at_exit()
        return self._staged(marker, merged_df.schema)

    def merge_once(
        self,
        change_id: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        covering: Column | None = None,
    ) -> None:
        """Merge unless ``change_id`` has already been applied. See ``replace_partitions`` for ``covering``."""
        for marker in self._pending():
            self._publish(
                marker, covering if _parse_change_id(marker) == change_id else None
            )
        if self._marker("done", change_id).exists():
            return
        marker, staging_dir = self._stage(change_id, merge_fn(self.read()))
        self._publish(marker, covering)
        staging_dir.remove()

    def is_created(self) -> bool:
        """Return whether the table exists and its initial write is complete."""
        started = self._marker("created", "started")
        finished = self._marker("created", "finished")
        return finished.exists() or (self.exists() and not started.exists())

    def create_once(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` unless it already exists. An incomplete initial write is redone."""
        if self.is_created():
            return
        self._marker("created", "started").touch()
        self.write(rows)
        self._marker("created", "finished").touch()

    def _stage(self, change_id: str, rows: DataFrame) -> tuple[str, ManagedDirectory]:
        marker = f"{change_id}@{uuid.uuid4().hex}"
        staging_dir = ManagedDirectory(self.spark, f"{self.path}.merges/rows/{marker}")
        rows.write.mode("append").parquet(staging_dir.path)
        self._marker("pending", marker).touch()
        return marker, staging_dir

    def _publish(self, marker: str, covering: Column | None = None) -> None:
        self.replace_partitions(self._staged(marker, self.schema), covering)
        done_marker = self._marker("done", _parse_change_id(marker))
        self._marker("pending", marker).move_to(
            self._marker("done", marker) if done_marker.exists() else done_marker
        )

    def _complete_pending(self) -> None:
        for marker in self._pending():
            self._publish(marker)

    def _pending(self) -> list[str]:
        return Location(self.spark, f"{self.path}.merges/pending").children()

    def _staged(self, marker: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.path}.merges/rows/{marker}"
        )

    def _marker(self, state: str, name: str) -> Location:
        return Location(self.spark, f"{self.path}.merges/{state}/{name}")


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per partition, avoiding a sort and spill before the write.

    The config is session-wide, so it is restored only when the last concurrent write finishes.
    A user-configured value is never overridden.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _unsorted_writes_lock:
        owns_conf = (
            session_id in _unsorted_writes
            or spark.conf.get(_MAX_WRITERS_CONF, None) is None
        )
        if owns_conf:
            spark.conf.set(_MAX_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
            _unsorted_writes[session_id] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _unsorted_writes_lock:
                _unsorted_writes[session_id] -= 1
                if not _unsorted_writes[session_id]:
                    del _unsorted_writes[session_id]
                    spark.conf.unset(_MAX_WRITERS_CONF)


def _parse_change_id(marker: str) -> str:
    return marker.rsplit("@", 1)[0]


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect a partition column's distinct values to the driver. The result is bounded by the partition count."""
    return [value for (value,) in rows.select(column).distinct().collect()]


def build_partition_filter(rows: DataFrame, column: str) -> Column:
    """Return a predicate that prunes a table to the partitions present in ``rows``."""
    return is_in_literals(col(column), distinct_values(rows, column))


def save(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = False,
) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and read it back."""
    table = Table.like(rows, path, partition_by, rebalance=rebalance)
    table.write(rows)
    return table.read()
