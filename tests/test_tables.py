"""Tests for table writes, recovery from interrupted merges, and scratch storage."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfweek.concurrency import run_concurrently
from shelfweek.schemas import INT, TEXT, struct
from shelfweek.sources import scratch
from shelfweek.sources.storage import Location, ManagedDirectory
from shelfweek.sources.tables import MergeTable, Table
from tests.builders import list_data_files, collect_sorted_rows, read_table_rows
from tests.faults import inject_failure

SCHEMA = struct(country=TEXT, value=INT)


def values(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def add_one_to_north(rows):
    return rows.filter("country = 'North'").withColumn("value", col("value") + 1)


@pytest.fixture
def merge_table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "table"), SCHEMA, ["country"])
    table.create_once(values(spark, ("North", 1), ("South", 1)))
    return table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path / "table"), SCHEMA).read()
    assert (df.dtypes, df.count()) == ([("country", "string"), ("value", "int")], 0)


def test_replace_partitions_clears_matching_partitions_without_new_rows(
    spark, tmp_path
):
    special_char_country = "Altúria/Sur 100%+"
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["country"])
    table.write(
        values(spark, ("North", 1), (special_char_country, 1), ("", 1), ("007", 1))
    )
    table.replace_partitions(
        values(spark, ("North", 2)),
        covering=col("country").isin("North", special_char_country),
    )
    assert collect_sorted_rows(table.read()) == [("", 1), ("007", 1), ("North", 2)]


def test_interrupted_merge_with_missing_partition_stays_readable_and_completes_on_retry(
    spark, tmp_path, merge_table
):
    with inject_failure(MergeTable, "replace_partitions"):
        merge_table.merge_once("first", add_one_to_north)
    shutil.rmtree(tmp_path / "table/country=North")
    assert collect_sorted_rows(merge_table.read()) == [("North", 2), ("South", 1)]

    merge_table.merge_once("first", add_one_to_north)
    assert read_table_rows(spark, tmp_path / "table", "country", "value") == [
        ("North", 2),
        ("South", 1),
    ]


@pytest.mark.parametrize("step", ["touch", "move_to"])
def test_merge_once_is_idempotent_regardless_of_failure_point(merge_table, step):
    with inject_failure(Location, step):
        merge_table.merge_once("first", add_one_to_north)
    for change_id in ("first", "first", "second"):
        merge_table.merge_once(change_id, add_one_to_north)
    assert collect_sorted_rows(merge_table.read()) == [("North", 3), ("South", 1)]


def test_create_once_recreates_table_only_if_incomplete(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "table"), SCHEMA, ["country"])
    with inject_failure(
        Location, "touch", when=lambda marker: marker.uri().endswith("finished")
    ):
        table.create_once(values(spark, ("South", 0)))
    table.create_once(values(spark, ("North", 1)))
    table.create_once(values(spark, ("North", 2)))
    assert collect_sorted_rows(table.read()) == [("North", 1)]


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        [df] = run_concurrently(spark, lambda: scratch.materialize(spark.range(3)))
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert df.count() == 3
    shared_dir = Path(scratch.get_shared_dir(spark).removeprefix("file:"))
    assert all(file.is_relative_to(shared_dir) and not file.exists() for file in files)


def test_shared_dir_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(spark)


def test_managed_directory_rejects_existing_path(spark, tmp_path, merge_table):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, merge_table.path)
    assert list_data_files(tmp_path / "table")


def test_concurrent_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext

    def run_with_label(label):
        sc.setLocalProperty("label", label)
        spark.range(10).count()
        return sc.getLocalProperty("owner"), sc.getLocalProperty("label")

    sc.setLocalProperty("owner", "test")
    assert run_concurrently(
        spark, lambda: run_with_label("a"), lambda: run_with_label("b")
    ) == [("test", "a"), ("test", "b")]
    sc.setLocalProperty("owner", None)
