"""Tests for reading dimensions over JDBC. They use Spark's bundled in-memory Derby, so no server is needed."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from shelfweek.plans.feeds.jobs import import_database_table
from shelfweek.schemas import STORE_MASTER_SCHEMA
from shelfweek.sources.databases import JdbcSource
from tests.builders import make_df, make_store_master_row, collect_sorted_rows
from tests.plans import explain_plan

COUNTRY = "Côte d'Or"


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    rows = [
        make_store_master_row(store_id, f"{store_id:03d}", country=COUNTRY)
        for store_id in range(20)
    ]
    rows += [
        make_store_master_row(None, "no ID", country=COUNTRY),
        make_store_master_row(99, "elsewhere"),
    ]
    writer = (
        make_df(spark, "store_master", rows)
        .toDF(*map(str.upper, STORE_MASTER_SCHEMA.names))
        .write
    )
    writer.option(
        "createTableColumnTypes", "COUNTRY VARCHAR(20), STORE_CODE VARCHAR(20)"
    ).jdbc(jdbc_url, "stores")
    return jdbc_url


def test_jdbc_read_is_partitioned_and_pushes_down_country_filter(spark, url):
    stores_df = JdbcSource(url).read(
        spark,
        "stores",
        STORE_MASTER_SCHEMA,
        [COUNTRY],
        split_by="store_id",
        connections=4,
    )
    assert collect_sorted_rows(stores_df, "store_id") == [
        (store_id,) for store_id in (*range(20), None)
    ]
    assert "numPartitions=4" in explain_plan(stores_df)
    assert f"EqualTo(COUNTRY,{COUNTRY})" in explain_plan(stores_df)


def test_import_writes_to_data_dir_and_fails_if_table_exists(spark, url, tmp_path):
    imported_df = import_database_table(
        spark, str(tmp_path), "store_master", url, "stores", countries=["North"]
    )
    assert collect_sorted_rows(imported_df) == [(99, "North", 7, "elsewhere")]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        import_database_table(spark, str(tmp_path), "store_master", url, "stores")
