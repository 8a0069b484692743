"""Test restatement rules and upserts into a stored table."""

from functools import reduce

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from shelfweek.layouts import REPORT_SHEET
from shelfweek.operators import joins, restate
from shelfweek.plans.restatement import jobs
from shelfweek.plans.weekly.jobs import export_warehouse_layout
from shelfweek.sources.storage import Location
from shelfweek.sources.tables import MergeTable
from tests.builders import (
    make_arrow_table,
    list_data_files,
    make_delivery_row,
    make_df,
    make_listing_row,
    make_product_row,
    collect_sorted_rows,
    make_sales_row,
    read_table_rows,
    time_id,
    nth_week_end,
    write_tables,
)
from tests.faults import inject_failure

RULES = restate.MergeRules(
    key=("product_id",), flows=("sold_units",), levels=("store_units",)
)
VALUES = st.sampled_from([None, 0, 1, -1, 5])
DELIVERIES = st.lists(
    st.builds(
        make_delivery_row,
        st.integers(0, 2),
        product_id=st.sampled_from([None, *range(12)]),
        sold_units=VALUES,
        store_units=VALUES,
    ),
    min_size=30,
    max_size=60,
)


def make_report_row(edition: str, **overrides) -> dict:
    default_key = {
        "report_year": 2021,
        "report_week": 3,
        "channel": "Retail",
        "group_name": "Group A",
        "barcode": "78",
    }
    return {"edition": edition, **default_key, **overrides}


def test_restate_always_applies_new_sales_and_only_nonzero_new_stock(spark, tmp_path):
    old_version = {product_id: [(5, 9)] for product_id in (1, 2, 3, 5, 6, 7, None)}
    new_version = {
        1: [(7, 4)],
        2: [(0, 0)],
        4: [(3, 0)],
        5: [(None, None)],
        6: [(1, 2), (2, -2)],
        7: [(-1, -3)],
    }
    rows = [
        make_delivery_row(
            delivery_no,
            product_id=product_id,
            sold_units=sold_units,
            store_units=store_units,
        )
        for delivery_no, version in enumerate((old_version, new_version))
        for product_id, measures in version.items()
        for sold_units, store_units in measures
    ]
    result_df = jobs.restate_fact(
        spark, write_tables(tmp_path, fact_versions=rows), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        result_df, "product_id", "sold_units", "store_units"
    ) == [
        (1, 7, 4),
        (2, 0, 9),
        (3, 5, 9),
        (4, 3, 0),
        (5, 0, 9),
        (6, 3, 9),
        (7, -1, -3),
    ]
    assert read_table_rows(
        spark, tmp_path / "out/keyless_rows", "version", "sold_units"
    ) == [("old", 5)]


def test_restate_accepts_custom_tables_and_matches_composite_keys_by_column(
    spark, tmp_path
):
    versions = {
        "old": make_delivery_row(product_id=1, store_id=23, sold_units=1),
        "new": make_delivery_row(product_id=12, store_id=3, sold_units=2),
    }
    for name, row in versions.items():
        pq.write_table(make_arrow_table("fact_versions", [row]), tmp_path / name)
    result_df = jobs.restate_fact(
        spark,
        str(tmp_path),
        old_table=str(tmp_path / "old"),
        new_table=str(tmp_path / "new"),
    )
    assert collect_sorted_rows(result_df, "product_id", "store_id", "sold_units") == [
        (1, 23, 1),
        (12, 3, 2),
    ]


@settings(max_examples=4, deadline=None, derandomize=True)
@given(DELIVERIES)
def test_replay_matches_sequential_restatement_and_redelivery_is_idempotent(
    spark, rows
):
    deliveries_df = make_df(spark, "fact_versions", rows)
    version_dfs = [
        deliveries_df.filter(f"delivery_no = {delivery_no}")
        for delivery_no in (0, 1, 2, 2)
    ]
    sequential_rows = collect_sorted_rows(
        reduce(
            lambda old_df, new_df: restate.restate(old_df, new_df, RULES), version_dfs
        )
    )

    assert (
        collect_sorted_rows(
            restate.replay_deliveries(deliveries_df, RULES).drop("last_delivery_no")
        )
        == sequential_rows
    )
    current_df = restate.build_version_history(deliveries_df, RULES).filter(
        "valid_to IS NULL"
    )
    assert (
        collect_sorted_rows(current_df.drop("valid_from", "valid_to"))
        == sequential_rows
    )
    assert {row[0] for row in sequential_rows} == {
        row["product_id"] for row in rows
    } - {None}


def test_replay_stops_at_specified_delivery(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        fact_versions=[
            make_delivery_row(delivery_no, sold_units=10 + delivery_no)
            for delivery_no in range(3)
        ],
    )
    replayed_df = jobs.replay_fact_deliveries(spark, data_dir, last_delivery=1)
    assert collect_sorted_rows(replayed_df, "last_delivery_no", "sold_units") == [
        (1, 11)
    ]


def test_upsert_rewrites_only_affected_partitions_and_recovers_after_failure(
    spark, tmp_path
):
    rows = [
        make_delivery_row(0, week_end, sold_units=5, total_units=9)
        for week_end in (nth_week_end(0), nth_week_end(1))
    ]
    rows += [
        make_delivery_row(1, nth_week_end(1), sold_units=6),
        make_delivery_row(1, nth_week_end(1), product_id=2, sold_units=1),
    ]
    data_dir = write_tables(tmp_path, fact_versions=rows)
    out_dir = tmp_path / "out"
    with inject_failure(MergeTable, "replace_partitions"):
        jobs.upsert_fact_table(spark, data_dir, str(out_dir))
    unaffected_files = list_data_files(
        out_dir / f"stored_fact/time_id={time_id(nth_week_end(0))}"
    )

    for expected_counts in ((1, 1), (0, 0)):
        report_df = jobs.upsert_fact_table(spark, data_dir, str(out_dir))
        assert collect_sorted_rows(
            report_df, "fact_rows", "sold_units", "total_units"
        ) == [(1, 5, 9), (2, 7, 9)]
        assert collect_sorted_rows(report_df, "inserted", "updated") == [
            (0, 0),
            expected_counts,
        ]
    assert (
        list_data_files(out_dir / f"stored_fact/time_id={time_id(nth_week_end(0))}")
        == unaffected_files
        != set()
    )


def test_currency_conflicts_within_delivery_are_reported(spark, tmp_path):
    rows = [
        make_delivery_row(0, currency_id=1),
        make_delivery_row(0, currency_id=2),
        make_delivery_row(1),
    ]
    result_df = jobs.restate_fact_currency(
        spark, write_tables(tmp_path, fact_versions=rows), str(tmp_path / "out")
    )
    assert collect_sorted_rows(result_df, "currency_id") == [(2,)]
    assert read_table_rows(
        spark, tmp_path / "out/currency_conflicts", "delivery_no", "distinct_values"
    ) == [(0, 2)]


def test_report_restatement_preserves_attributes_and_records_null_keys_and_conflicts(
    spark, tmp_path
):
    rows = [
        make_report_row(
            "old", barcode="0078", brand="Old", product_name="Soap", stock_units=4
        ),
        make_report_row("new", barcode="78.0", brand="New", sold_units=1),
        make_report_row("new", brand="NEW", sold_units=2),
        make_report_row("new", channel=None, sold_units=8),
    ]
    out_dir = tmp_path / "out"
    result_df = jobs.restate_channel_report(
        spark, write_tables(tmp_path, channel_report=rows), str(out_dir)
    )
    assert collect_sorted_rows(
        result_df, "barcode", "brand", "product_name", "sold_units", "stock_units"
    ) == [
        ("78", "New", "Soap", 3, 4),
    ]
    assert read_table_rows(spark, out_dir / "keyless_rows", "sold_units") == [(8,)]
    assert read_table_rows(
        spark, out_dir / "attribute_conflicts", "edition", "attribute_name"
    ) == [("new", "brand")]


def test_inventory_pivot_distinguishes_group_named_all_from_total(spark, tmp_path):
    rows = [
        make_report_row("old", stock_units=4),
        make_report_row("new", stock_units=0),
        make_report_row("new", group_name="All", report_week=10, stock_units=1),
    ]
    jobs.inventory_pivot_totals(
        spark, write_tables(tmp_path, channel_report=rows), str(tmp_path / "out")
    )
    pivot_df = spark.read.parquet(str(tmp_path / "out/inventory_pivot"))
    assert pivot_df.columns == ["group_label", "is_total", "3", "10", "All"]
    assert collect_sorted_rows(pivot_df) == [
        ("All", False, None, 1, 1),
        ("All", True, 4, 1, 5),
        ("Group A", False, 4, None, 4),
    ]


def test_export_restatement_merges_into_previous_output_and_preserves_it_on_failure(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        fact_versions=[
            make_delivery_row(0, sold_units=5, store_units=9, currency_id=3),
            make_delivery_row(0, store_id=None),
        ],
        sellout_feed=[make_sales_row("2"), make_sales_row("4", barcode="2")],
        store_listing=[make_listing_row(1)],
        product_dim=[make_product_row(1), make_product_row(2)],
    )
    out_dir = tmp_path / "out"
    columns = ("ProPstID", "MonID", "SoutCantDesp", "SoutCantExist")
    export_warehouse_layout(spark, data_dir, str(tmp_path))
    first_run_df = jobs.restate_warehouse_export(
        spark, data_dir, str(out_dir), new_table=str(tmp_path / "export")
    )
    assert collect_sorted_rows(first_run_df, *columns) == [
        (1, 3, 2, 9),
        (2, None, 4, 0),
    ]
    assert read_table_rows(spark, out_dir / "keyless_rows", "version") == [("old",)]

    rerun_args = (
        spark,
        data_dir,
        str(out_dir),
        str(out_dir / "restated_fact"),
        str(tmp_path / "export"),
    )
    with inject_failure(
        Location, "move_to", lambda source, _: source.uri().endswith("-new")
    ):
        jobs.restate_warehouse_export(*rerun_args)
    assert read_table_rows(spark, out_dir / "restated_fact", *columns) == [
        (1, 3, 2, 9),
        (2, None, 4, 0),
    ]
    assert collect_sorted_rows(
        jobs.restate_warehouse_export(*rerun_args), *columns
    ) == [(1, 3, 2, 9), (2, None, 4, 0)]

    (tmp_path / "short.csv").write_text("ProPstID,SucID,TmpID\n1,1,1\n")
    with pytest.raises(ValueError, match="lacks required columns: sold_units"):
        jobs.restate_warehouse_export(
            spark, data_dir, new_table=str(tmp_path / "short.csv")
        )


def test_report_restatement_accepts_source_or_canonical_column_names(spark, tmp_path):
    old_table = make_arrow_table(
        "channel_report",
        [
            make_report_row(
                "old", barcode="078", sold_units=5, stock_units=9, brand="Acme"
            )
        ],
    )
    pq.write_table(
        old_table.drop_columns("edition").rename_columns(REPORT_SHEET), tmp_path / "old"
    )
    pq.write_table(
        make_arrow_table("channel_report", [make_report_row("any", sold_units=7)]),
        tmp_path / "new",
    )
    result_df = jobs.restate_warehouse_export(
        spark, str(tmp_path), None, str(tmp_path / "old"), str(tmp_path / "new")
    )
    assert collect_sorted_rows(
        result_df, "MrcNombre", "Sellout unidades", "Inventario Unidades"
    ) == [("Acme", 7, 9)]


def test_change_log_distinguishes_retracted_sales_from_omitted_stock(run):
    rows = [
        make_delivery_row(0, sold_units=5, store_units=9, dc_units=1, total_units=3),
        make_delivery_row(1, product_id=2, sold_units=1),
    ]
    rows += [
        make_delivery_row(1, dc_units=4, total_units=1),
        make_delivery_row(1, total_units=2),
    ]
    assert collect_sorted_rows(
        run(jobs.restatement_change_log, fact_versions=rows).drop(
            "product_id", "store_id", "time_id"
        )
    ) == [
        ("dc_units", 1, 4, -3, 4, "replaced"),
        ("sold_units", 5, 0, 5, 0, "replaced"),
        ("store_units", 9, 0, 9, 9, "kept_old"),
    ]


def test_delivery_impact_is_measured_against_previous_state(run):
    rows = [
        make_delivery_row(0, product_id=product_id, sold_units=5, total_units=9)
        for product_id in (1, 2)
    ]
    rows += [
        make_delivery_row(1, product_id=product_id, sold_units=sold_units)
        for product_id, sold_units in [(1, 5), (2, 3), (3, 10)]
    ]
    assert collect_sorted_rows(
        run(jobs.restatement_impact, fact_versions=rows).drop(
            "time_id", "sold_amount_change"
        )
    ) == [
        (0, 2, 0, 0, 10, 18),
        (1, 1, 1, 1, 8, 0),
    ]


def test_new_report_rows_are_left_joined_to_all_matching_old_rows(run):
    rows = [
        make_report_row("old", stock_units=4),
        make_report_row("old", barcode="078"),
        make_report_row("old", barcode="9", stock_units=1),
    ]
    rows += [
        make_report_row("new", stock_units=0),
        make_report_row("new", stock_units=3),
        *[make_report_row(edition, channel=None) for edition in ("old", "new")],
    ]
    inventory_df = run(jobs.restate_report_inventory, channel_report=rows)
    assert collect_sorted_rows(
        inventory_df, "old_units", "new_units", "difference", "final_units"
    ) == [
        *[(4, 0, 4, 4), (4, 3, 1, 3)],
        *[(None, 0, None, 0), (None, 3, None, 3), (None, None, None, 0)],
    ]


def test_join_on_skewed_report_key_is_distributed_across_tasks(run, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_LANE", 1000)
    rows = [
        make_report_row(edition, stock_units=units)
        for edition in ("old", "new")
        for units in range(200)
    ]
    pairs_df = run(jobs.restate_report_inventory, channel_report=rows)
    assert pairs_df.distinct().count() == 200 * 200
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2 == 200 * 100


def test_attribute_conflicts_compare_values_as_strings_within_each_edition(run):
    rows = [
        make_report_row("new", product_id=9, brand="Acme"),
        make_report_row("new", product_id=10),
        make_report_row("old", brand="ACME"),
    ]
    conflicts_df = run(jobs.report_attribute_conflicts, channel_report=rows)
    assert collect_sorted_rows(
        conflicts_df,
        "edition",
        "attribute_name",
        "distinct_values",
        "least_value",
        "greatest_value",
    ) == [
        ("new", "product_id", 2, "10", "9"),
    ]
