"""Tests for the weekly close and the recovery of rows rejected during a load."""

import pytest

from shelfweek.plans.weekly import jobs
from shelfweek.sources.storage import MarkerStore
from shelfweek.sources.tables import Table
from tests.builders import (
    make_catalog_row,
    make_listing_row,
    make_store_master_row,
    make_product_row,
    collect_sorted_rows,
    make_sales_row,
    stock,
    read_table_rows,
    nth_week_end,
    write_tables,
)
from tests.faults import inject_failure

COUNTRIES = ("North", "South")
# Store 2 is in the master under store 1's ID, store 3 is new, and store 4's chain is unknown.
STORES = {
    "store_listing": [
        *[make_listing_row(1, country=country) for country in COUNTRIES],
        *[make_listing_row(number, store_id="No Definido") for number in (2, 3)],
        make_listing_row(4, store_id="0", sub_chain="Other"),
    ],
    "chain_catalog": [make_catalog_row()],
    "store_master": [make_store_master_row(1, "0002")],
    "product_dim": [make_product_row(1, country=country) for country in COUNTRIES],
    "target_records": [{"target_no": 2, "record_kind": "store", "store_id": 70}],
}


def test_weekly_close_reports_rejects_and_rerun_overwrites_only_selected_partitions(
    spark, tmp_path
):
    def write_inputs(units: str) -> str:
        sales = [
            make_sales_row(units, week_end, country=country)
            for week_end in (nth_week_end(0), nth_week_end(1))
            for country in COUNTRIES
        ]
        sales += [
            make_sales_row("2", store_name="Store 2"),
            make_sales_row("4", store_name="Store 3", barcode="9"),
            make_sales_row("8", barcode="No Definido"),
        ]
        return write_tables(
            tmp_path / units,
            sellout_feed=sales,
            stock_feed=[stock("5", total_units="5")],
            **STORES,
        )

    output_dir = tmp_path / "out"
    assert jobs.weekly_close(spark, write_inputs("1"), str(output_dir)).count() == 4
    rerun_df = jobs.weekly_close(
        spark, write_inputs("100"), str(output_dir), ["North"], ["2021-W03"]
    )

    assert collect_sorted_rows(rerun_df) == [
        ("North", nth_week_end(0), 3, 1, 1, 1, 2, 102, 0, 5, 1, "unknown_chain")
    ]
    expected_totals = [
        ("North", nth_week_end(0), 102),
        ("North", nth_week_end(1), 1),
        ("South", nth_week_end(0), 1),
        ("South", nth_week_end(1), 1),
    ]
    assert (
        read_table_rows(
            spark, output_dir / "closed_weeks", "country", "week_end", "sold_units"
        )
        == expected_totals
    )
    exported_df = spark.read.csv(
        str(output_dir / "export"), header=True, inferSchema=True
    )
    assert (
        collect_sorted_rows(exported_df, "country", "week_end", "SoutCantDesp")
        == expected_totals
    )
    assert read_table_rows(
        spark, output_dir / "store_patches", "store_name", "store_id"
    ) == [("Store 2", 1)]
    assert read_table_rows(
        spark, output_dir / "unmapped_stores", "store_name", "sold_units"
    ) == [("Store 3", 4)]
    assert read_table_rows(spark, output_dir / "unmapped_barcodes", "barcode") == [
        ("9",)
    ]
    assert read_table_rows(spark, output_dir / "stock_coverage", "chain", "lag_0") == [
        ("A", 5)
    ]
    assert read_table_rows(spark, output_dir / "rejects", "reason") == [
        ("no_product",),
        ("undefined_barcode",),
    ]
    assert [
        len(read_table_rows(spark, output_dir / name))
        for name in ("id_ranges", "reconciliation", "null_counts")
    ] == [4, 24, 48]


@pytest.mark.parametrize(
    "stop",
    [
        pytest.param(
            (
                MarkerStore,
                "add",
                lambda marker_store, _: marker_store._folder.endswith("planned"),
            ),
            id="before the plan",
        ),
        pytest.param(
            (
                Table,
                "replace_partitions",
                lambda table, *_: table.path.endswith("rejects"),
            ),
            id="between tables",
        ),
    ],
)
def test_retry_after_failure_recovers_stored_rejects_exactly_once_without_feeds(
    spark, tmp_path, stop
):
    sales = [
        make_sales_row(str(2**number), store_name=f"Store {number}")
        for number in (1, 2, 3, 4)
    ]
    sales += [
        make_sales_row("32", nth_week_end(1), store_name="Store 3"),
        make_sales_row("64", store_name="Store 2", barcode="9"),
    ]
    load_dir = tmp_path / "loaded"
    fact_df = jobs.weekly_fact(
        spark,
        write_tables(tmp_path / "feeds", sellout_feed=sales, **STORES),
        str(load_dir),
    )
    fact_df.write.parquet(str(tmp_path / "plain"))

    paths = map(str, (tmp_path / "out", tmp_path / "plain", load_dir / "rejects"))
    args = (spark, write_tables(tmp_path / "no feeds", **STORES), *paths)
    with inject_failure(*stop):
        jobs.recover_rejected_rows(*args)
    recovered_df = jobs.recover_rejected_rows(*args)

    assert collect_sorted_rows(
        recovered_df, "store_id", "recovered_rows", "outcome", "sold_units"
    ) == [
        (1, 1, "added", 6),
        (71, 1, "inserted", 8),
        (71, 1, "inserted", 32),
    ]
    assert read_table_rows(spark, tmp_path / "plain", "store_id", "sold_units") == [
        (1, 6),
        (71, 8),
        (71, 32),
    ]
    assert read_table_rows(spark, load_dir / "rejects", "sold_units", "reason") == [
        (16, "no_store"),
        (64, "no_product"),
    ]
