"""Tests for the weekly fact's business rules and how loads update existing tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfweek.layouts import WAREHOUSE_FACT
from shelfweek.operators.lanes import ROWS_PER_BUCKET_CONF
from shelfweek.plans.feeds import jobs as feeds
from shelfweek.plans.weekly import jobs
from shelfweek.plans.weekly.backfill import Backfill
from shelfweek.plans.weekly.load import Load
from shelfweek.sources.storage import MarkerStore
from shelfweek.sources.tables import MergeTable
from tests.builders import (
    WEEK_END,
    make_arrow_table,
    make_catalog_row,
    list_data_files,
    make_delivery_row,
    make_landed_file_row,
    make_listing_row,
    make_store_master_row,
    make_product_row,
    collect_sorted_rows,
    make_sales_row,
    stock,
    read_table_rows,
    time_id,
    nth_week_end,
    week_label,
    write_tables,
)
from tests.faults import inject_failure
from tests.files import (
    SALES_HEADER,
    STOCK_HEADER,
    make_csv_export,
    make_listing_workbook,
)

DIMENSIONS = {
    "store_listing": [make_listing_row(1)],
    "product_dim": [make_product_row(1), make_product_row(2), make_product_row(3)],
}


def january(day: int) -> date:
    return date(2021, 1, day)


def test_stock_asof_selects_latest_snapshot_per_chain_within_six_days(spark, tmp_path):
    snapshots = [
        ("A", 24, "1"),
        ("A", 23, "1"),
        ("B", 22, "1"),
        ("B", 21, "1"),
        ("B", 21, "2"),
        ("C", 18, "1"),
    ]
    snapshots += [
        ("D", 17, "1"),
        ("D", 25, "1"),
        ("E", 24, "1"),
        ("F", 23, "1"),
        (None, 24, "1"),
        (None, 23, "2"),
    ]
    data_dir = write_tables(
        tmp_path,
        sellout_feed=[
            make_sales_row(chain=chain) for chain in ("A", "B", "C", "D", None)
        ],
        stock_feed=[
            stock(day=january(day), chain=chain, barcode=barcode)
            for chain, day, barcode in snapshots
        ],
    )
    selected_snapshots = collect_sorted_rows(
        feeds.stock_asof(spark, data_dir), "chain", "lag_days", "barcode"
    )
    assert selected_snapshots == [
        ("A", 0, "1"),
        ("B", 2, "1"),
        ("C", 6, "1"),
        ("E", 0, "1"),
        (None, 0, "1"),
    ]


def test_snapshot_selection_ignores_malformed_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sellout_feed=[make_sales_row()],
        stock_feed=[stock("oops"), stock("5", january(20))],
    )
    assert collect_sorted_rows(
        feeds.stock_asof(spark, data_dir), "lag_days", "store_units"
    ) == [(4, 5)]


def test_every_feed_row_is_loaded_rejected_or_quarantined(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_listing=[
            make_listing_row(1),
            make_listing_row(1),
            make_listing_row(2, store_id="0"),
            make_listing_row(3),
            make_listing_row(3, store_id="33"),
        ],
        product_dim=[
            make_product_row(1),
            make_product_row(1, barcode="001"),
            make_product_row(2),
            make_product_row(3),
        ],
        sellout_feed=[
            *[
                make_sales_row("2"),
                make_sales_row("3", barcode="1.0"),
                make_sales_row("4", barcode="2"),
                make_sales_row("8", barcode="No Definido"),
            ],
            *[
                make_sales_row("16", barcode="9"),
                make_sales_row("32", store_name="Store 2"),
                make_sales_row("64", store_name="Store 3"),
            ],
            *[
                make_sales_row("128", date(2012, 1, 24)),
                make_sales_row("many"),
                make_sales_row("many"),
            ],
        ],
        stock_feed=[
            stock("10"),
            stock("20"),
            stock("6", barcode="3"),
            stock(snapshot_date="soon"),
        ],
    )
    out_dir = tmp_path / "out"
    fact_df = jobs.weekly_fact(spark, data_dir, str(out_dir))

    assert collect_sorted_rows(fact_df, "product_id", "sold_units", "store_units") == [
        (1, 5, 30),
        (2, 4, 0),
        (3, 0, 6),
    ]
    assert read_table_rows(spark, out_dir / "rejects", "sold_units", "reason") == [
        (8, "undefined_barcode"),
        (16, "no_product"),
        (32, "no_store"),
        (64, "no_store"),
        (128, "no_time"),
    ]
    assert read_table_rows(
        spark, out_dir / "quarantine", "feed", "bad_value", "feed_rows"
    ) == [
        ("sales", "many", 2),
        ("stock", "soon", 1),
    ]
    mismatches_df = spark.read.parquet(str(out_dir / "reconciliation")).filter(
        "NOT is_equal"
    )
    assert collect_sorted_rows(
        mismatches_df, "week_end", "measure_name", "difference"
    ) == [(WEEK_END, "sold_units", -8)]


def test_store_ids_are_resolved_without_broadcast_joins(
    spark, tmp_path, as_if_large, configure
):
    configure({ROWS_PER_BUCKET_CONF: "2"})
    data_dir = write_tables(
        tmp_path,
        store_listing=[
            *[
                make_listing_row(1),
                make_listing_row(1),
                make_listing_row(2),
                make_listing_row(3),
                make_listing_row(3, store_id="33"),
                make_listing_row(4, store_name=None),
            ],
            make_listing_row(1, country="South", store_id="11"),
        ],
        product_dim=[make_product_row(1), make_product_row(1, country="South")],
        sellout_feed=[
            *[
                make_sales_row("1"),
                make_sales_row("1"),
                make_sales_row("4", nth_week_end(1)),
                make_sales_row("8", country="South"),
                make_sales_row("16", store_name=None),
            ],
            *[
                make_sales_row("32", store_name="Store 3"),
                make_sales_row("64", store_name="Store 9"),
                make_sales_row("many", store_name="Store 2"),
            ],
        ],
        stock_feed=[
            stock("10", january(22)),
            stock("20", snapshot_date="22-1-2021", store_name="Store 2"),
        ],
    )
    fact_df = jobs.weekly_fact(spark, data_dir, str(tmp_path / "out"))

    assert collect_sorted_rows(
        fact_df, "store_id", "time_id", "sold_units", "store_units"
    ) == [
        (1, time_id(nth_week_end(0)), 2, 10),
        (1, time_id(nth_week_end(1)), 4, 0),
        (2, time_id(nth_week_end(0)), 0, 20),
        (11, time_id(nth_week_end(0)), 8, 0),
    ]
    assert read_table_rows(spark, tmp_path / "out/rejects", "sold_units", "reason") == [
        (units, "no_store") for units in (16, 32, 64)
    ]


def test_loading_one_country_and_week_preserves_other_data(spark, tmp_path):
    def write_input_tables(units: str) -> str:
        return write_tables(
            tmp_path / units,
            store_listing=[make_listing_row(1), make_listing_row(1, country="South")],
            product_dim=[make_product_row(1), make_product_row(1, country="South")],
            sellout_feed=[
                make_sales_row(units, week_end, country=country)
                for week_end in (nth_week_end(0), nth_week_end(1))
                for country in ("North", "South")
            ],
        )

    out_dir = tmp_path / "out"
    jobs.weekly_fact(spark, write_input_tables("1"), str(out_dir))
    other_week_files = list_data_files(
        out_dir / f"fact/time_id={time_id(nth_week_end(1))}"
    )
    jobs.weekly_fact(
        spark,
        write_input_tables("10"),
        str(out_dir),
        countries=["South"],
        weeks=["2021-W03"],
    )

    assert read_table_rows(spark, out_dir / "fact", "time_id", "sold_units") == [
        (time_id(nth_week_end(0)), 11),
        (time_id(nth_week_end(1)), 2),
    ]
    assert (
        list_data_files(out_dir / f"fact/time_id={time_id(nth_week_end(1))}")
        == other_week_files
    )


def test_reload_clears_week_without_valid_rows(spark, tmp_path):
    out_dir = str(tmp_path / "out dir")
    assert (
        jobs.weekly_fact(
            spark,
            write_tables(tmp_path / "a", sellout_feed=[make_sales_row()], **DIMENSIONS),
            out_dir,
        ).count()
        == 1
    )
    jobs.weekly_fact(
        spark,
        write_tables(
            tmp_path / "b", sellout_feed=[make_sales_row(barcode="9")], **DIMENSIONS
        ),
        out_dir,
    )
    assert spark.read.parquet(f"{out_dir}/fact").count() == 0


def test_rolling_load_covers_lookback_window_idempotently_and_reports_weeks_without_sales(
    spark, tmp_path, caplog
):
    monday = date(2020, 12, 21)
    data_dir = write_tables(
        tmp_path,
        sellout_feed=[
            make_sales_row("2", monday),
            make_sales_row("9", date(2021, 1, 10)),
        ],
        stock_feed=[stock("7", date(2020, 12, 16))],
        **DIMENSIONS,
    )
    out_dir = tmp_path / "out"
    for _ in range(2):
        loaded_df = jobs.rolling_weekly_load(
            spark, data_dir, str(out_dir), as_of=january(13)
        )
        assert collect_sorted_rows(
            loaded_df, "feed_week", "business_week", "store_units"
        ) == [("2020-W52", "2020-W53", 7)]
        assert read_table_rows(spark, out_dir / "fact", "time_id", "sold_units") == [
            (time_id(monday), 2)
        ]
    assert read_table_rows(
        spark, out_dir / "weeks_without_sales", "country", "feed_week"
    ) == [("North", "2020-W53")]
    assert "North has no sales in reporting week 2020-W53" in caplog.text


def test_overlapping_loads_do_not_duplicate_audit_rows(spark, tmp_path):
    sales_rows = [
        row
        for week_index in range(3)
        for row in (
            make_sales_row("1", nth_week_end(week_index), barcode="9"),
            make_sales_row(f"bad {week_index}", nth_week_end(week_index)),
        )
    ]
    data_dir = write_tables(
        tmp_path,
        sellout_feed=[*sales_rows, make_sales_row(week_label="undated")],
        **DIMENSIONS,
    )
    out_dir = tmp_path / "out"
    for as_of in (nth_week_end(3), nth_week_end(4)):
        jobs.rolling_weekly_load(spark, data_dir, str(out_dir), as_of)
    assert read_table_rows(spark, out_dir / "rejects", "week_end") == [
        (nth_week_end(week_index),) for week_index in range(3)
    ]
    assert len(read_table_rows(spark, out_dir / "reconciliation")) == 3 * 6
    assert read_table_rows(spark, out_dir / "quarantine", "bad_value") == [
        ("bad 0",),
        ("bad 1",),
        ("bad 2",),
        ("undated",),
    ]


def test_backfill_quarantines_every_malformed_row_once(spark, tmp_path):
    sales_rows = [
        make_sales_row("1", nth_week_end(20)),
        make_sales_row("1", nth_week_end(21)),
        make_sales_row("bad", nth_week_end(21)),
        make_sales_row(week_label="long before"),
    ]
    data_dir = write_tables(
        tmp_path,
        sellout_feed=sales_rows,
        stock_feed=[stock("in no week")],
        **DIMENSIONS,
    )
    jobs.backfill_weekly_fact(spark, data_dir, str(tmp_path / "out"))
    assert read_table_rows(spark, tmp_path / "out/quarantine", "bad_value") == [
        ("bad",),
        ("in no week",),
        ("long before",),
    ]


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    week_ends = [nth_week_end(week_index) for week_index in range(4)]
    data_dir = write_tables(
        tmp_path,
        sellout_feed=[make_sales_row("3", week_end) for week_end in week_ends],
        **DIMENSIONS,
    )
    out_dir = tmp_path / "out"
    backfill = Backfill(spark, str(out_dir), Load.read(spark, data_dir))

    assert backfill.run(share=0.5) == week_ends[:2]
    first_run_files = list_data_files(out_dir / "fact")
    with inject_failure(MarkerStore, "add"):
        backfill.run()
    assert backfill.pending_weeks() == week_ends[2:]

    summary_df = jobs.backfill_weekly_fact(spark, data_dir, str(out_dir), runs=1)
    assert collect_sorted_rows(summary_df, "week_end", "fact_rows", "sold_units") == [
        (week_end, 1, 3) for week_end in week_ends
    ]
    all_files = list_data_files(out_dir)
    assert first_run_files < all_files
    assert backfill.run() == []
    assert list_data_files(out_dir) == all_files


def test_refresh_merges_by_restatement_rules_and_recovers_from_failure(spark, tmp_path):
    restated_week_end = date(2020, 12, 27)
    prior_week_end = date(2020, 12, 20)
    data_dir = write_tables(
        tmp_path,
        fact_versions=[
            make_delivery_row(0, week_end, sold_units=5, store_units=9)
            for week_end in (prior_week_end, restated_week_end)
        ],
        sellout_feed=[
            make_sales_row("2", restated_week_end),
            make_sales_row("4", restated_week_end, barcode="2"),
        ],
        **DIMENSIONS,
    )
    out_dir = tmp_path / "out"
    with inject_failure(MergeTable, "replace_partitions"):
        jobs.refresh_warehouse_from_feeds(spark, data_dir, str(out_dir))
    assert read_table_rows(
        spark, out_dir / "stored_fact", "sold_units", "store_units"
    ) == [(5, 9), (5, 9)]

    retry_df = jobs.refresh_warehouse_from_feeds(spark, data_dir, str(out_dir))
    assert collect_sorted_rows(retry_df, "sold_units", "origin") == [
        (2, "both"),
        (4, "new"),
        (5, "old"),
    ]
    assert read_table_rows(
        spark, out_dir / "stored_fact", "sold_units", "store_units"
    ) == [(2, 9), (4, 0), (5, 9)]


def test_repair_writes_applied_store_patches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_listing=[make_listing_row(1, store_id="No Definido")],
        chain_catalog=[make_catalog_row()],
        store_master=[make_store_master_row(41, "0001")],
        product_dim=[make_product_row(1)],
        sellout_feed=[make_sales_row("2")],
    )
    fact_df = jobs.weekly_fact_repaired(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(fact_df, "store_id", "sold_units") == [(41, 2)]
    assert read_table_rows(spark, tmp_path / "out/store_patches") == [
        ("North", "Store 1", 41)
    ]


def test_export_overwrites_previous_output_and_preserves_decimal_precision(
    spark, tmp_path
):
    out_dir = tmp_path / "out"
    amount = "9999999999999999.9999"
    jobs.export_warehouse_layout(
        spark,
        write_tables(
            tmp_path / "a",
            sellout_feed=[make_sales_row("1", nth_week_end(1))],
            **DIMENSIONS,
        ),
        str(out_dir),
    )
    data_dir = write_tables(
        tmp_path / "b",
        sellout_feed=[make_sales_row("0.0001", sold_amount=amount)] * 2,
        **DIMENSIONS,
    )
    jobs.export_warehouse_layout(spark, data_dir, str(out_dir))

    [export_file] = list_data_files(out_dir)
    header, row = export_file.read_text().splitlines()
    assert export_file.parent.name == "week_end=2021-01-24"
    assert header == ",".join(WAREHOUSE_FACT.values())
    assert row.startswith("1,1,20210124,0.0002,19999999999999999.9998,0.0000,")


def test_load_from_files_aggregates_sales_and_skips_unreadable_files(spark, tmp_path):
    sales_payload = make_csv_export(
        SALES_HEADER, f"{week_label(WEEK_END)};A;A Express;Peñalba;01;2;1,000.50"
    )
    landed_files = [
        make_landed_file_row(1, "sales", sales_payload),
        make_landed_file_row(2, "sales", sales_payload),
        make_landed_file_row(3, "sales", sales_payload[:40]),
        make_landed_file_row(
            4,
            "stock",
            make_csv_export(STOCK_HEADER, "20-01-2021;A;A Express;Peñalba;x;1;5;0;0;5"),
        ),
        make_landed_file_row(
            5,
            "stock",
            make_csv_export(STOCK_HEADER, "22-01-2021;A;A Express;Peñalba;x;1;3;0;0;3"),
        ),
        make_landed_file_row(
            6, "listing", make_listing_workbook(["Peñalba", 17.0, "A Express", "1"])
        ),
    ]
    data_dir = write_tables(
        tmp_path, landed_files=landed_files, product_dim=[make_product_row(1)]
    )
    fact_df = jobs.weekly_fact_from_files(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(
        fact_df, "store_id", "sold_units", "sold_amount", "store_units"
    ) == [(17, 4, 2001, 3)]
    assert read_table_rows(
        spark, tmp_path / "out/unusable_files", "file_id", "problem"
    ) == [(3, "unreadable")]


def test_conform_sales_splits_feed_into_typed_and_quarantined_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sellout_feed=[
            make_sales_row("1,5", barcode="007"),
            make_sales_row("x", chain_code="raw"),
        ],
    )
    out_dir = tmp_path / "out"
    assert collect_sorted_rows(
        feeds.conform_sales(spark, data_dir, str(out_dir)), "barcode", "sold_units"
    ) == [("7", 15)]
    assert list_data_files(out_dir / "sales/country=North/week_end=2021-01-24")
    assert read_table_rows(
        spark, out_dir / "sales_quarantine", "sold_units", "chain_code", "bad_column"
    ) == [
        ("x", "raw", "sold_units"),
    ]


def test_feed_missing_required_column_raises(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    feed_table = make_arrow_table("sellout_feed", [make_sales_row()]).drop_columns(
        ["chain_code"]
    )
    pq.write_table(feed_table, tmp_path / "sellout_feed.parquet")
    assert feeds.conform_sales(spark, data_dir).count() == 1

    pq.write_table(
        feed_table.drop_columns(["sold_amount"]), tmp_path / "sellout_feed.parquet"
    )
    with pytest.raises(
        ValueError, match="sellout_feed lacks required columns: sold_amount"
    ):
        jobs.weekly_fact(spark, data_dir)
