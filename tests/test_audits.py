"""Test the feed, load and dimension audits against hand-computed results for boundary cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfweek.plans.audits import jobs
from shelfweek.plans.feeds.jobs import assign_snapshot_weeks, load_dimension_lookups
from shelfweek.plans.weekly.jobs import fact_preview
from tests.builders import (
    WEEK_END,
    make_arrow_table,
    make_catalog_row,
    make_delivery_row,
    make_listing_row,
    make_store_master_row,
    make_product_row,
    collect_sorted_rows,
    make_sales_row,
    stock,
    time_id,
    nth_week_end,
    week_label,
)


def days_before_week_end(days: int) -> date:
    return WEEK_END - timedelta(days=days)


def test_reconcile_totals_requires_measure_columns_but_not_calendar(spark, tmp_path):
    tables = {
        "sellout_feed": [
            make_sales_row("1"),
            make_sales_row("2", barcode="No Definido"),
            make_sales_row("4", barcode=None),
        ],
        "stock_feed": [
            stock("8", days_before_week_end(2)),
            stock("16", days_before_week_end(3)),
        ],
        "store_listing": [make_listing_row(1)] * 2,
        "product_dim": [make_product_row(1)] * 2,
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    reconciled_df = (
        jobs.reconcile_totals(spark, str(tmp_path))
        .filter("source_total != 0")
        .drop("country", "week_end")
    )
    assert collect_sorted_rows(reconciled_df) == [
        ("sold_units", 7, 5, -2, False),
        ("store_units", 8, 8, 0, True),
    ]

    pq.write_table(
        make_arrow_table("sellout_feed", []).drop_columns("sold_units"),
        tmp_path / "sellout_feed.parquet",
    )
    with pytest.raises(ValueError, match="lacks required columns: sold_units"):
        jobs.reconcile_totals(spark, str(tmp_path))


def test_fact_preview_sorts_ids_numerically(run):
    keys = (10, 9, 2, 11)
    sales = [
        *[make_sales_row(barcode=str(key)) for key in keys],
        make_sales_row(barcode="2"),
        make_sales_row("5", nth_week_end(1), barcode="11"),
    ]
    preview_df = run(
        fact_preview,
        sellout_feed=sales,
        store_listing=[make_listing_row(1)],
        product_dim=list(map(make_product_row, keys)),
    )
    first_week_id = time_id(nth_week_end(0))
    second_week_id = time_id(nth_week_end(1))
    assert collect_sorted_rows(
        preview_df, "time_id", "row_rank", "product_id", "sold_units"
    ) == [
        *[
            (first_week_id, 1, 2, 2),
            (first_week_id, 2, 9, 1),
            (first_week_id, 3, 10, 1),
        ],
        (second_week_id, 1, 11, 5),
    ]


def test_snapshot_in_overlapping_weeks_is_assigned_once_to_latest_week_end(run):
    assigned_df = run(
        assign_snapshot_weeks,
        sellout_feed=[
            make_sales_row(),
            make_sales_row(),
            make_sales_row(week_label=week_label(days_before_week_end(4), days=2)),
        ],
        stock_feed=[
            stock("1", days_before_week_end(7)),
            stock("2", days_before_week_end(6)),
            *[stock("4", days_before_week_end(4))] * 2,
            stock(None),
        ],
    )
    assert collect_sorted_rows(assigned_df.drop("country")) == [
        (days_before_week_end(7), None, 0, 1, 1),
        (days_before_week_end(6), WEEK_END, 1, 1, 2),
        (days_before_week_end(4), WEEK_END, 2, 2, 8),
        (WEEK_END, WEEK_END, 1, 1, 0),
    ]


def test_dimension_lookups_distinguish_duplicates_from_conflicts(run):
    lookups_df = run(
        load_dimension_lookups,
        product_dim=[
            make_product_row(1),
            make_product_row(1, barcode="01.0"),
            make_product_row(2, barcode=None),
        ],
        store_listing=[
            make_listing_row(1, store_id="0"),
            make_listing_row(1, store_id="No Definido"),
        ],
        store_master=[make_store_master_row(1, "a"), make_store_master_row(2, "a")],
        chain_catalog=[make_catalog_row(), make_catalog_row(chain_id=None)],
        calendar_dim=[{"cal_date": WEEK_END, "time_id": 5}],
    )
    assert collect_sorted_rows(lookups_df) == [
        ("calendar", "All", "2021-01-24", 1, 1, 5, "ok"),
        ("chain", "North", "A Express", 2, 1, 7, "ok"),
        ("listing", "North", "Store 1", 2, 0, None, "unmapped"),
        ("master", "North", "a-7", 2, 2, None, "conflict"),
        ("product", "North", "1", 2, 1, 1, "ok"),
    ]


def test_stock_coverage_reports_one_snapshot_date_per_chain(run):
    snapshots = [
        stock(None),
        stock("9", days_before_week_end(1)),
        *[stock("2", days_before_week_end(6), chain="B")] * 2,
        stock("4", days_before_week_end(7), chain="C"),
    ]
    coverage_df = run(
        jobs.stock_coverage_pivot,
        sellout_feed=[make_sales_row(chain=chain) for chain in "ABC"],
        stock_feed=snapshots,
    )
    assert collect_sorted_rows(coverage_df.drop("country", "week_end")) == [
        ("A", 0, *[None] * 6),
        ("B", *[None] * 6, 4),
    ]


def test_null_profile_treats_empty_strings_and_zero_filled_measures_as_non_null(run):
    sales = [
        make_sales_row(None),
        make_sales_row(chain="", store_name=None, sub_chain=None),
        make_sales_row(barcode="No Definido"),
    ]
    profile = run(
        jobs.null_profile, sellout_feed=sales, store_listing=[make_listing_row(1)]
    ).collect()
    assert [row.total_rows for row in profile] == [2] * 12
    null_counts = {row.column_name: row.null_rows for row in profile if row.null_rows}
    assert null_counts == {
        "sub_chain": 1,
        "store_name": 1,
        "store_id": 1,
        "product_id": 2,
    }


def test_complete_week_requires_store_product_and_time_ids(run):
    sales = [
        make_sales_row(store_name="Store 9"),
        make_sales_row(store_name="Store 10"),
        make_sales_row(barcode="7"),
    ]
    sales += [
        make_sales_row("1", week_end, store_name="Store 9")
        for week_end in (nth_week_end(1), date(2012, 1, 24))
    ]
    checks_df = run(
        jobs.batch_id_checks,
        sellout_feed=sales,
        store_listing=[make_listing_row(9), make_listing_row(10)],
        product_dim=[make_product_row(1)],
    )
    assert collect_sorted_rows(checks_df.drop("country", "week_end")) == [
        (time_id(nth_week_end(0)), 3, 9, 10, 1, 1, 1, 1, 2, False),
        (time_id(nth_week_end(1)), 1, 9, 9, 1, 1, 0, 0, 1, True),
        (None, 1, 9, 9, 1, 1, 0, 0, 0, False),
    ]


def test_reports_reason_for_each_unmapped_barcode(run):
    sales = [
        make_sales_row(barcode=barcode)
        for barcode in ("1", "2", "3", "4", "No Definido", None)
    ]
    unmapped_df = run(
        jobs.unmapped_barcodes,
        sellout_feed=[
            *sales,
            make_sales_row("2", nth_week_end(1), barcode="04", store_name="store 1"),
        ],
        stock_feed=[stock("8", barcode="4")],
        product_dim=[
            make_product_row(1),
            make_product_row(2),
            make_product_row(22, barcode="02"),
            make_product_row(3, product_id=None),
            make_product_row(4, country="South"),
        ],
    )
    assert collect_sorted_rows(
        unmapped_df,
        "barcode",
        "reason",
        "last_week",
        "stores",
        "sold_units",
        "store_units",
    ) == [
        ("2", "conflict", nth_week_end(0), 1, 1, 0),
        ("3", "no_id", nth_week_end(0), 1, 1, 0),
        ("4", "unknown", nth_week_end(1), 2, 3, 8),
    ]


def test_reports_reason_for_each_unmapped_store(run):
    listing = [make_listing_row(number) for number in (1, 3, 4, 6)]
    listing += [
        make_listing_row(2, store_id="0"),
        make_listing_row(3, store_id="33"),
        make_listing_row(4, store_id=None),
        make_listing_row(6, store_id="66"),
    ]
    sales = [
        make_sales_row("2", store_name=f"Store {number}") for number in (1, 3, 4, 4, 5)
    ]
    assert collect_sorted_rows(
        run(jobs.unmapped_stores, sellout_feed=sales, store_listing=listing).drop(
            "country", "sold_amount"
        )
    ) == [
        ("Store 2", "unmapped", 0, 0),
        ("Store 3", "conflict", 1, 2),
        ("Store 4", "partly_mapped", 1, 4),
        ("Store 5", "not_listed", 1, 2),
    ]


def test_row_with_two_orphan_keys_is_counted_for_each(run):
    rows = [
        make_delivery_row(0, sold_units=1),
        *[make_delivery_row(1, product_id=9, store_id=None, sold_units=2)] * 2,
        make_delivery_row(1, time_id=3),
    ]
    orphan_keys_df = run(
        jobs.fact_orphan_keys,
        fact_versions=rows,
        product_dim=[make_product_row(1)] * 2,
        store_master=[make_store_master_row(1, "a")],
    )
    assert collect_sorted_rows(orphan_keys_df) == [
        (1, "product_id", 9, 2, 4),
        (1, "store_id", None, 2, 4),
        (1, "time_id", 3, 1, 0),
    ]


def test_delivery_coverage_reports_missing_feeds_per_chain(run):
    chain_lags = [("A", 6), ("A", 2), ("B", 7), ("C", 0), ("D", 1)]
    coverage_df = run(
        jobs.chain_delivery_coverage,
        sellout_feed=[
            make_sales_row(),
            make_sales_row(),
            make_sales_row(chain="B", store_name=None),
        ],
        stock_feed=[
            stock("1", days_before_week_end(lag), chain=chain)
            for chain, lag in chain_lags
        ],
    )
    assert collect_sorted_rows(coverage_df.drop("country", "week_end")) == [
        ("A", 2, 1, 2, 2, "complete"),
        ("B", 1, 0, 0, None, "no_stock"),
        ("C", 0, 0, 1, 0, "no_sales"),
        ("D", 0, 0, 1, None, "nothing"),
    ]


def test_duplicate_check_compares_parsed_values_and_counts_null_as_variant(run):
    duplicates_df = run(
        jobs.repeated_feed_keys,
        sellout_feed=[
            make_sales_row("2"),
            make_sales_row("2.0", barcode="01"),
            make_sales_row(barcode="2"),
            *[make_sales_row(chain=None)] * 2,
        ],
        stock_feed=[stock("-3"), stock(None), *[stock(barcode="No Definido")] * 2],
    )
    assert collect_sorted_rows(
        duplicates_df, "feed", "copies", "variants", "summed_units", "max_units"
    ) == [
        ("sales", 2, 1, 4, 2),
        ("stock", 2, 2, -3, 0),
    ]


def test_stock_total_mismatches_cancel_only_in_net_difference(run):
    rows = [
        stock("1", dc_units="2", total_units="3"),
        stock("5"),
        stock("-1", total_units="4"),
        stock("0", chain=None),
    ]
    assert collect_sorted_rows(
        run(jobs.stock_total_mismatch, stock_feed=rows).drop("country", "snapshot_date")
    ) == [
        ("A", 3, 2, 1, 0, 10),
        (None, 1, 0, 0, 0, 0),
    ]


def test_lateness_uses_calendar_days_and_exclusive_thresholds(run):
    late_evening = datetime(2021, 1, 24, 23, 59)
    sales = [
        make_sales_row(landed_at=late_evening + timedelta(days=delay))
        for delay in range(3, 23)
    ]
    lateness_df = run(
        jobs.delivery_lateness,
        sellout_feed=sales,
        stock_feed=[stock("1", days_before_week_end(-3))],
    )
    assert collect_sorted_rows(lateness_df.drop("country", "chain")) == [
        ("sales", 20, 12, 21, 22, 8, 1),
        ("stock", 1, -2, -2, -2, 0, 0),
    ]


def test_price_exactly_five_times_median_is_not_an_outlier(run):
    sales = [
        make_sales_row(sold_amount=price)
        for price in ("1.9999", "2", "10", "11", "50", "50.0001")
    ]
    sales += [
        make_sales_row(sold_amount=price, barcode="2")
        for price in ("1", "1", "1", "900")
    ]
    assert collect_sorted_rows(
        run(jobs.price_outliers, sellout_feed=sales),
        "unit_price",
        "median_price",
        "direction",
    ) == [
        (Decimal("1.9999"), 10, "low"),
        (Decimal("50.0001"), 10, "high"),
    ]
