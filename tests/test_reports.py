"""Test edge cases of the fact table reports against hand-calculated results."""

from pytest import approx

from shelfweek.plans.estimates.jobs import price_elasticity, smoothed_baseline
from shelfweek.plans.reports import jobs
from tests.builders import (
    make_catalog_row,
    make_delivery_row,
    make_store_master_row,
    make_product_row,
    collect_sorted_rows,
    nth_week_end,
)

STORES = [make_store_master_row(store_id, str(store_id)) for store_id in (1, 2, 3)]


def make_weekly_row(week: int, sold_units=0, store_units=0, **overrides) -> dict:
    return make_delivery_row(
        0,
        nth_week_end(week),
        sold_units=sold_units,
        store_units=store_units,
        **overrides
    )


def test_channel_report_groups_by_business_week_without_double_counting(run):
    report_df = run(
        jobs.build_channel_report,
        fact_versions=[
            make_weekly_row(-4, 1, total_units=5),
            make_weekly_row(-4, 2),
            make_weekly_row(-3, 4),
            make_weekly_row(-3, 8, store_id=9),
        ],
        store_master=[
            *STORES,
            make_store_master_row(1, "again"),
            make_store_master_row(1, "moved", chain_id=9),
        ],
        chain_catalog=[
            make_catalog_row(channel="Retail"),
            make_catalog_row(channel="Wholesale"),
        ],
        product_dim=[
            make_product_row(1, barcode="001"),
            make_product_row(1, country="South"),
        ],
    )
    assert collect_sorted_rows(
        report_df,
        "report_year",
        "report_week",
        "channel",
        "barcode",
        "sold_units",
        "stock_units",
    ) == [
        (2020, 53, "Retail", "1", 3, 5),
        (2021, 1, "Retail", "1", 4, 0),
    ]


def test_sales_rollup_distinguishes_null_brand_from_subtotal(run):
    rows = [
        make_weekly_row(0, 2),
        make_weekly_row(1, 3, product_id=2),
        make_weekly_row(0, -1, store_id=2),
        make_weekly_row(0, 9, store_id=9),
    ]
    rollup_df = run(
        jobs.sales_rollup,
        fact_versions=rows,
        store_master=STORES,
        product_dim=[make_product_row(1, brand="Acme")],
    )
    assert collect_sorted_rows(
        rollup_df, "grain", "chain_id", "brand", "sold_units", "selling_stores"
    ) == [
        ("brand", 7, "Acme", 1, 1),
        ("brand", 7, None, 3, 1),
        ("chain", 7, None, 4, 1),
        ("country", None, None, 4, 1),
    ]


def test_same_store_growth_uses_comparable_stores_and_27_day_lookback(run):
    rows = [
        make_weekly_row(0, 10),
        make_weekly_row(0, 5, store_id=2),
        make_weekly_row(1, 15),
        make_weekly_row(1, 100, store_id=3),
        make_weekly_row(3, 1),
        make_weekly_row(4, 2),
    ]
    assert collect_sorted_rows(
        run(jobs.same_store_growth, fact_versions=rows).drop("product_id")
    ) == [
        (nth_week_end(0), 15, None, 15, 0, 0, 0, None),
        (nth_week_end(1), 115, 15, 130, 1, 15, 10, 0.5),
        (nth_week_end(3), 1, None, 131, 0, 0, 0, None),
        (nth_week_end(4), 2, 1, 118, 1, 2, 1, 1.0),
    ]


def test_top_products_break_ties_by_id_and_report_share_of_total_chain_sales(run):
    amounts = {**dict.fromkeys(range(1, 12), 5), 12: 45, 13: -5}
    rows = [
        make_weekly_row(0, product_id=product_id, sold_amount=amount)
        for product_id, amount in amounts.items()
    ]
    top_products_df = run(
        jobs.top_products_per_chain, fact_versions=rows, store_master=STORES
    )
    assert collect_sorted_rows(
        top_products_df, "sales_rank", "product_id", "amount_share"
    ) == [
        (1, 12, 0.45),
        *[(product_id + 1, product_id, 0.05) for product_id in range(1, 10)],
    ]


def test_abc_class_boundaries_are_exactly_80_and_95_percent(run):
    amounts = {1: [80, 15, 5, 0], 2: [10, 40, 40, 10]}
    rows = [
        make_weekly_row(0, store_id=store_id, product_id=product_id, sold_amount=amount)
        for store_id in amounts
        for product_id, amount in enumerate(amounts[store_id])
    ]
    classes_df = run(
        jobs.abc_classes,
        fact_versions=rows,
        store_master=[STORES[0], make_store_master_row(2, "2", country="South")],
    )
    assert collect_sorted_rows(
        classes_df,
        "store_id",
        "sales_rank",
        "product_id",
        "running_amount",
        "abc_class",
    ) == [
        *[(1, 1, 0, 80, "A"), (1, 2, 1, 95, "B"), (1, 3, 2, 100, "C")],
        *[
            (2, 1, 1, 40, "A"),
            (2, 2, 2, 80, "A"),
            (2, 3, 0, 90, "B"),
            (2, 4, 3, 100, "B"),
        ],
    ]


def test_distribution_assigns_zero_weight_to_stores_with_net_returns(run):
    rows = [
        make_weekly_row(0, 1, sold_amount=30),
        make_weekly_row(0, store_id=2),
        make_weekly_row(0, 0, 1, store_id=2, product_id=2, sold_amount=10),
    ]
    rows += [make_weekly_row(0, 0, 2, store_id=3, sold_amount=-5)]
    distribution_df = run(
        jobs.product_distribution, fact_versions=rows, store_master=STORES
    ).drop("country", "week_end")
    assert collect_sorted_rows(distribution_df) == [
        (1, 3, 2, approx(2 / 3), 0.75),
        (2, 3, 1, approx(1 / 3), 0.25),
    ]


def test_exact_ten_percent_discount_in_corrected_week_counts_as_promotion(run):
    rows = [
        *[make_weekly_row(week, 10, sold_amount=100) for week in range(4)],
        make_weekly_row(4, 10, sold_amount=90.1),
    ]
    rows += [make_delivery_row(1, nth_week_end(3), sold_units=30, sold_amount=270)]
    assert collect_sorted_rows(run(jobs.promotion_uplift, fact_versions=rows)) == [
        (1, 1, 1, approx(0.1), 30, 10, 2)
    ]


def test_weeks_of_cover_uses_27_day_lookback_and_skips_missing_weeks(run):
    cover_df = run(
        jobs.weeks_of_cover,
        fact_versions=[
            make_weekly_row(0, 10, 20),
            make_weekly_row(3, 2, -3),
            make_weekly_row(4, -2, 5),
        ],
    )
    assert collect_sorted_rows(
        cover_df, "week_end", "weeks_seen", "weekly_rate", "cover_weeks"
    ) == [
        (nth_week_end(0), 1, 10, 2),
        (nth_week_end(3), 2, 6, 0),
        (nth_week_end(4), 2, 0, None),
    ]


def test_out_of_stock_rate_is_null_for_all_zero_week(run):
    rows = [
        make_weekly_row(0, 0, 5),
        make_weekly_row(0, product_id=2, dc_units=1),
        make_weekly_row(0, 0, 2, product_id=3),
        make_weekly_row(1),
    ]
    rows += [
        make_weekly_row(0, 0, -1, product_id=4, dc_units=1, transit_units=-1),
        make_weekly_row(0, 0, 1, store_id=9),
    ]
    assert collect_sorted_rows(
        run(jobs.out_of_stock_rate, fact_versions=rows, store_master=STORES)
    ) == [
        (7, nth_week_end(0), 4, 2, 1, True, 0.5),
        (7, nth_week_end(1), 1, 1, 0, False, None),
        (None, nth_week_end(0), 1, 0, 0, True, 0),
    ]


def test_missing_week_ends_stockout_spell(run):
    rows = [
        make_weekly_row(0, 10, 5),
        make_weekly_row(1, 4),
        make_weekly_row(2),
        make_weekly_row(4, 12),
        make_weekly_row(0, store_id=2),
    ]
    assert collect_sorted_rows(
        run(jobs.stockout_spells, fact_versions=rows).drop("product_id")
    ) == [
        (1, nth_week_end(1), nth_week_end(2), 2, 4, 10, 16),
        (1, nth_week_end(4), nth_week_end(4), 1, 12, 10, 0),
        (2, nth_week_end(0), nth_week_end(0), 1, 0, None, None),
    ]


def test_stock_is_idle_after_four_observations_without_sales(run):
    idle_weeks = {1: (1, 2, 4, 5), 2: (3, 4, 5), 3: (0, 1, 2, 3)}
    rows = [
        make_weekly_row(week, 0, 6 + week, store_id=store_id)
        for store_id in idle_weeks
        for week in idle_weeks[store_id]
    ]
    rows += [make_weekly_row(0, 1, 6), make_weekly_row(4, 1, 6, store_id=3)]
    assert collect_sorted_rows(run(jobs.idle_stock, fact_versions=rows)) == [
        (1, 1, nth_week_end(1), nth_week_end(5), 4, 11, nth_week_end(0))
    ]


def test_implied_receipts_use_only_consecutive_weeks(run):
    rows = [
        make_weekly_row(0, 9, 10),
        make_weekly_row(1, 4, 16),
        make_weekly_row(2, 1, 12),
        make_weekly_row(4, 9, 50),
        make_weekly_row(5, 5, 45),
        make_weekly_row(0, store_id=2),
    ]
    assert collect_sorted_rows(run(jobs.implied_receipts, fact_versions=rows)) == [
        (1, 1, 3, 1, 10, 3, 10)
    ]


def test_smoothed_baseline_caps_spikes_and_skips_stockout_weeks(run):
    rows = [
        make_weekly_row(0, 10, 1),
        make_weekly_row(1, 0, 0),
        make_weekly_row(2, 100, 1),
        make_weekly_row(5, -4, 1),
    ]
    assert collect_sorted_rows(run(smoothed_baseline, fact_versions=rows)) == [
        (1, 1, 3, nth_week_end(5), approx(0.7 * (7 + 0.3 * 31)))
    ]


def test_elasticity_requires_ten_observations_and_price_variation(run):
    prices = {
        (1, 1): [1, 2, 4, 1, 2],
        (1, 3): [2, 4, 8, 2, 4],
        (2, 1): [1, 2, 4] * 3,
        (3, 1): [2] * 10,
    }
    rows = [
        make_weekly_row(
            week,
            64 * store_id / price**2,
            product_id=product_id,
            store_id=store_id,
            sold_amount=64 * store_id / price,
        )
        for product_id, store_id in prices
        for week, price in enumerate(prices[product_id, store_id])
    ]
    assert collect_sorted_rows(run(price_elasticity, fact_versions=rows)) == [
        (1, 10, 2, approx(-2)),
        (2, 9, 1, None),
        (3, 10, 1, None),
    ]
