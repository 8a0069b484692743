"""Test approximate aggregates against exact results, and models against holdout data."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from shelfweek.models import segments
from shelfweek.models.linear import LinearModel
from shelfweek.operators import sales_reports
from shelfweek.plans import statements
from shelfweek.plans.audits import jobs as audits
from shelfweek.plans.estimates import jobs
from shelfweek.plans.reports import jobs as reports
from tests.builders import (
    WEEK_END,
    make_delivery_row,
    make_store_master_row,
    make_product_row,
    collect_sorted_rows,
    make_sales_row,
    stock,
    read_table_rows,
    nth_week_end,
    write_tables,
)
from tests.compare import connect


def query_exact_result(data_dir: str, statement_name: str, query: str) -> list[tuple]:
    """Run a query with the named SQL statement available as the ``base`` CTE."""
    base_sql = statements.compose_statement(
        statement_name, statements.read_sql_sources(statements.SQL_DIR)
    )
    return connect(data_dir).sql(f"WITH base AS ({base_sql}) {query}").fetchall()


def is_close_count(estimate: int, true: int) -> bool:
    return abs(estimate - true) <= max(2, 0.05 * true)


def make_weekly_histories(seed: int, weeks: range) -> list[dict]:
    rng = random.Random(seed)
    return [
        make_delivery_row(
            0,
            nth_week_end(week),
            store_id=store_id,
            sold_units=rng.randint(-1, 9),
            store_units=rng.randint(0, 4),
        )
        for store_id in range(30)
        for week in weeks
    ]


def test_approx_selling_stores_is_close_to_exact_counts_for_products_with_sales(
    spark, small_dir
):
    exact_rows = query_exact_result(
        small_dir,
        "shelf_weeks",
        """SELECT product_id, label, sum(sold_units), count(DISTINCT store_id)
        FROM (SELECT *, unnest([strftime(week_end, '%Y-%m'), 'All']) AS label FROM base WHERE sold_units > 0)
        GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_rows(reports.approx_selling_stores(spark, small_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    assert all(
        is_close_count(estimate[3], exact[3])
        for estimate, exact in zip(estimates, exact_rows)
    )


def test_weekly_sketches_are_compact_and_mergeable_at_high_cardinality(spark):
    history_df = spark.range(300_000).selectExpr(
        "1 AS product_id",
        "id DIV 2 AS store_id",
        "date_add(DATE '2021-01-03', 7 * INT(id % 4)) AS week_end",
        "1 AS sold_units",
    )
    sketches_df = sales_reports.build_weekly_store_sketches(history_df)
    assert sketches_df.select(F.max(length("sketch"))).first()[0] < 20_000
    assert all(
        is_close_count(row.stores, 150_000)
        for row in sales_reports.selling_stores(sketches_df).collect()
    )


def test_approx_feed_coverage_is_close_to_exact_counts(spark, small_dir):
    exact_rows = query_exact_result(
        small_dir,
        "conform_stock",
        """SELECT country, snapshot_date, count(*), count(DISTINCT store_name), count(DISTINCT barcode),
            count(DISTINCT (store_name, barcode))
        FROM base WHERE store_name IS NOT NULL AND barcode <> 'No Definido' GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_rows(audits.approx_feed_coverage(spark, small_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    assert all(
        all(map(is_close_count, estimate[3:], exact[3:]))
        for estimate, exact in zip(estimates, exact_rows)
    )


def test_approx_price_quantiles_have_rank_error_within_one_percent(spark, small_dir):
    exact_rows = query_exact_result(
        small_dir,
        "conform_sales",
        """SELECT country, barcode, list_sort(list(sold_amount::DOUBLE / sold_units::DOUBLE))
        FROM base WHERE sold_units > 0 AND sold_amount > 0 AND barcode <> 'No Definido' GROUP BY ALL ORDER BY ALL""",
    )
    estimates = collect_sorted_rows(audits.approx_price_quantiles(spark, small_dir))
    assert [row[:3] for row in estimates] == [
        (*row[:2], len(row[2])) for row in exact_rows
    ]
    for estimate, (*_, prices) in zip(estimates, exact_rows):
        for percentile, price in zip((10, 50, 90), estimate[3:]):
            min_rank = max(1, (percentile - 1) * len(prices) // 100)
            max_rank = math.ceil((percentile + 1) * len(prices) / 100)
            assert prices[min_rank - 1] - 1e-9 <= price <= prices[max_rank - 1] + 1e-9


def test_demand_forecast_outperforms_naive_baseline(spark, small_dir, tmp_path):
    forecast_df = jobs.demand_forecast(spark, small_dir, str(tmp_path))
    expected = query_exact_result(
        small_dir,
        "shelf_weeks",
        """, known AS (
            SELECT product_id, store_id, cutoff, arg_max(sold_units, week_end) AS naive, unnest([1, 2, 3, 4]) AS horizon
            FROM (SELECT *, max(week_end) OVER () - 28 AS cutoff FROM base) WHERE week_end <= cutoff
            GROUP BY product_id, store_id, cutoff
        )
        SELECT product_id, store_id, horizon, week_end, sold_units, naive
        FROM (SELECT *, cutoff + 7 * horizon AS week_end FROM known)
        LEFT JOIN base USING (product_id, store_id, week_end)
        ORDER BY ALL""",
    )
    assert collect_sorted_rows(forecast_df.drop("forecast_units")) == expected

    units_pdf = (
        forecast_df.select("actual_units", "naive_units", "forecast_units")
        .toPandas()
        .astype(float)
    )
    assert (
        np.isfinite(units_pdf.forecast_units).all()
        and (units_pdf.forecast_units >= 0).all()
    )
    log_units_pdf = np.log1p(units_pdf.dropna().clip(lower=0))
    mean_errors = log_units_pdf.sub(log_units_pdf.actual_units, axis=0).abs().mean()
    assert mean_errors.forecast_units < 0.9 * mean_errors.naive_units
    errors = read_table_rows(
        spark, tmp_path / "forecast_errors", "horizon", "forecast_error", "naive_error"
    )
    assert [
        horizon
        for horizon, forecast_error, naive_error in errors
        if forecast_error < naive_error
    ] == [1, 2, 3, 4]
    assert LinearModel.load(spark, str(tmp_path / "model")).weights


def test_holdout_weeks_do_not_leak_into_forecast(spark, tmp_path):
    def compute_forecasts(seed: int) -> list[float]:
        rows = make_weekly_histories(0, range(10)) + make_weekly_histories(
            seed, range(10, 14)
        )
        result_df = jobs.demand_forecast(
            spark, write_tables(tmp_path / str(seed), fact_versions=rows)
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                result_df, "store_id", "horizon", "forecast_units"
            )
        ]

    assert compute_forecasts(1) == pytest.approx(compute_forecasts(2))


def test_orders_replenish_active_store_products_to_forecast_demand(spark, tmp_path):
    rows = [
        make_delivery_row(
            0,
            nth_week_end(week),
            store_id=store_id,
            sold_units=10,
            store_units=store_units,
            transit_units=3,
        )
        for store_id, store_units, num_weeks in [(1, 5, 9), (2, 40, 9), (3, 0, 6)]
        for week in range(num_weeks)
    ]
    orders_df = jobs.replenishment_orders(
        spark, write_tables(tmp_path, fact_versions=rows), cover_weeks=3
    )
    assert collect_sorted_rows(
        orders_df, "store_id", "week_end", "forecast_units", "order_units"
    ) == [
        (1, nth_week_end(8), pytest.approx(30), 22),
    ]


def test_orders_apply_corrections_round_up_and_handle_missing_snapshots(run):
    # Stores 2 and 3 are single-store chains: store 2 reported no stock in the last week, and store 3 never reported any.
    rows = [
        make_delivery_row(
            int(week == 9),
            nth_week_end(week),
            store_id=store_id,
            sold_units=10,
            store_units=store_units,
        )
        for week in range(10)
        for store_id, store_units in [
            (1, 19.7),
            (2, 0 if week == 9 else 15),
            (3, 0),
            (4, 20),
        ]
    ]
    store_rows = [
        make_store_master_row(store_id, "code", chain_id=chain_id)
        for store_id, chain_id in [(1, 1), (2, 2), (3, 3), (4, 1)]
    ]
    orders_df = run(
        jobs.replenishment_orders, fact_versions=rows, store_master=store_rows
    )
    assert collect_sorted_rows(
        orders_df, "store_id", "week_end", "stock_week", "order_units"
    ) == [
        (1, nth_week_end(9), nth_week_end(9), 1),
        (2, nth_week_end(9), nth_week_end(8), 5),
        (3, nth_week_end(9), None, None),
    ]


def test_stockout_risk_exceeds_auc_threshold_on_holdout_weeks(
    spark, small_dir, tmp_path
):
    risk_df = jobs.stockout_risk(spark, small_dir, str(tmp_path))
    expected = query_exact_result(
        small_dir,
        "shelf_weeks",
        """SELECT product_id, store_id, this.week_end, this.store_units, later.store_units <= 0
        FROM base AS this JOIN base AS later USING (product_id, store_id)
        WHERE later.week_end = this.week_end + 7 AND this.store_units > 0
            AND this.week_end >= (SELECT max(week_end) - 28 FROM base)
        ORDER BY ALL""",
    )
    assert collect_sorted_rows(risk_df.drop("risk")) == expected

    scored_pdf = risk_df.select("risk", "went_empty").toPandas()
    stockout_scores = scored_pdf.risk[scored_pdf.went_empty].to_numpy()
    in_stock_scores = scored_pdf.risk[~scored_pdf.went_empty].to_numpy()
    auc = (np.sign(stockout_scores[:, None] - in_stock_scores).mean() + 1) / 2
    assert scored_pdf.risk.between(0, 1).all() and auc > 0.8
    assert read_table_rows(spark, tmp_path / "risk_quality", "area_under_roc") == [
        (pytest.approx(auc, abs=0.002),)
    ]


def test_future_weeks_do_not_leak_into_stockout_risk(spark, tmp_path):
    def compute_risks(seed: int) -> list[float]:
        rows = make_weekly_histories(0, range(10)) + make_weekly_histories(
            seed, range(10, 14)
        )
        result_df = jobs.stockout_risk(
            spark, write_tables(tmp_path / str(seed), fact_versions=rows)
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                result_df.where(col("week_end") == nth_week_end(9)), "store_id", "risk"
            )
        ]

    baseline_risks = compute_risks(1)
    assert baseline_risks and baseline_risks == pytest.approx(compute_risks(2))


def test_models_handle_constant_training_data(spark, tmp_path):
    rows = [
        make_delivery_row(
            0, nth_week_end(week), store_id=store_id, sold_units=3, store_units=5
        )
        for week in range(9)
        for store_id in (1, 2)
    ]
    data_dir = write_tables(tmp_path, fact_versions=rows)
    assert [
        row.forecast_units for row in jobs.demand_forecast(spark, data_dir).collect()
    ] == pytest.approx([3] * 8)
    assert all(
        0 < row.risk < 0.2 for row in jobs.stockout_risk(spark, data_dir).collect()
    )


def test_stores_are_assigned_to_nearest_segment_centroid(spark, small_dir, tmp_path):
    sales = query_exact_result(
        small_dir,
        "shelf_weeks",
        """SELECT store_id, coalesce(grouped, '-'), sum(sold_units)::DOUBLE
        FROM base
        LEFT JOIN (SELECT product_id, min(product_group) AS grouped FROM product_dim GROUP BY ALL) USING (product_id)
        WHERE sold_units > 0 GROUP BY ALL""",
    )
    units_pdf = pd.DataFrame(sales).pivot(index=0, columns=1, values=2).fillna(0)
    profiles_pdf = units_pdf.div(units_pdf.sum(axis=1), axis=0)
    result_pdf = (
        jobs.store_segments(spark, small_dir, str(tmp_path))
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )

    centroids_pdf = profiles_pdf.groupby(result_pdf.segment).mean()
    squared_distances = (
        (profiles_pdf.to_numpy()[:, None, :] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids_pdf.index) == [0, 1, 2, 3]
    assert list(result_pdf.squared_distance) == pytest.approx(
        list(squared_distances[range(len(result_pdf)), result_pdf.segment])
    )
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.98
    segment_sizes = read_table_rows(
        spark, tmp_path / "segment_profiles", "segment", "stores"
    )
    assert dict(segment_sizes) == dict(result_pdf.segment.value_counts())


@pytest.mark.parametrize(
    ("shares", "used"),
    [([0.5] * 3, 1), ([0.0, 1.0, 1.0], 2), ([0.0] * 500 + [1e-9, 2e-9, 1.0], 4)],
)
def test_distinct_profiles_get_separate_segments_up_to_segment_limit(
    spark, shares, used
):
    profiles_df = spark.createDataFrame(
        [([share, 1 - share],) for share in shares], "profile array<double>"
    ).coalesce(1)
    assignments = (
        segments.segment_stores(profiles_df, 4)
        .select("profile", "segment")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.segment for row in assignments}) == used


def test_missing_stock_is_imputed_from_history_with_fallback_to_typical_cover(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        sellout_feed=[
            *[make_sales_row("2", nth_week_end(week)) for week in range(3)],
            make_sales_row("4", chain="Silent"),
            make_sales_row(country="South"),
        ],
        stock_feed=[stock("8", nth_week_end(0)), stock("12", nth_week_end(2))],
    )
    estimates = collect_sorted_rows(
        jobs.missing_stock_estimate(spark, data_dir),
        "country",
        "chain",
        "week_end",
        "method",
        "estimated_units",
    )
    assert estimates == [
        ("North", "A", nth_week_end(1), "shelf_history", pytest.approx(10, rel=0.05)),
        ("North", "Silent", WEEK_END, "usual_cover", pytest.approx(20, rel=0.05)),
        ("South", "A", WEEK_END, "none", None),
    ]


def test_stock_imputation_outperforms_forward_fill_on_holdout_week(
    spark, small_dir, tmp_path
):
    connection = connect(small_dir)
    connection.execute(f"COPY (FROM sellout_feed) TO '{tmp_path}/sellout_feed.parquet'")
    is_holdout = f"try_strptime(snapshot_date, '%d-%m-%Y') BETWEEN DATE '{WEEK_END}' - 6 AND DATE '{WEEK_END}'"
    connection.execute(
        f"COPY (FROM stock_feed WHERE NOT {is_holdout}) TO '{tmp_path}/stock_feed.parquet'"
    )
    actual_stock = defaultdict(dict)
    for week_end, *key, units in query_exact_result(
        small_dir,
        "enrich_sellout",
        "SELECT week_end, country, chain, store_name, barcode, store_units::DOUBLE FROM base WHERE found_in = 'both'",
    ):
        actual_stock[week_end][tuple(key)] = units

    estimates_df = jobs.missing_stock_estimate(spark, str(tmp_path)).where(
        col("week_end") == WEEK_END
    )
    errors = np.abs(
        [
            np.array([units, actual_stock[nth_week_end(-1)][tuple(key)], 0])
            - actual_stock[WEEK_END][tuple(key)]
            for *key, units in collect_sorted_rows(
                estimates_df,
                "country",
                "chain",
                "store_name",
                "barcode",
                "estimated_units",
            )
            if tuple(key) in actual_stock[WEEK_END]
            and tuple(key) in actual_stock[nth_week_end(-1)]
        ]
    )
    imputation_mae, forward_fill_mae, zero_fill_mae = errors.mean(axis=0)
    assert (
        len(errors) > 1000 and imputation_mae < 0.9 * forward_fill_mae < zero_fill_mae
    )


def test_recommendations_rank_holdout_product_first_for_each_store(spark, tmp_path):
    rng = random.Random(10)
    products_by_group = {"Soap": range(1, 9), "Tea": range(11, 19)}
    holdout_by_store, rows = {}, []
    for store_id in range(40):
        assortment = list(products_by_group["Soap" if store_id < 25 else "Tea"])
        holdout_by_store[store_id] = assortment.pop(rng.randrange(len(assortment)))
        rows += [
            make_delivery_row(
                0,
                product_id=product_id,
                store_id=store_id,
                sold_units=rng.randint(5, 9),
            )
            for product_id in assortment
        ]
    rows.append(make_delivery_row(0, product_id=99, store_id=0, sold_units=1))
    data_dir = write_tables(
        tmp_path,
        fact_versions=rows,
        product_dim=[
            make_product_row(product_id, product_group=group)
            for group, product_ids in products_by_group.items()
            for product_id in product_ids
        ]
        + [make_product_row(99, country="South")],
        store_master=[
            make_store_master_row(store_id, str(store_id))
            for store_id in holdout_by_store
        ],
    )
    recommendations = collect_sorted_rows(
        jobs.assortment_recommendations(spark, data_dir, top=20),
        "store_id",
        "recommendation_rank",
        "product_id",
    )

    assert {
        store_id: product_id
        for store_id, rank, product_id in recommendations
        if rank == 1
    } == holdout_by_store
    assortment = {(row["store_id"], row["product_id"]) for row in rows}
    candidate_pairs = {
        (store_id, product_id)
        for store_id in holdout_by_store
        for product_ids in products_by_group.values()
        for product_id in product_ids
    } - assortment
    assert {
        (store_id, product_id) for store_id, _, product_id in recommendations
    } == candidate_pairs
