"""Forecasting, risk scoring and recommendation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfweek.concurrency import run_concurrently
from shelfweek.models import assortment, demand, segments, stock_gaps, stockouts
from shelfweek.models.linear import LinearModel
from shelfweek.operators import restate, sellout, shelves, snapshots
from shelfweek.plans.readers import (
    read_corrected_history,
    read_dated_fact,
    read_feeds,
    read_history,
)
from shelfweek.sources.inputs import read_input
from shelfweek.sources.scratch import materialize, resolve_output_dir
from shelfweek.sources.tables import save


def smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate baseline weekly demand per store and product, damping promotion peaks and skipping out-of-stock weeks."""
    return demand.estimate_baseline(read_history(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity by comparing weeks within the same store."""
    return demand.estimate_elasticity(read_history(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest store-product sales forecasts against actuals, holding out the last four stored weeks.

    Writes the weights to ``model``, the predictions to ``forecasts``, and the error per horizon,
    alongside that of a naive last-week baseline, to ``forecast_errors``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "demand_forecast")
    dated_fact = read_dated_fact(spark, data_dir)
    history = shelves.shelf_weeks(dated_fact)
    cutoff = demand.holdout_cutoff(dated_fact)
    origins = materialize(demand.build_forecast_origins(history, cutoff))
    model = demand.fit_forecast(origins)
    forecasts_with_actuals = demand.with_actuals(
        demand.forecast(origins, model, cutoff), history, cutoff
    )
    forecasts, _ = run_concurrently(
        spark,
        lambda: save(forecasts_with_actuals, f"{output_dir}/forecasts"),
        lambda: model.save(spark, f"{output_dir}/model"),
    )
    save(demand.forecast_errors(forecasts), f"{output_dir}/forecast_errors")
    return forecasts


def replenishment_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cover_weeks: int = 2
) -> DataFrame:
    """Propose orders covering the next ``cover_weeks`` weeks for each store-product pair in the latest week.

    Uses the ``demand_forecast`` model, fitted on the fact table with all deliveries applied. If a chain sent no
    snapshot, the last reported stock is forward-filled and ``stock_week`` indicates its age. Writes ``orders``.
    """
    corrected_history = materialize(read_corrected_history(spark, data_dir))
    history = materialize(
        demand.forward_fill_stock(
            corrected_history, read_input(spark, data_dir, "store_master")
        )
    )
    latest_week = demand.latest_week(history)
    origins = materialize(demand.build_forecast_origins(history, latest_week))
    forecasts = demand.forecast(origins, demand.fit_forecast(origins), latest_week)
    orders = demand.propose_orders(
        forecasts, history.filter(col("week_end") == latest_week), cover_weeks
    )
    return save(
        orders, f"{resolve_output_dir(spark, out_dir, 'replenishment_orders')}/orders"
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the next-week stockout probability of in-stock store-product pairs for the last four stored weeks.

    The model is trained on the preceding weeks. Writes the weights to ``model``, the scores to
    ``risks``, and the area under the ROC curve to ``risk_quality``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stockout_risk")
    dated_fact = read_dated_fact(spark, data_dir)
    cutoff, examples = run_concurrently(
        spark,
        lambda: demand.holdout_cutoff(dated_fact),
        lambda: materialize(
            stockouts.build_risk_examples(shelves.shelf_weeks(dated_fact)).dropna(
                subset="went_empty"
            )
        ),
    )
    is_held_out = col("week_end") >= cutoff
    stockouts.fit_risk_model(examples.filter(~is_held_out)).save(
        spark, f"{output_dir}/model"
    )
    model = LinearModel.load(spark, f"{output_dir}/model")
    risk_scores = save(
        stockouts.score_risk(examples.filter(is_held_out), model), f"{output_dir}/risks"
    )
    save(stockouts.area_under_roc(risk_scores), f"{output_dir}/risk_quality")
    return risk_scores


def store_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segment_count: int = 4,
) -> DataFrame:
    """Cluster stores into segments by their sales mix across product groups.

    Writes each segment's size and mean profile to ``segment_profiles``.
    """
    products = read_input(spark, data_dir, "product_dim")
    product_groups = segments.get_product_groups(products)
    profiles = materialize(
        segments.build_store_profiles(
            read_history(spark, data_dir), products, product_groups
        )
    )
    assignments = segments.segment_stores(profiles, segment_count)
    output_dir = resolve_output_dir(spark, out_dir, "store_segments")
    save(
        segments.describe_segments(assignments, product_groups),
        f"{output_dir}/segment_profiles",
    )
    return assignments.drop("profile")


def missing_stock_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute store stock for chain-weeks with sales but no snapshot in the lookback window.

    The fact table shows zero stock for these. Returns one row per store and barcode with sales in such a chain-week.
    """
    sales, stock = read_feeds(spark, data_dir)
    chain_weeks = materialize(
        snapshots.build_chain_weeks(sales, stock).select(
            *snapshots.SNAPSHOT_SELECTION_COLUMNS
        )
    )
    sales_and_stock = sellout.aggregate_sellout(
        sellout.union_sales_and_stock(sales, snapshots.chosen_stock(stock, chain_weeks))
    )
    return stock_gaps.impute_stock_gaps(
        materialize(stock_gaps.build_shelf_observations(sales_and_stock, chain_weeks))
    )


def assortment_recommendations(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Recommend products that each store has never reported and that sell best in similar stores.

    Stores are similar if they have the same country and best-selling product group.
    """
    fact = restate.replay_deliveries(
        read_input(spark, data_dir, "fact_versions"), restate.FACT_RULES
    )
    master, products = (
        read_input(spark, data_dir, name) for name in ("store_master", "product_dim")
    )
    return assortment.recommend_products(
        materialize(assortment.build_store_assortment(fact, master, products)),
        products,
        top,
    )
