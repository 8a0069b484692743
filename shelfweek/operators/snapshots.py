"""Align daily stock snapshots with sales weeks.

Snapshot selection runs on aggregates with one row per chain and day, never on individual feed
rows, so its cost does not grow with the number of stores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    max_by,
    month,
    sequence,
    struct,
    when,
    year,
)

from shelfweek.functions.measures import sum_measure, sum_measures
from shelfweek.functions.parsing import date_variants_array
from shelfweek.operators.conform import (
    SALES,
    STOCK,
    Feed,
    parse_valid_rows,
    get_reported_periods,
)
from shelfweek.operators.joins import join_lookup
from shelfweek.schemas import SALES_MEASURES, STOCK_MEASURES

LOOKBACK_DAYS = 6

# The output columns of ``build_chain_weeks`` that identify the selected snapshot.
SNAPSHOT_SELECTION_COLUMNS = ("country", "chain", "week_end", "snapshot_date")


def aggregate_by_chain(
    df: DataFrame, feed: Feed, *extra_aggs: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Count (``feed_rows``) and sum typed rows per country, chain and period, adding any ``extra_aggs``."""
    grouped = df.groupBy("country", "chain", feed.period, *also_by)
    return grouped.agg(
        count("*").alias("feed_rows"), *sum_measures(feed.measures), *extra_aggs
    )


def build_chain_weeks(
    sales: DataFrame, stock: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Run ``choose_snapshots`` on accepted feed rows."""
    return choose_snapshots(
        aggregate_by_chain(sales, SALES),
        aggregate_by_chain(stock, STOCK),
        lookback_days,
    )


def choose_snapshots(
    weekly_sales: DataFrame, daily_stock: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Select a stock snapshot for each chain in each of its country's sales weeks.

    Both inputs come from ``aggregate_by_chain``. A snapshot dated on the week's last day is always
    selected. Otherwise, a non-null chain with sales in the week falls back to its latest snapshot in the
    preceding ``lookback_days``. ``snapshot_date`` is null if none qualifies. The output also includes
    ``sales_rows``, the number of ``snapshot_days`` in the lookback window, and the totals of the sales
    and of the selected snapshot.
    """
    snapshot_date = col("snapshot_date")
    candidate_week_ends = sequence(
        snapshot_date, date_add(snapshot_date, lookback_days)
    )
    candidates = daily_stock.withColumn("week_end", explode(candidate_week_ends))
    chain_weeks = (
        weekly_sales.withColumnRenamed("feed_rows", "sales_rows")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("country", "week_end", "chain")
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            count(snapshot_date).alias("snapshot_days"),
            F.max(snapshot_date).alias("snapshot_date"),
            *sum_measures(SALES_MEASURES),
            *[max_by(name, snapshot_date).alias(name) for name in STOCK_MEASURES],
        )
    )
    selling_chains = count("sales_rows").over(Window.partitionBy("country", "week_end"))
    is_lookback_allowed = col("chain").isNotNull() & col("sales_rows").isNotNull()
    is_selected = (snapshot_date == col("week_end")) | is_lookback_allowed
    return (
        chain_weeks.withColumn("selling_chains", selling_chains)
        .filter(col("selling_chains") > 0)
        .drop("selling_chains")
        .withColumns(
            {
                name: when(is_selected, col(name))
                for name in ("snapshot_date", *STOCK_MEASURES)
            }
        )
    )


def chosen_stock(stock: DataFrame, weeks: DataFrame) -> DataFrame:
    """Filter stock to the snapshots selected by ``build_chain_weeks``, adding ``week_end`` and ``lag_days``.

    A snapshot is included in full or not at all, once for each week it was selected for.
    """
    return _with_lag_days(_join_chosen_snapshots(stock, weeks))


def parse_chosen_snapshots(raw_stock: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return the ``chosen_stock`` of a raw feed's valid rows, parsing only the selected snapshots.

    Rows are filtered on their raw date string, which keeps one row in seven for a chain that reports daily.
    """
    return _with_lag_days(
        parse_valid_rows(
            filter_chosen_snapshots(raw_stock, weeks), STOCK, keep=["week_end"]
        )
    )


def filter_chosen_snapshots(raw_stock: DataFrame, weeks: DataFrame) -> DataFrame:
    """Filter raw rows, valid or not, to the snapshots selected by ``build_chain_weeks``, adding ``week_end``."""
    date_variants = weeks.withColumn(
        "snapshot_date", explode(date_variants_array(col("snapshot_date")))
    )
    return _join_chosen_snapshots(raw_stock, date_variants)


def stock_asof(
    raw_sales: DataFrame, raw_stock: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the typed stock rows for each week of accepted sales, using a backward as-of join per chain."""
    weeks = build_chain_weeks(
        get_reported_periods(raw_sales, SALES),
        get_reported_periods(raw_stock, STOCK),
        lookback_days,
    )
    return parse_chosen_snapshots(raw_stock, weeks)


def _join_chosen_snapshots(stock: DataFrame, weeks: DataFrame) -> DataFrame:
    # A struct makes the join key null-safe, so a null chain keeps its stock dated on ``week_end``.
    chain_key = struct("chain").alias("chain_key")
    selected = weeks.filter(col("snapshot_date").isNotNull())
    selected = selected.select("country", chain_key, "snapshot_date", "week_end")
    join_keys = ("country", "chain_key", "snapshot_date")
    return join_lookup(stock.select("*", chain_key), selected, join_keys, "inner").drop(
        "chain_key"
    )


def _with_lag_days(df: DataFrame) -> DataFrame:
    leading_cols = ("country", "week_end", "snapshot_date")
    other_cols = [name for name in df.columns if name not in leading_cols]
    return df.select(*leading_cols, lag_days().alias("lag_days"), *other_cols)


def lag_days() -> Column:
    """Return the number of days from ``snapshot_date`` to ``week_end``."""
    return datediff("week_end", "snapshot_date")


def assign_weeks(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Map each snapshot date to the latest-ending sales week that contains it, and count all matching weeks.

    Weeks may have any length. Each is exploded into the months it overlaps, which turns the interval
    join into an equi-join that compares a date only with nearby weeks.
    """
    start = col("week_start")
    end = col("week_end")
    day = col("snapshot_date")
    months = sequence(_month_number(start), _month_number(end))
    weeks = sales.select("country", start, end).distinct().filter(start <= end)
    daily_stock = stock.groupBy("country", day).agg(
        count("*").alias("stock_rows"), sum_measure("store_units").alias("store_units")
    )
    candidates = daily_stock.withColumn("month", _month_number(day)).join(
        weeks.withColumn("month", explode(months)), ["country", "month"], "left"
    )
    matching_week_end = when(day.between(start, end), end)
    return (
        candidates.groupBy(*daily_stock.columns)
        .agg(
            F.max(matching_week_end).alias("week_end"),
            count(matching_week_end).alias("matching_weeks"),
        )
        .select(
            "country",
            "snapshot_date",
            "week_end",
            "matching_weeks",
            "stock_rows",
            "store_units",
        )
    )


def _month_number(day: Column) -> Column:
    return year(day) * 12 + month(day)
