"""Inputs and output tables of the weekly load."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfweek import schemas
from shelfweek.concurrency import run_concurrently
from shelfweek.functions.keys import is_in_literals, any_of
from shelfweek.functions.parsing import parse_date
from shelfweek.operators import conform, load_audits, periods, sellout, snapshots
from shelfweek.operators.conform import FEEDS, SALES, STOCK, Feed
from shelfweek.operators.dimensions import FactLookups
from shelfweek.operators.joins import can_broadcast, materialize_if_large
from shelfweek.operators.lanes import (
    BUCKET_COLUMN,
    PeriodSizes,
    repartition_into_buckets,
    get_period_sizes,
    choose_bucket_size,
)
from shelfweek.plans.readers import NameFilter, read_lookups
from shelfweek.schemas import (
    BOOLEAN,
    DATE,
    FACT_KEY,
    FEED_MEASURES,
    LONG,
    TEXT,
    TOTAL,
    struct,
    types_of,
)
from shelfweek.sources.inputs import read_checked_input
from shelfweek.sources.scratch import materialize, scratch_scope
from shelfweek.sources.tables import Table

_BATCH_FIELDS = {"country": TEXT, "week_end": DATE}
_SELLOUT_FIELDS = {
    **_BATCH_FIELDS,
    "chain": TEXT,
    "store_name": TEXT,
    "barcode": TEXT,
    "found_in": TEXT,
}
_MEASURE_FIELDS = dict.fromkeys(FEED_MEASURES, TOTAL)

SELLOUT_SCHEMA = struct(
    **_SELLOUT_FIELDS, **dict.fromkeys(FACT_KEY, LONG), **_MEASURE_FIELDS
)
REJECTS_SCHEMA = struct(**_SELLOUT_FIELDS, reason=TEXT, **_MEASURE_FIELDS)
QUARANTINE_SCHEMA = struct(**types_of(schemas.MALFORMED_ROWS_SCHEMA), feed_rows=LONG)
RECONCILIATION_SCHEMA = struct(
    **_BATCH_FIELDS,
    measure_name=TEXT,
    source_total=TOTAL,
    joined_total=TOTAL,
    difference=TOTAL,
    is_equal=BOOLEAN,
)


@dataclass(frozen=True)
class Load:
    """The raw feeds and lookups of one load, with its country and week end date filters.

    A filter of ``None`` matches all countries or dates. If ``quarantines`` is set, the load also quarantines
    the malformed rows of its weeks, and rows with an unparseable date that landed in the load window.
    """

    raw_sales: DataFrame
    raw_stock: DataFrame
    lookups: FactLookups
    countries: NameFilter = None
    week_ends: Collection[date] | None = None
    quarantines: bool = True

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, countries: NameFilter = None
    ) -> "Load":
        readers = [
            partial(read_checked_input, spark, data_dir, feed.table, countries)
            for feed in FEEDS
        ]
        return cls(
            *run_concurrently(
                spark, *readers, partial(read_lookups, spark, data_dir, countries)
            ),
            countries,
        )

    def of_weeks(self, weeks: NameFilter) -> "Load":
        """Restrict the load to the sales weeks that end in the given ISO weeks."""
        return (
            self
            if weeks is None
            else replace(self, week_ends=periods.get_week_end_dates(weeks))
        )

    def has_country(self) -> Column:
        """Return a predicate matching rows from the load's countries."""
        return (
            lit(True)
            if self.countries is None
            else is_in_literals(col("country"), self.countries)
        )

    def takes(self, feed: Feed) -> Column:
        """Return a predicate matching raw rows in the load window. Does not filter by country."""
        if self.week_ends is None:
            return lit(True)
        in_window = periods.is_in_load_window(feed, self.week_ends)
        return (
            in_window | periods.is_undated_in_load_window(feed, self.week_ends)
            if self.quarantines
            else in_window
        )

    def taken(self, feed: Feed) -> DataFrame:
        """Return a feed's raw rows in the load window."""
        return (self.raw_sales if feed is SALES else self.raw_stock).filter(
            self.takes(feed)
        )

    def screened(self, feed: Feed) -> DataFrame:
        """Validate a feed's rows in the load window."""
        return conform.validate_feed(self.taken(feed), feed)

    def accepted(self, feeds: Sequence[Feed] = FEEDS) -> tuple[DataFrame, ...]:
        """Return the load's valid rows for each feed."""
        return tuple(
            conform.filter_valid_rows(replace(self, quarantines=False).screened(feed))
            for feed in feeds
        )

    def chosen_stock(self, chain_weeks: DataFrame) -> DataFrame:
        """Return the load's valid stock rows for the snapshots selected in ``chain_weeks``."""
        return snapshots.parse_chosen_snapshots(
            replace(self, quarantines=False).taken(STOCK), chain_weeks
        )

    def store_weeks(self, chain_weeks: DataFrame) -> DataFrame:
        """Return the distinct stores in each week's sales and selected stock, valid or not. Reads no measures."""
        sales, stock = map(replace(self, quarantines=False).taken, FEEDS)
        weekly_sales = sales.withColumn(
            "week_end", parse_date(SALES.date_text(SALES.period))
        )
        weekly_stock = snapshots.filter_chosen_snapshots(stock, chain_weeks)
        return (
            weekly_sales.select(*sellout.STORE_WEEK_KEY)
            .union(weekly_stock.select(*sellout.STORE_WEEK_KEY))
            .distinct()
        )

    def stacked(self) -> DataFrame:
        """Return the union of the load's sales and selected stock snapshots."""
        return sellout.union_raw_feeds(
            *map(replace(self, quarantines=False).taken, FEEDS)
        )

    def fact(self) -> DataFrame:
        """Return the load's fact rows without writing any table."""
        return sellout.build_fact(sellout.with_fact_key(self.stacked(), self.lookups))


class Warehouse:
    """The tables that weekly loads maintain in one directory. Overlapping loads do not create duplicates.

    ``sellout`` is overwritten by week and country. ``fact`` has no country column, so each loaded week of
    ``fact`` and ``rejects`` is rebuilt from the sell-out of all countries; loading one country
    therefore preserves the others' data. Loads are idempotent: rerun an interrupted load to recover.
    """

    sellout_schema = SELLOUT_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.fact = Table(spark, f"{folder}/fact", schemas.FACT_SCHEMA, ["time_id"])
        self.rejects = Table(spark, f"{folder}/rejects", REJECTS_SCHEMA, ["week_end"])
        self.sellout = Table(
            spark, f"{folder}/sellout", self.sellout_schema, ["week_end", "country"]
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, ["country"]
        )
        self.reconciliation = Table(
            spark, f"{folder}/reconciliation", RECONCILIATION_SCHEMA, ["country"]
        )

    def apply(self, load: Load) -> DataFrame:
        """Overwrite the weeks for which the load has sales, and return their stored fact rows.

        Each feed is scanned twice: once to profile it and once to join the selected rows. If the store lookup is
        too large to broadcast, each feed's store names are scanned a third time.
        """
        with scratch_scope(self.spark):
            *profiles, [sales] = run_concurrently(
                self.spark,
                *[partial(_profile_feed, load, feed) for feed in FEEDS],
                partial(load.accepted, [SALES]),
            )
            quarantine_tasks = (
                [partial(self._file_malformed, load, profiles)]
                if load.quarantines
                else []
            )
            fact_filter, *_ = run_concurrently(
                self.spark,
                partial(self._replace_weeks, load, profiles, sales),
                *quarantine_tasks,
            )
        return self.fact.read().filter(fact_filter)

    def quarantine_only(self, load: Load) -> None:
        """Quarantine the load's malformed rows without loading any other table."""
        with scratch_scope(self.spark):
            profile_tasks = [
                partial(_profile_feed, load, feed, only_malformed=True)
                for feed in FEEDS
            ]
            self._file_malformed(load, run_concurrently(self.spark, *profile_tasks))

    def write_checks(
        self, load: Load, joined: DataFrame, chain_weeks: DataFrame, week_filter: Column
    ) -> None:
        """Write the data quality check results for the sell-out rows that a load has just stored."""
        self.reconciliation.replace_rows(
            load_audits.reconcile(joined, chain_weeks), week_filter, load.has_country()
        )

    def _replace_weeks(
        self, load: Load, profiles: Sequence[DataFrame], sales: DataFrame
    ) -> Column:
        chain_weeks = materialize(
            snapshots.choose_snapshots(*map(conform.filter_valid_rows, profiles))
        )
        weeks, sizes, combined, stores, products = run_concurrently(
            self.spark,
            lambda: sellout.with_time_id(
                chain_weeks.select("week_end"), load.lookups.times
            )
            .distinct()
            .collect(),
            lambda: _count_rows_per_week(
                chain_weeks, conform.filter_valid_rows(profiles[FEEDS.index(STOCK)])
            ),
            lambda: sellout.union_sales_and_stock(
                sales, load.chosen_stock(chain_weeks)
            ),
            lambda: materialize_if_large(load.lookups.stores),
            lambda: materialize_if_large(load.lookups.products),
        )
        repartition = partial(
            repartition_into_buckets,
            period="week_end",
            sizes=sizes,
            lane_rows=choose_bucket_size(self.spark, sizes),
        )
        if not can_broadcast(stores):
            # Co-partition the store IDs with the feed rows; a plain join would shuffle and sort all rows again.
            store_weeks = sellout.with_store_id(load.store_weeks(chain_weeks), stores)
            stores = repartition(
                materialize(store_weeks.filter(col("store_id").isNotNull())),
                ["store_name"],
            )
        # Bucketing by store compresses far better. Rows without a store could cause skew, so spread them by barcode.
        bucket_key = coalesce("store_name", "barcode")
        aggregated = sellout.aggregate_sellout(
            repartition(combined, [bucket_key]), per=[BUCKET_COLUMN]
        )
        enriched = sellout.with_fact_key(
            aggregated, replace(load.lookups, stores=stores, products=products)
        )
        if not can_broadcast(products):
            # After a shuffle join on barcode, each task would otherwise write a small file for every week.
            enriched = enriched.hint("rebalance", *self.sellout.partition_by)
        fact_filter = is_in_literals(
            col("time_id"), {week.time_id for week in weeks} - {None}
        )
        week_filter = is_in_literals(col("week_end"), [week.week_end for week in weeks])
        self.sellout.replace_partitions(
            enriched, covering=week_filter & load.has_country()
        )

        sellout_df = self.sellout.read().filter(week_filter)
        run_concurrently(
            self.spark,
            lambda: self.fact.replace_partitions(
                sellout.build_fact(sellout_df, period="time_id"), covering=fact_filter
            ),
            lambda: self.rejects.replace_partitions(
                sellout.rejects(sellout_df), covering=week_filter
            ),
            lambda: self.write_checks(
                load, sellout_df.filter(load.has_country()), chain_weeks, week_filter
            ),
        )
        return fact_filter

    def _file_malformed(self, load: Load, profiles: Sequence[DataFrame]) -> None:
        in_window = any_of(
            (col("feed") == feed.name) & load.takes(feed) for feed in FEEDS
        )
        self.quarantine.replace_rows(
            conform.union_malformed_rows(*profiles, keep=["feed_rows"]),
            in_window,
            load.has_country(),
        )


def _count_rows_per_week(chain_weeks: DataFrame, daily_stock: DataFrame) -> PeriodSizes:
    """Count each week's sales and selected stock rows from the per-chain aggregates."""
    snapshot_key = F.struct("country", "chain", "snapshot_date").alias("snapshot")
    sales_counts = chain_weeks.select(snapshot_key, "week_end", "sales_rows")
    row_counts = sales_counts.join(
        daily_stock.select(snapshot_key, "feed_rows"), "snapshot", "left"
    ).fillna(0)
    return get_period_sizes(
        row_counts.withColumn("rows", col("sales_rows") + col("feed_rows")),
        "week_end",
        "rows",
    )


def _profile_feed(load: Load, feed: Feed, only_malformed: bool = False) -> DataFrame:
    """Aggregate a feed's valid rows per chain and retain its malformed rows in full, in a single pass."""
    validated = load.screened(feed)
    if only_malformed:
        validated = validated.filter(col("bad_column").isNotNull())
    return materialize(
        snapshots.aggregate_by_chain(
            validated, feed, also_by=conform.VALIDATION_COLUMNS
        )
    )
