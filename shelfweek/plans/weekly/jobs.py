"""Jobs that load the weekly fact table, which has one row per product, store and week."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, row_number

from shelfweek.concurrency import run_concurrently
from shelfweek.functions.measures import sum_measures
from shelfweek.functions.weeks import business_date, iso_week_token, reporting_weeks
from shelfweek.layouts import ARCHIVE_KINDS, LISTING_SHEET, WAREHOUSE_FACT
from shelfweek.operators import load_audits, sellout, triage
from shelfweek.operators.dimensions import FactLookups
from shelfweek.operators.joins import join_lookup
from shelfweek.plans.readers import NameFilter, read_lookups, read_triage
from shelfweek.plans.restatement.stored_fact import upsert_weeks, open_stored_fact
from shelfweek.plans.stores.jobs import onboard_stores_end_to_end
from shelfweek.plans.weekly.backfill import Backfill
from shelfweek.plans.weekly.closing import WeeklyClose
from shelfweek.plans.weekly.load import Load, Warehouse
from shelfweek.plans.weekly.recovery import RejectRecovery
from shelfweek.schemas import FACT_KEY, FACT_MEASURES, FEED_MEASURES
from shelfweek.sources import archives, exports
from shelfweek.sources.inputs import read_input
from shelfweek.sources.landing import read_landed_files
from shelfweek.sources.scratch import materialize, resolve_output_dir
from shelfweek.sources.tables import Table, save
from shelfweek.sources.workbooks import BannerLayout, read_sheet_table

logger = logging.getLogger(__name__)

# The run date is always passed in rather than read from the system clock, so that runs are reproducible.
# This default matches the sample data; the CLI requires an explicit date.
DEFAULT_AS_OF = date(2021, 1, 13)


def weekly_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Build the fact table from the raw sales and stock feeds, with one row per product, store and week.

    Each week's sales are joined with each chain's latest stock snapshot of that week. ``countries`` and ISO
    ``weeks`` filter the load. Besides ``fact`` and the ``sellout`` table it is aggregated from, the job writes
    malformed rows to ``quarantine``, rows with a missing ID to ``rejects``, and a comparison of
    joined and source totals to ``reconciliation``.
    """
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir, "weekly_fact"))
    return warehouse.apply(Load.read(spark, data_dir, countries).of_weeks(weeks))


def weekly_fact_repaired(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Load the weekly fact table after filling in the IDs of unmapped stores from the store master.

    Writes the IDs applied in this run to ``store_patches``, in addition to the ``weekly_fact`` outputs.
    """
    folder = resolve_output_dir(spark, out_dir, "weekly_fact_repaired")
    load, patches = run_concurrently(
        spark,
        lambda: Load.read(spark, data_dir, countries).of_weeks(weeks),
        lambda: save(
            triage.store_patches(read_triage(spark, data_dir, countries)),
            f"{folder}/store_patches",
        ),
    )
    return Warehouse(spark, folder).apply(_patch_store_lookup(load, patches))


def weekly_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Run the weekly close: patch store IDs, load, validate, export, and report excluded rows per country.

    In addition to the ``weekly_fact`` outputs, writes ``closed_weeks``, ``stock_coverage``, ``null_counts``,
    ``id_ranges``, ``unmapped_barcodes``, ``unmapped_stores``, ``store_patches`` and the CSV ``export``. A run
    overwrites only its own countries and weeks in each. Failed checks are reported but do not fail the job.
    """
    load, triaged = run_concurrently(
        spark,
        lambda: Load.read(spark, data_dir, countries).of_weeks(weeks),
        lambda: materialize(read_triage(spark, data_dir, countries)),
    )
    outcomes = triage.country_outcomes(
        read_input(spark, data_dir, "store_listing", countries), triaged
    )
    warehouse = WeeklyClose(
        spark,
        resolve_output_dir(spark, out_dir, "weekly_close"),
        load.lookups.stores,
        outcomes,
    )
    warehouse.apply(_patch_store_lookup(load, triage.store_patches(triaged)))
    return warehouse.summary


def recover_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fact_table: str | None = None,
    rejects_table: str | None = None,
    target_no: int = 2,
) -> DataFrame:
    """Move sales and stock rows rejected for a missing store ID from the rejects table into the fact table.

    Store IDs come from the store master. Other stores are onboarded, with output under ``onboarding``, and use
    their ID in target ``target_no``. The tables at ``fact_table`` and ``rejects_table`` are updated in place
    without reading any feed; if both are omitted, ``weekly_fact`` runs first. Returns the changed fact rows.

    The store listing must also be corrected: reloading these weeks uses it and would reject the rows again.
    """
    if (fact_table is None) != (rejects_table is None):
        raise ValueError("give both fact_table and rejects_table, or neither")
    warehouse = Warehouse(
        spark, resolve_output_dir(spark, out_dir, "recover_rejected_rows")
    )

    def open_tables() -> list[Table]:
        if fact_table is None:
            warehouse.apply(Load.read(spark, data_dir))
            return [warehouse.fact, warehouse.rejects]
        tables = [
            replace(warehouse.fact, path=fact_table.rstrip("/")),
            replace(warehouse.rejects, path=rejects_table.rstrip("/")),
        ]
        for table in tables:
            if not table.exists():
                raise FileNotFoundError(table.path)
            table.divide()
        return tables

    def resolve_store_ids() -> DataFrame:
        onboarded = onboard_stores_end_to_end(
            spark, data_dir, f"{warehouse.folder}/onboarding"
        )
        return materialize(
            triage.build_patches_with_onboarded(
                read_triage(spark, data_dir),
                onboarded.filter(col("target_no") == target_no),
            )
        )

    tables, stores = run_concurrently(spark, open_tables, resolve_store_ids)
    changed_rows = RejectRecovery(*tables).run(
        replace(read_lookups(spark, data_dir), stores=stores)
    )
    return changed_rows.select(*FACT_KEY, "recovered_rows", "outcome", *FEED_MEASURES)


def weekly_fact_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Load the weekly fact table directly from zipped exports and store listing workbooks.

    Reads the files from the ``landed_files`` table, or from ``files_dir`` if given. In addition to the
    ``weekly_fact`` outputs, writes ``unusable_files``, ``overlong_records`` and ``skipped_listings``.
    """
    folder = resolve_output_dir(spark, out_dir, "weekly_fact_from_files")
    files = read_landed_files(spark, files_dir or data_dir, [*ARCHIVE_KINDS, "listing"])
    unpacked, listings = run_concurrently(
        spark,
        lambda: materialize(archives.unpack_archives(files)),
        lambda: read_sheet_table(
            files.filter(col("file_kind") == "listing"), LISTING_SHEET, BannerLayout()
        ),
    )
    load = Load(
        archives.export_records(unpacked, "sales", keep=["landed_at"]),
        archives.export_records(unpacked, "stock", keep=["landed_at"]),
        FactLookups.of(
            listings.records,
            read_input(spark, data_dir, "product_dim"),
            read_input(spark, data_dir, "calendar_dim"),
        ),
    )
    fact, *_ = run_concurrently(
        spark,
        lambda: Warehouse(spark, folder).apply(load),
        lambda: archives.save_problems(unpacked, folder),
        lambda: save(listings.skipped_files, f"{folder}/skipped_listings"),
    )
    return fact


def rolling_weekly_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    countries: NameFilter = None,
) -> DataFrame:
    """Run the scheduled incremental load for the reporting weeks two and three weeks before ``as_of``.

    Other weeks in the ``weekly_fact`` tables are unchanged. A country with no sales in
    one of the two weeks is logged and written to ``weeks_without_sales``.
    """
    folder = resolve_output_dir(spark, out_dir, "rolling_weekly_load")
    weeks = reporting_weeks(as_of)
    load = Load.read(spark, data_dir, countries).of_weeks(weeks)
    warehouse = Warehouse(spark, folder)
    fact = warehouse.apply(load)

    listing = read_input(spark, data_dir, "store_listing", countries)
    sales_gaps = load_audits.weeks_without_sales(
        listing, warehouse.reconciliation.read(), weeks
    )
    gaps_table = Table.like(sales_gaps, f"{folder}/weeks_without_sales", ["country"])
    week_filter = col("feed_week").isin(weeks)
    gaps_table.replace_rows(sales_gaps, week_filter, load.has_country())
    for country, week in (
        gaps_table.read().filter(week_filter & load.has_country()).collect()
    ):
        logger.warning("%s has no sales in reporting week %s", country, week)

    week_end = col("week_end")
    week_labels = {
        "feed_week": iso_week_token(week_end),
        "business_week": iso_week_token(business_date(week_end)),
    }
    fact_with_labels = join_lookup(
        fact, load.lookups.times.withColumns(week_labels), ["time_id"]
    )
    return fact_with_labels.select(*FACT_KEY, "week_end", *week_labels, *FACT_MEASURES)


def backfill_weekly_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Backfill all pending weeks and return the counts and totals for each stored week.

    The work is split into ``runs`` runs. Each resumes from the ``finished_weeks`` checkpoint and loads
    its share of the remaining weeks, so a failure loses at most one run's work.
    """
    load = Load.read(spark, data_dir)
    backfill = Backfill(
        spark, resolve_output_dir(spark, out_dir, "backfill_weekly_fact"), load
    )
    for remaining_runs in range(runs, 0, -1):
        backfill.run(share=1 / remaining_runs)

    # Count distinct IDs separately: in the same aggregation as the sums, each would carry a copy of all measures.
    fact = backfill.warehouse.fact.read()
    totals = fact.groupBy("time_id").agg(
        count("*").alias("fact_rows"), *sum_measures(FEED_MEASURES)
    )
    distinct_counts = fact.groupBy("time_id").agg(
        count_distinct("store_id").alias("stores"),
        count_distinct("product_id").alias("products"),
    )
    summary = join_lookup(
        totals.join(distinct_counts, "time_id"), load.lookups.times, ["time_id"]
    )
    return summary.select(
        "time_id", "week_end", "fact_rows", "stores", "products", *FEED_MEASURES
    )


def refresh_warehouse_from_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the scheduled load's weeks and upsert them into ``stored_fact`` using the restatement rules.

    Returns the full stored fact table, with the ``origin`` of each key. The load's own tables,
    including its rejects, are written under ``load``.
    """
    folder = resolve_output_dir(spark, out_dir, "refresh_warehouse_from_feeds")
    warehouse = Warehouse(spark, f"{folder}/load")
    updates, stored_fact = run_concurrently(
        spark,
        lambda: warehouse.apply(
            Load.read(spark, data_dir).of_weeks(reporting_weeks(as_of))
        ),
        lambda: open_stored_fact(spark, data_dir, folder),
    )
    return (
        upsert_weeks(stored_fact, updates, f"feeds-{as_of}")
        .all_rows()
        .drop("is_changed")
    )


def export_warehouse_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: NameFilter = None,
    weeks: NameFilter = None,
) -> DataFrame:
    """Export the weekly fact table as CSV with the warehouse's column names, for bulk loading.

    Overwrites ``export``, which is partitioned by week, and returns the rows read back from it.
    """
    load = Load.read(spark, data_dir, countries).of_weeks(weeks)
    export_df = join_lookup(load.fact(), load.lookups.times, ["time_id"]).select(
        *WAREHOUSE_FACT, "week_end"
    )
    path = f"{resolve_output_dir(spark, out_dir, 'export_warehouse_layout')}/export"
    return exports.export_csv(
        exports.to_headers(export_df, WAREHOUSE_FACT),
        path,
        "week_end",
        exports.DEFAULT_CSV_OPTIONS,
    )


def weekly_fact_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report all valid sales and selected stock levels excluded from the fact table, with the reject reason.

    Writes ``rejects``.
    """
    load = Load.read(spark, data_dir)
    rejects = sellout.rejects(
        sellout.with_fact_key(sellout.aggregate_sellout(load.stacked()), load.lookups)
    )
    return save(
        rejects, f"{resolve_output_dir(spark, out_dir, 'weekly_fact_rejects')}/rejects"
    )


def fact_preview(
    spark: SparkSession, data_dir: str, rows_per_week: int = 3
) -> DataFrame:
    """Return the first fact rows of each week in key order, as a preview before loading.

    Spark applies the limit in each task before the shuffle, so no task sorts a whole week.
    """
    rank = row_number().over(
        Window.partitionBy("time_id").orderBy("product_id", "store_id")
    )
    ranked = (
        Load.read(spark, data_dir)
        .fact()
        .select(*FACT_KEY, rank.alias("row_rank"), *FACT_MEASURES)
    )
    return ranked.filter(col("row_rank") <= rows_per_week)


def _patch_store_lookup(load: Load, patches: DataFrame) -> Load:
    return replace(
        load,
        lookups=replace(
            load.lookups,
            stores=triage.apply_store_patches(load.lookups.stores, patches),
        ),
    )
