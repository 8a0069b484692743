"""Store onboarding jobs: triage listed stores that have no ID and register new ones in the target databases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfweek.concurrency import run_concurrently
from shelfweek.layouts import ONBOARDING_SHEET
from shelfweek.operators import identity, onboarding, restate, targets, triage
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.onboarding import STORE_KEY, SiteCodes
from shelfweek.operators.ordering import add_row_numbers
from shelfweek.operators.targets import RecordKind
from shelfweek.plans.files.jobs import (
    ingest_catalog_workbooks,
    ingest_listing_workbooks,
)
from shelfweek.plans.files.returned_sheets import read_returned_sheets
from shelfweek.plans.readers import NameFilter, read_triage
from shelfweek.plans.stores.registry import StoreRegistry
from shelfweek.sources import exports
from shelfweek.sources.inputs import read_delivery, read_input
from shelfweek.sources.scratch import materialize, resolve_output_dir
from shelfweek.sources.tables import Table, save

DEFAULT_BATCH_WEEK = "2021-W06"


def triage_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    countries: NameFilter = None,
) -> DataFrame:
    """Classify each listed store without an ID as found in the store master, new, or from an unknown chain.

    Statuses are assigned per store, so one problem never blocks the others. Writes ``store_statuses``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "triage_stores")
    return save(read_triage(spark, data_dir, countries), f"{output_dir}/store_statuses")


def triage_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    listings_dir: str | None = None,
    catalogs_dir: str | None = None,
    batch_week: str = DEFAULT_BATCH_WEEK,
    countries: NameFilter = None,
) -> DataFrame:
    """Ingest listing and catalog workbooks, triage the stores, and build the onboarding batch for new ones.

    Workbooks come from ``landed_files``, or from ``listings_dir`` and ``catalogs_dir``. They are ingested into
    ``listings`` and ``catalogs``, each with its own ``skipped_files``. Writes ``store_statuses``,
    ``country_outcomes``, ``onboarding_batches`` and the Latin-1 export ``resolved_stores``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "triage_from_workbooks")
    listing_df, catalog_df = run_concurrently(
        spark,
        lambda: ingest_listing_workbooks(
            spark,
            listings_dir or data_dir,
            f"{output_dir}/listings",
            countries=countries,
        ),
        lambda: ingest_catalog_workbooks(
            spark, catalogs_dir or data_dir, f"{output_dir}/catalogs"
        ),
    )
    store_master_df = read_input(spark, data_dir, "store_master", countries)
    statuses_df = save(
        triage.triage(listing_df, catalog_df, store_master_df),
        f"{output_dir}/store_statuses",
    )
    run_concurrently(
        spark,
        lambda: save(
            triage.country_outcomes(listing_df, statuses_df),
            f"{output_dir}/country_outcomes",
        ),
        lambda: _write_onboarding_batches(
            statuses_df, output_dir, batch_week, countries
        ),
        lambda: _export_resolved(statuses_df, output_dir),
    )
    return statuses_df


def triage_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per country whether the load can proceed, or which store issue blocks it."""
    return triage.country_outcomes(
        read_input(spark, data_dir, "store_listing"), read_triage(spark, data_dir)
    )


def unknown_sub_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sub-chains that must be added to the catalog before their stores can be matched."""
    listing_df, catalog_df = (
        read_input(spark, data_dir, name) for name in ("store_listing", "chain_catalog")
    )
    return triage.find_uncatalogued_sub_chains(listing_df, catalog_df)


def onboarding_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_week: str = DEFAULT_BATCH_WEEK,
    countries: NameFilter = None,
) -> DataFrame:
    """Export the new stores in the registration template format.

    Writes ``onboarding_batches``, partitioned by country and week; other batches are not modified.
    """
    output_dir = resolve_output_dir(spark, out_dir, "onboarding_batch")
    return _write_onboarding_batches(
        read_triage(spark, data_dir, countries), output_dir, batch_week, countries
    )


def export_resolved_stores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export stores matched to a store master ID as Latin-1 CSV, so the feed's operator can correct the listing.

    Overwrites ``resolved_stores``, partitioned by country, and returns the rows read back from the export.
    """
    return _export_resolved(
        read_triage(spark, data_dir),
        resolve_output_dir(spark, out_dir, "export_resolved_stores"),
    )


def validate_onboarding_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List validation errors in the edited onboarding sheets, to prevent duplicate stores and missing keys."""
    table_names = ("onboarding_sheet", "chain_catalog", "store_master")
    return onboarding.validate_sheet(
        *[read_input(spark, data_dir, name) for name in table_names]
    )


def register_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: SiteCodes = SiteCodes(),
) -> DataFrame:
    """Create store records for each target from the onboarding sheets, allocating IDs in sheet order.

    Writes ``target_<number>/store`` in each target's schema, and ``set_aside`` with the rows that have
    a missing or duplicate key. A store's IDs are stable across reruns in the same ``out_dir``.
    """
    return _register_sheet(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir, "register_stores"),
        targets.STORE,
        codes,
    )


def register_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: SiteCodes = SiteCodes(),
) -> DataFrame:
    """Create address records for each target from the onboarding sheets, allocating IDs in sheet order.

    Writes ``target_<number>/address``. Otherwise behaves like ``register_stores`` and can share its ``out_dir``.
    """
    return _register_sheet(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir, "register_addresses"),
        targets.ADDRESS,
        codes,
    )


def register_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
    codes: SiteCodes = SiteCodes(),
) -> DataFrame:
    """Ingest returned onboarding workbooks, allocate IDs, and write the records for each target.

    Workbooks come from ``landed_files``, or from ``files_dir``, and are processed in arrival order.
    Writes the outputs of ``ingest_onboarding_workbooks``, ``register_stores`` and ``register_addresses``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "register_from_workbooks")
    returned_df = read_returned_sheets(spark, files_dir or data_dir, output_dir)
    sheet_df = materialize(
        add_row_numbers(
            returned_df,
            "row_no",
            ["landed_at", "file_id", "sheet_row"],
            within=["file_kind"],
        )
    )
    registered_df = _register_valid_rows(
        sheet_df,
        read_input(spark, data_dir, "target_records"),
        output_dir,
        codes,
        targets.STORE,
        targets.ADDRESS,
    )
    attribute_cols = (
        "display_name",
        "opened_on",
        "floor_area",
        "store_class",
        "street",
    )
    return registered_df.join(
        sheet_df.select("row_no", "file_id", "sheet_row"), "row_no"
    ).select(
        "target_no",
        "file_id",
        "sheet_row",
        *targets.ID_SEQUENCES,
        *STORE_KEY,
        *attribute_cols,
        targets.column_or_null("district", targets.ADDRESS),
        "postal_code",
    )


def onboard_stores_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_week: str = DEFAULT_BATCH_WEEK,
    codes: SiteCodes = SiteCodes(),
) -> DataFrame:
    """Register every new store in the listing in each target where it is missing, with no manual step.

    Returns each store's ``outcome`` per target. Writes ``onboarding_batches``, ``held_back`` (stores blocked
    by an unknown chain or a missing code), and each target's store and address tables. Reruns in the same
    ``out_dir`` insert no duplicates, and a run that resumes an interrupted one also reports that run's rows.
    """
    output_dir = resolve_output_dir(spark, out_dir, "onboard_stores_end_to_end")
    statuses_df = materialize(read_triage(spark, data_dir))
    batch_df, _ = run_concurrently(
        spark,
        lambda: _write_onboarding_batches(statuses_df, output_dir, batch_week),
        lambda: save(triage.held_back(statuses_df), f"{output_dir}/held_back"),
    )

    registry = StoreRegistry(spark, output_dir)
    target_records_df = read_input(spark, data_dir, "target_records")
    stores_df = onboarding.with_defaults(
        onboarding.deduplicate_requests(batch_df), codes
    )
    join_keys = ["target_no", *STORE_KEY]
    registered_df = targets.get_registered_stores(
        registry.known_records(target_records_df)
    ).select(*join_keys, "store_id")
    registered_df = registered_df.join(registry.unfinished(), join_keys, "left_anti")
    requests_df = materialize(
        join_lookup(targets.replicate_per_target(stores_df), registered_df, join_keys)
    )
    is_registered = col("store_id").isNotNull()
    unregistered_df = (
        requests_df.filter(~is_registered)
        .drop("store_id")
        .withColumn("row_no", lit(None).cast("long"))
    )
    inserted_df = registry.register(
        unregistered_df, target_records_df, order_by=STORE_KEY
    )
    run_concurrently(
        spark,
        lambda: registry.write_records(targets.STORE),
        lambda: registry.write_records(targets.ADDRESS),
    )

    existing_df = requests_df.filter(is_registered).withColumn(
        "outcome", lit("existing")
    )
    outcomes_df = inserted_df.withColumn("outcome", lit("inserted")).unionByName(
        existing_df, allowMissingColumns=True
    )
    return outcomes_df.select(
        *join_keys, "display_name", "outcome", *targets.ID_SEQUENCES
    )


def id_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's high-water marks for store, address and owner IDs, from which new IDs are allocated."""
    return targets.get_high_water_marks(read_input(spark, data_dir, "target_records"))


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stores that are inconsistent across targets: missing, duplicated, with mismatched IDs or no address."""
    return targets.detect_drift(read_input(spark, data_dir, "target_records"))


def store_identity_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map every store ID to the lowest ID of the same physical store, across re-registrations and code changes.

    Writes ``store_identities``.
    """
    clusters_df = identity.cluster_store_ids(
        read_input(spark, data_dir, "store_master")
    )
    return save(
        clusters_df,
        f"{resolve_output_dir(spark, out_dir, 'store_identity_clusters')}/store_identities",
    )


def fact_by_physical_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rekey the stored fact table by canonical store ID, so that re-registration does not split a store's history.

    Writes ``fact_by_store`` and the ``store_identities`` mapping it uses.
    """
    output_dir = resolve_output_dir(spark, out_dir, "fact_by_physical_store")
    clusters_df = store_identity_clusters(spark, data_dir, output_dir)
    rekeyed_df = identity.with_canonical_store(
        read_delivery(spark, data_dir, 0), clusters_df
    )
    return save(
        restate.aggregate_version(rekeyed_df, restate.FACT_RULES, period="time_id"),
        f"{output_dir}/fact_by_store",
    )


def _export_resolved(statuses_df: DataFrame, output_dir: str) -> DataFrame:
    resolved_df = triage.filter_by_status(statuses_df, triage.RESOLVED)
    export_df = exports.to_latin1(
        resolved_df.select(
            *triage.LISTED_STORE_KEY, "chain_id", "group_name", "store_id"
        )
    )
    path = f"{output_dir}/resolved_stores"
    return exports.export_csv(
        export_df.withColumn("for_country", col("country")),
        path,
        "for_country",
        exports.LATIN1_CSV_OPTIONS,
    )


def _write_onboarding_batches(
    statuses_df: DataFrame,
    output_dir: str,
    batch_week: str,
    countries: NameFilter = None,
) -> DataFrame:
    """Write a week's batches with the template's headers and return the rows read back from the table."""
    template_df = onboarding.fill_template(
        triage.filter_by_status(statuses_df, triage.NEW), batch_week
    )
    export_df = exports.to_headers(template_df, ONBOARDING_SHEET)
    batches_table = Table.like(
        export_df,
        f"{output_dir}/onboarding_batches",
        ["country", "batch_week"],
        rebalance=True,
    )
    partition_filter = col("batch_week") == batch_week
    if countries is not None:
        partition_filter &= col("country").isin(*countries)
    batches_table.replace_partitions(export_df, covering=partition_filter)
    return exports.from_headers(
        batches_table.read().filter(partition_filter), ONBOARDING_SHEET
    )


def _register_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    kind: RecordKind,
    codes: SiteCodes,
) -> DataFrame:
    sheet_df, target_records_df = (
        read_input(spark, data_dir, name)
        for name in ("onboarding_sheet", "target_records")
    )
    return targets.format_combined_records(
        _register_valid_rows(sheet_df, target_records_df, output_dir, codes, kind),
        kind,
        keep=["row_no"],
    )


def _register_valid_rows(
    sheet_df: DataFrame,
    target_records_df: DataFrame,
    output_dir: str,
    codes: SiteCodes,
    *kinds: RecordKind,
) -> DataFrame:
    """Register a sheet's valid rows, write the given record kinds, and return the rows' registrations."""
    spark = sheet_df.sparkSession
    flagged_df = onboarding.flag_invalid_keys(sheet_df)
    is_valid = col("key_problem").isNull()
    requests_df = targets.replicate_per_target(
        onboarding.with_defaults(flagged_df.filter(is_valid).drop("key_problem"), codes)
    )
    registry = StoreRegistry(spark, output_dir)
    registered_df, _ = run_concurrently(
        spark,
        lambda: registry.register(requests_df, target_records_df, order_by=["row_no"]),
        lambda: save(flagged_df.filter(~is_valid), f"{output_dir}/set_aside"),
    )
    run_concurrently(spark, *[partial(registry.write_records, kind) for kind in kinds])
    return registered_df
