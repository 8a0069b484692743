"""Restatement jobs: new sales always overwrite stored values; new stock does so only if it is non-zero."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from shelfweek import schemas
from shelfweek.concurrency import run_concurrently
from shelfweek.functions.keys import any_of
from shelfweek.functions.measures import sum_measures
from shelfweek.layouts import REPORT_KINDS, REPORT_SHEET, WAREHOUSE_FACT
from shelfweek.operators import channel_report, restate, sheets
from shelfweek.operators.dimensions import with_canonical_barcode
from shelfweek.plans.restatement.stored_fact import upsert_weeks, open_stored_fact
from shelfweek.plans.weekly.jobs import export_warehouse_layout
from shelfweek.schemas import LONG, TOTAL, struct, types_of
from shelfweek.sources.exports import from_headers, to_headers
from shelfweek.sources.inputs import read_delivery, read_input
from shelfweek.sources.landing import read_landed_files
from shelfweek.sources.scratch import resolve_output_dir
from shelfweek.sources.tables import Table, save
from shelfweek.sources.versions import conform_to_schema, read_table_or_export
from shelfweek.sources.workbooks import read_sheet_table

# Measures included in the weekly totals reported after a merge.
HEADLINE_MEASURES = ("sold_units", "sold_amount", "total_units")

_FACT_HEADERS = {**WAREHOUSE_FACT, "currency_id": "MonID"}


def restate_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_table: str | None = None,
    new_table: str | None = None,
) -> DataFrame:
    """Merge a redelivery into the stored fact table, returning one row per key found in either.

    The inputs default to deliveries 0 and 1. ``old_table`` and ``new_table`` can each point to another table
    or export, with internal or warehouse column names. Writes ``restated_fact``, which can be the next
    run's ``old_table``, and ``keyless_rows``, which holds the rows rejected for a null key.
    """
    version_dfs = _read_facts(spark, data_dir, old_table, new_table)
    return _restate_fact(
        version_dfs,
        restate.FACT_RULES,
        resolve_output_dir(spark, out_dir, "restate_fact"),
    )


def restate_fact_currency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_table: str | None = None,
    new_table: str | None = None,
) -> DataFrame:
    """Restate the fact table, preserving each row's currency. Amounts are not converted.

    Like ``restate_fact``, but also writes ``currency_conflicts``: keys with multiple currencies in one version.
    """
    version_dfs = _read_facts(spark, data_dir, old_table, new_table)
    return _restate_fact(
        version_dfs,
        restate.FACT_WITH_CURRENCY_RULES,
        resolve_output_dir(spark, out_dir, "restate_fact_currency"),
    )


def restate_warehouse_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_table: str | None = None,
    new_table: str | None = None,
) -> DataFrame:
    """Merge a weekly fact export into the stored fact table, with currencies and warehouse column names.

    Like ``restate_fact_currency``, but if ``new_table`` is omitted, the feeds are exported first and read
    back from the files. If the two tables are channel reports, behaves like ``restate_channel_report``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "restate_warehouse_export")
    if new_table is None:
        new_df = export_warehouse_layout(spark, data_dir, output_dir)
    else:
        new_df = read_table_or_export(spark, new_table)
    if "report_week" in from_headers(new_df, REPORT_SHEET).columns:
        return _restate_report(
            _read_report(spark, data_dir, old_table, new_table),
            output_dir,
            REPORT_SHEET,
        )
    old_df = (
        read_table_or_export(spark, old_table)
        if old_table
        else read_delivery(spark, data_dir, 0)
    )
    return _restate_fact(
        [old_df, new_df], restate.FACT_WITH_CURRENCY_RULES, output_dir, _FACT_HEADERS
    )


def upsert_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, delivery_no: int = 1
) -> DataFrame:
    """Upsert a delivery into the ``stored_fact`` table and return a summary of changes per week.

    Weeks absent from the delivery are not rewritten. An interruption at any point loses no stored rows,
    and rerunning the job completes the merge and reports its changes.
    """
    table = open_stored_fact(
        spark, data_dir, resolve_output_dir(spark, out_dir, "upsert_fact_table")
    )
    delivery_df = restate.aggregate_version(
        read_delivery(spark, data_dir, delivery_no),
        restate.FACT_RULES,
        period="time_id",
    )
    result = upsert_weeks(table, delivery_df, f"delivery-{delivery_no}")
    change_counts_df = result.merged_weeks.groupBy("time_id").agg(
        count_if(col("origin") == "new").alias("inserted"),
        count_if("is_changed").alias("updated"),
    )
    weekly_totals_df = (
        table.read()
        .groupBy("time_id")
        .agg(count("*").alias("fact_rows"), *sum_measures(HEADLINE_MEASURES))
    )
    unchanged_count = col("fact_rows") - col("inserted") - col("updated")
    return (
        weekly_totals_df.join(change_counts_df, "time_id", "left")
        .fillna(0, subset=["inserted", "updated"])
        .select(
            "time_id",
            "inserted",
            "updated",
            unchanged_count.alias("unchanged"),
            "fact_rows",
            *HEADLINE_MEASURES,
        )
    )


def replay_fact_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_delivery: int | None = None,
) -> DataFrame:
    """Replay all fact deliveries in order, or only those up to ``last_delivery`` to roll back later ones.

    Writes ``replayed_fact``.
    """
    deliveries_df = read_input(spark, data_dir, "fact_versions")
    if last_delivery is not None:
        deliveries_df = deliveries_df.filter(col("delivery_no") <= last_delivery)
    output_dir = resolve_output_dir(spark, out_dir, "replay_fact_deliveries")
    return save(
        restate.replay_deliveries(deliveries_df, restate.FACT_RULES),
        f"{output_dir}/replayed_fact",
    )


def fact_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the version history of every fact row, so that a report can be reproduced as of any delivery.

    Writes ``fact_history``.
    """
    history_df = restate.build_version_history(
        read_input(spark, data_dir, "fact_versions"), restate.FACT_RULES
    )
    return save(
        history_df,
        f"{resolve_output_dir(spark, out_dir, 'fact_version_history')}/fact_history",
    )


def restatement_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored values that the first redelivery overwrites, and its zero stock values that are ignored."""
    return restate.build_change_log(
        read_delivery(spark, data_dir, 0),
        read_delivery(spark, data_dir, 1),
        restate.FACT_RULES,
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's change to the weekly totals, to identify published reports that need reissuing."""
    deliveries_df = read_input(spark, data_dir, "fact_versions")
    return restate.compute_delivery_impact(
        deliveries_df, restate.FACT_RULES, per=["time_id"], measures=HEADLINE_MEASURES
    )


def restate_channel_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old_table: str | None = None,
    new_table: str | None = None,
) -> DataFrame:
    """Merge the new edition of the channel report into the old one, preserving product attributes.

    ``old_table`` and ``new_table`` can each point to another edition, with internal or workbook column
    names. Writes ``restated_report``, ``keyless_rows`` and ``attribute_conflicts``.
    """
    report_df = _read_report(spark, data_dir, old_table, new_table)
    return _restate_report(
        report_df, resolve_output_dir(spark, out_dir, "restate_channel_report")
    )


def restate_report_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate the channel report from manually submitted old and new workbooks.

    ``data_dir`` may be a directory of landed files. Writes ``skipped_files`` in addition to the outputs of
    ``restate_channel_report``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "restate_report_workbooks")
    sheet_table = read_sheet_table(
        read_landed_files(spark, data_dir, REPORT_KINDS), REPORT_SHEET
    )
    edition = when(col("file_kind") == "report_old", "old").otherwise("new")
    report_df = sheets.cast_records(
        sheet_table.records, schemas.CHANNEL_REPORT_SCHEMA
    ).withColumn("edition", edition)
    restated_df, _ = run_concurrently(
        spark,
        lambda: _restate_report(with_canonical_barcode(report_df), output_dir),
        lambda: save(sheet_table.skipped_files, f"{output_dir}/skipped_files"),
    )
    return restated_df


def restate_report_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the new report's stock against the old report, keeping only the new report's keys."""
    return channel_report.reconcile_inventory(
        *_split_editions(_read_report(spark, data_dir))
    )


def inventory_pivot_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the reconciled stock by customer group and week, with row, column and grand totals.

    Writes the result to ``inventory_cells``, and a copy pivoted by week to ``inventory_pivot``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "inventory_pivot_totals")
    cube_df = save(
        channel_report.build_inventory_cube(
            *_split_editions(_read_report(spark, data_dir))
        ),
        f"{output_dir}/inventory_cells",
    )
    save(channel_report.pivot_by_week(cube_df), f"{output_dir}/inventory_pivot")
    return cube_df


def report_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report keys with conflicting product attributes, before a restatement merges their rows."""
    return restate.attribute_conflicts(
        _read_report(spark, data_dir), restate.CHANNEL_REPORT_RULES, version="edition"
    )


def _read_facts(
    spark: SparkSession, data_dir: str, *paths: str | None
) -> list[DataFrame]:
    return [
        (
            read_table_or_export(spark, path)
            if path
            else read_delivery(spark, data_dir, delivery_no)
        )
        for delivery_no, path in enumerate(paths)
    ]


def _restate_fact(
    version_dfs: Sequence[DataFrame],
    rules: restate.MergeRules,
    output_dir: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    schema = struct(
        **types_of(schemas.FACT_SCHEMA), **dict.fromkeys(rules.attributes, LONG)
    )
    old_df, new_df = (
        conform_to_schema(df, schema, _FACT_HEADERS, optional=rules.attributes)
        for df in version_dfs
    )
    combined_df = old_df.withColumn("version", lit("old")).union(
        new_df.withColumn("version", lit("new"))
    )
    side_outputs = {"keyless_rows": restate.keyless_rows(combined_df, rules)}
    if rules.attributes:
        # A version without the attribute columns has no conflicts; this filter lets Spark skip scanning it.
        with_attributes_df = combined_df.filter(
            any_of(col(name).isNotNull() for name in rules.attributes)
        )
        numbered_df = with_attributes_df.withColumn(
            "delivery_no", (col("version") == "new").cast("int")
        )
        side_outputs["currency_conflicts"] = restate.attribute_conflicts(
            numbered_df, rules, version="delivery_no"
        )
    restated_df = restate.restate(old_df, new_df, rules, period="time_id")
    return _publish(
        to_headers(restated_df, headers or {}),
        "restated_fact",
        side_outputs,
        output_dir,
    )


def _publish(
    restated_df: DataFrame,
    table_name: str,
    side_outputs: Mapping[str, DataFrame],
    output_dir: str,
) -> DataFrame:
    """Write all tables concurrently, but commit the result last, as side outputs may read the table it replaces."""
    table = Table.like(restated_df, f"{output_dir}/{table_name}")
    side_writes = [
        partial(save, df, f"{output_dir}/{output_name}")
        for output_name, df in side_outputs.items()
    ]
    with table.superseding() as staging_table:
        run_concurrently(
            table.spark, partial(staging_table.write, restated_df), *side_writes
        )
    return table.read()


def _read_report(
    spark: SparkSession,
    data_dir: str,
    old_table: str | None = None,
    new_table: str | None = None,
) -> DataFrame:
    """Read both editions of the report, each from its own table if a path is given."""
    if not (old_table or new_table):
        return with_canonical_barcode(read_input(spark, data_dir, "channel_report"))
    rules = restate.CHANNEL_REPORT_RULES
    schema = struct(
        **types_of(schemas.CHANNEL_REPORT_SCHEMA, (*rules.key, *rules.attributes)),
        **dict.fromkeys(rules.measures, TOTAL),
    )

    def read_edition(edition: str, path: str | None) -> DataFrame:
        if path:
            df = read_table_or_export(spark, path)
        else:
            df = read_input(spark, data_dir, "channel_report").filter(
                col("edition") == edition
            )
        return conform_to_schema(
            df, schema, REPORT_SHEET, optional=rules.attributes
        ).withColumn("edition", lit(edition))

    return with_canonical_barcode(
        read_edition("old", old_table).union(read_edition("new", new_table))
    )


def _split_editions(report_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return report_df.filter(col("edition") == "old"), report_df.filter(
        col("edition") == "new"
    )


def _restate_report(
    report_df: DataFrame, output_dir: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    rules = restate.CHANNEL_REPORT_RULES
    side_outputs = {
        "keyless_rows": restate.keyless_rows(report_df, rules),
        "attribute_conflicts": restate.attribute_conflicts(
            report_df, rules, version="edition"
        ),
    }
    restated_df = to_headers(
        restate.restate(*_split_editions(report_df), rules), headers or {}
    )
    return _publish(restated_df, "restated_report", side_outputs, output_dir)
