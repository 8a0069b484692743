"""Reader for returned onboarding sheets, shared by ingestion and store registration."""

from pyspark.sql import DataFrame, SparkSession

from shelfweek.concurrency import run_concurrently
from shelfweek.layouts import ONBOARDING_SHEET
from shelfweek.operators import sheets
from shelfweek.schemas import ONBOARDING_TEMPLATE_SCHEMA
from shelfweek.sources.landing import read_landed_files
from shelfweek.sources.tables import save
from shelfweek.sources.workbooks import read_sheet_table


def read_returned_sheets(
    spark: SparkSession, source: str, output_dir: str
) -> DataFrame:
    """Return typed rows with their source file columns, and write ``skipped_files`` and ``unreadable_cells``."""
    table = read_sheet_table(
        read_landed_files(spark, source, ["onboarding"]), ONBOARDING_SHEET
    )
    run_concurrently(
        spark,
        lambda: save(
            sheets.find_unparseable_cells(table.records, ONBOARDING_TEMPLATE_SCHEMA),
            f"{output_dir}/unreadable_cells",
        ),
        lambda: save(table.skipped_files, f"{output_dir}/skipped_files"),
    )
    return sheets.cast_records(table.records, ONBOARDING_TEMPLATE_SCHEMA)
