"""Parse records from manually maintained worksheets into typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.types import StructField, StructType

from shelfweek.functions.parsing import (
    is_missing_number,
    parse_warehouse_id,
    parse_as,
    struct_evaluated_once,
)
from shelfweek.layouts import CATALOG_SHEET
from shelfweek.schemas import TEXT

CATALOG_KEY = ("country", "sub_chain")
# Sort key that orders a sub-chain's entries from earliest to latest.
ENTRY_ORDER = ("landed_at", "file_id", "sheet_row")


def cast_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast each string column to its type in ``schema``; unparseable cells become null."""
    parsed = {
        field.name: col("typed")[field.name]
        for field in _columns_to_parse(records, schema)
    }
    return _with_parsed_values(records, schema).withColumns(parsed).drop("typed")


def find_unparseable_cells(records: DataFrame, schema: StructType) -> DataFrame:
    """Return the cells containing a value that ``cast_records`` cannot parse."""
    unparseable_values = []
    for field in _columns_to_parse(records, schema):
        text = col(field.name)
        is_unparseable = col("typed")[field.name].isNull() & ~is_missing_number(text)
        unparseable_values.append(when(is_unparseable, text).alias(field.name))
    id_cols = ["file_id", "file_name", "sheet_row"]
    cells = _with_parsed_values(records, schema).unpivot(
        id_cols, unparseable_values, "column_name", "cell_text"
    )
    return cells.filter(col("cell_text").isNotNull())


def parse_catalog_entries(records: DataFrame) -> DataFrame:
    """Return the catalog records with a non-null country and sub-chain, parsing their chain ID."""
    entries = records.select(*CATALOG_SHEET, *ENTRY_ORDER).dropna(subset=CATALOG_KEY)
    return entries.withColumn("chain_id", parse_warehouse_id(col("chain_id")))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each sub-chain. Nulls are not filled from earlier entries."""
    value_cols = [name for name in entries.columns if name not in CATALOG_KEY]
    latest = max_by(struct(*value_cols), struct(*ENTRY_ORDER))
    return (
        entries.groupBy(*CATALOG_KEY)
        .agg(latest.alias("entry"))
        .select(*CATALOG_KEY, "entry.*")
    )


def _with_parsed_values(records: DataFrame, schema: StructType) -> DataFrame:
    fields = _columns_to_parse(records, schema)
    values = {field.name: parse_as(col(field.name), field.dataType) for field in fields}
    return records.withColumn("typed", struct_evaluated_once(values))


def _columns_to_parse(records: DataFrame, schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if field.name in records.columns and field.dataType != TEXT
    ]
