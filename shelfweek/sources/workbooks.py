"""Read multiple workbooks into a single DataFrame of cells or header-mapped records."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    lit,
    map_contains_key,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType

from shelfweek.layouts import REPORT_KINDS, REPORT_TAB
from shelfweek.operators.joins import join_lookup
from shelfweek.schemas import INT, TEXT, struct
from shelfweek.sources.scratch import materialize
from shelfweek.sources.unpacking import FILE_COLUMNS, unpack
from shelfweek.sources.xlsx import read_sheet

SHEET_ROW_SCHEMA = struct(sheet_name=TEXT, sheet_row=INT, cells=MapType(INT, TEXT))


@dataclass(frozen=True)
class BannerLayout:
    """Position of the table in a sheet that starts with a banner. Row and column indexes are 1-based.

    The data starts ``offset`` rows below the first row, other than row 1, that has a value in
    ``probe_column``.
    """

    header_row: int = 11
    probe_column: int = 8
    offset: int = 2


@dataclass(frozen=True)
class SheetTable:
    """Records parsed from worksheets, along with the files skipped as invalid."""

    records: DataFrame
    skipped_files: DataFrame


def unpack_workbooks(files_df: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Unpack workbooks into one row per non-empty sheet row; see ``unpack`` for the other rows it emits.

    If ``sheet_name`` is omitted, reports are read from ``REPORT_TAB`` and other files from their first sheet.
    """
    default_sheet = when(col("file_kind").isin(*REPORT_KINDS), REPORT_TAB)
    target_sheet = default_sheet if sheet_name is None else lit(sheet_name)
    return unpack(
        files_df, read_sheet, target_sheet, SHEET_ROW_SCHEMA, rows_per_batch=10_000
    )


def explode_cells(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell."""
    cells_df = unpacked_df.select("*", explode("cells").alias("sheet_col", "cell_text"))
    return cells_df.select(
        "file_id", "sheet_row", "sheet_col", "sheet_name", "cell_text"
    )


def read_sheet_table(
    files_df: DataFrame,
    layout: Mapping[str, str | tuple[str, ...]],
    banner: BannerLayout | None = None,
) -> SheetTable:
    """Read the ``layout`` columns from each workbook by header, using the leftmost of any duplicate headers.

    Each record contains the file metadata columns, ``sheet_row`` and the cell values as strings. Cell values
    override metadata columns of the same name. Files missing a required header are skipped.
    """
    unpacked_df = materialize(unpack_workbooks(files_df))
    sheets_df = materialize(_locate_tables(unpacked_df, layout, banner))
    valid_df = sheets_df.filter(col("problem").isNull()).select(
        "file_id", "first_data_row", "columns"
    )
    # A worksheet has at most about a million rows, so no file is a hot key in this join.
    df = join_lookup(unpacked_df, valid_df, ["file_id"], "inner").filter(
        col("sheet_row") >= col("first_data_row")
    )
    cell_values = [
        try_element_at("cells", col("columns")[name]).alias(name) for name in layout
    ]
    return SheetTable(
        records=df.select(
            *[name for name in FILE_COLUMNS if name not in layout],
            "sheet_row",
            *cell_values,
        ),
        skipped_files=sheets_df.filter(col("problem").isNotNull()).select(
            *FILE_COLUMNS, "problem", "detail"
        ),
    )


def _locate_tables(
    unpacked_df: DataFrame,
    layout: Mapping[str, str | tuple[str, ...]],
    banner: BannerLayout | None,
) -> DataFrame:
    """Return each file's column positions and first data row, or the reason it is invalid."""
    header_aliases = {
        name: (header,) if isinstance(header, str) else header
        for name, header in layout.items()
    }
    header_cells = when(
        col("sheet_row") == (banner.header_row if banner else 1), col("cells")
    )
    positions = [
        F.min(when(col("header").isin(*headers), col("position"))).alias(name)
        for name, headers in header_aliases.items()
    ]
    sheets_df = (
        unpacked_df.select("*", explode_outer(header_cells).alias("position", "header"))
        .groupBy(*FILE_COLUMNS, "problem", "detail")
        .agg(
            F.struct(*positions).alias("columns"),
            _first_data_row(banner).alias("first_data_row"),
        )
    )
    missing_headers = concat_ws(
        ", ",
        *[
            when(col("columns")[name].isNull(), headers[0])
            for name, headers in header_aliases.items()
        ],
    )
    layout_error = when(missing_headers != "", "missing_column").when(
        col("first_data_row").isNull(), "no_data"
    )
    detail = when(col("problem").isNull(), missing_headers).otherwise(col("detail"))
    return sheets_df.withColumns(
        {"problem": coalesce("problem", layout_error), "detail": detail}
    )


def _first_data_row(banner: BannerLayout | None) -> Column:
    if banner is None:
        return lit(2)
    has_probe_value = (col("sheet_row") > 1) & map_contains_key(
        "cells", banner.probe_column
    )
    return F.min(when(has_probe_value, col("sheet_row"))) + banner.offset
