"""Test archive and workbook extraction. The malformed payloads are synthetic."""

import csv
import io
import random
import zipfile

import pyarrow.parquet as pq
import pytest

from shelfweek import layouts
from shelfweek.plans.restatement.jobs import restate_report_workbooks
from shelfweek.plans.weekly.jobs import weekly_fact_from_files
from tests.builders import (
    make_landed_file_row,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)
from tests.compare import connect
from tests.files import make_workbook

CATALOG_HEADER = list(layouts.CATALOG_SHEET.values())


def write_landed_files_table(tmp_path, *files) -> str:
    return write_tables(tmp_path, landed_files=list(files))


def make_record(layout: dict[str, str], **cells) -> list:
    return [cells.get(column) for column in layout]


def test_report_workbooks_are_restated_across_countries(spark, tmp_path):
    def make_report_workbook(**cells) -> bytes:
        default_key = {
            "report_year": 2021.0,
            "report_week": 3,
            "channel": "Retail",
            "group_name": "Group A",
            "barcode": 78,
        }
        return make_workbook(
            list(layouts.REPORT_SHEET.values()),
            make_record(layouts.REPORT_SHEET, **(default_key | cells)),
            tab="tabla",
        )

    files = [
        make_landed_file_row(
            1,
            "report_old",
            make_report_workbook(sold_units=5, stock_units="1,000", brand="Acme"),
        ),
        make_landed_file_row(
            2,
            "report_new",
            make_report_workbook(barcode="078", sold_units=1, stock_units=0),
            country="South",
        ),
        make_landed_file_row(
            3, "report_new", make_report_workbook(sold_units=2, stock_units="n/a")
        ),
        make_landed_file_row(
            4, "report_new", make_report_workbook(report_week=3.5, sold_units=4)
        ),
        make_landed_file_row(
            5, "report_new", make_workbook(["Canal"], ["Retail"], tab="tabla")
        ),
    ]
    result_df = restate_report_workbooks(
        spark, write_landed_files_table(tmp_path, *files), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        result_df, "report_year", "barcode", "brand", "sold_units", "stock_units"
    ) == [
        (2021, "78", "Acme", 3, 1000),
    ]
    assert read_table_rows(spark, tmp_path / "out/skipped_files", "file_id") == [(5,)]


def test_job_requiring_two_file_kinds_rejects_flat_directory(spark, tmp_path):
    with pytest.raises(
        ValueError, match="a folder for each kind of file: report_old, report_new"
    ):
        restate_report_workbooks(spark, str(tmp_path))
