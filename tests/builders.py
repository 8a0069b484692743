"""Builders for small test input tables. Each returns a valid row, and tests override the fields they exercise."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfweek.schemas import INPUT_SCHEMAS, QUANTITY

WEEK_END = date(2021, 1, 24)
LANDED_AT = datetime(2021, 1, 25, 6)
DEFAULT_FEED_KEY = {
    "country": "North",
    "chain": "A",
    "sub_chain": "A Express",
    "store_name": "Store 1",
    "barcode": "1",
}


def time_id(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def nth_week_end(number: int) -> date:
    """Return the week-ending date ``number`` weeks after ``WEEK_END``."""
    return WEEK_END + timedelta(weeks=number)


CALENDAR = [
    {"cal_date": day, "time_id": time_id(day)}
    for day in (date(2020, 6, 1) + timedelta(days=n) for n in range(600))
]


def week_label(end_date: date, days: int = 7) -> str:
    return f"Semana 03 {end_date - timedelta(days=days - 1):%d-%m-%Y} al {end_date:%d-%m-%Y}"


def make_sales_row(units="1", week_end: date = WEEK_END, **changes) -> dict:
    return {
        **DEFAULT_FEED_KEY,
        "landed_at": LANDED_AT,
        "week_label": week_label(week_end),
        "sold_units": units,
        **changes,
    }


def stock(units="1", day: date = WEEK_END, **changes) -> dict:
    return {
        **DEFAULT_FEED_KEY,
        "landed_at": LANDED_AT,
        "snapshot_date": f"{day:%d-%m-%Y}",
        "store_units": units,
        **changes,
    }


def make_listing_row(number: int = 1, **changes) -> dict:
    row = {
        "country": "North",
        "sub_chain": "A Express",
        "store_name": f"Store {number}",
    }
    return {**row, "store_id": str(number), "store_code": f"{number:04d}", **changes}


def make_product_row(number: int = 1, **changes) -> dict:
    return {"country": "North", "barcode": str(number), "product_id": number, **changes}


def make_catalog_row(**changes) -> dict:
    row = {
        "country": "North",
        "sub_chain": "A Express",
        "chain_id": 7,
        "group_name": "Group A",
    }
    return {**row, "sub_chain_name": "A EXPRESS", **changes}


def make_store_master_row(
    store_id: int | None, store_code: str | None, **changes
) -> dict:
    return {
        "country": "North",
        "chain_id": 7,
        "store_id": store_id,
        "store_code": store_code,
        **changes,
    }


def make_delivery_row(
    delivery_no: int = 0, week_end: date = WEEK_END, **changes
) -> dict:
    key = {"product_id": 1, "store_id": 1, "time_id": time_id(week_end)}
    return {"delivery_no": delivery_no, "delivered_at": LANDED_AT, **key, **changes}


def make_request_row(row_no: int, store_code: str | None, **changes) -> dict:
    row = {
        "country": "North",
        "batch_week": "2021-W06",
        "chain_id": 7,
        "display_name": "A",
        "street": "Main",
    }
    return {**row, "row_no": row_no, "store_code": store_code, **changes}


def make_landed_file_row(
    file_id: int, kind: str, payload: bytes | None, **changes
) -> dict:
    row = {"file_name": f"{kind}_{file_id}", "country": "North", "landed_at": LANDED_AT}
    return {**row, "file_id": file_id, "file_kind": kind, "payload": payload, **changes}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = INPUT_SCHEMAS[table_name]
    decimal_cols = {column.name for column in schema if column.dataType == QUANTITY}
    assert {column for row in rows for column in row} <= set(schema.names)
    typed_rows = [
        {
            key: (
                Decimal(str(value))
                if key in decimal_cols and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are empty, except for the calendar."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (
        dict.fromkeys(INPUT_SCHEMAS, []) | {"calendar_dim": CALENDAR} | tables
    ).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_table_rows(spark: SparkSession, path: Path, *columns: str) -> list[tuple]:
    """Return a table's sorted rows, using the plain Parquet reader as a downstream consumer would."""
    return collect_sorted_rows(spark.read.parquet(str(path)), *columns)


def list_data_files(folder: Path) -> set[Path]:
    """Return the part files under ``folder``. File names are unique per write, so tests can detect rewrites."""
    return set(folder.rglob("part-*"))
