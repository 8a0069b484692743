"""End-to-end tests for store triage and registration from workbook directories. The corrupt files are synthetic."""

import os
from pathlib import Path

from shelfweek.layouts import CATALOG_SHEET, ONBOARDING_SHEET
from shelfweek.plans.stores import jobs
from shelfweek.sources.tables import Table
from tests.builders import (
    list_data_files,
    make_store_master_row,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)
from tests.faults import inject_failure
from tests.files import make_listing_workbook, make_workbook


def write_landed_files(landing_dir: Path, payloads: dict[str, bytes]) -> str:
    """Write files with increasing modification times to simulate arrival in the given order."""
    for mtime, (relative_path, payload) in enumerate(
        payloads.items(), start=1_600_000_000
    ):
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / relative_path).write_bytes(payload)
        os.utime(landing_dir / relative_path, (mtime, mtime))
    return str(landing_dir)


def make_layout_workbook(layout: dict[str, str], *rows: dict) -> bytes:
    return make_workbook(
        list(layout.values()), *[[row.get(column) for column in layout] for row in rows]
    )


def test_stores_are_triaged_from_listing_and_catalog_workbooks(spark, tmp_path):
    listing_payload = make_listing_workbook(
        ["Known", "0", "A", "42"],
        ["Padded", "0", "A", "042"],
        ["Lapsed", None, "B", "1"],
        ["Fine", 5, "A", "2"],
    )
    listing_files = {
        "North/a.xlsx": listing_payload,
        "North/again.xlsx": listing_payload,
        "North/cut.xlsx": listing_payload[:50],
        "South/a.xlsx": listing_payload,
    }
    catalog_rows = [
        {
            "country": "North",
            "sub_chain": sub_chain,
            "chain_id": 7,
            "group_name": "Group",
        }
        for sub_chain in "AB"
    ]
    catalog_files = {
        "z.xlsx": make_layout_workbook(CATALOG_SHEET, *catalog_rows),
        "a.xlsx": make_layout_workbook(
            CATALOG_SHEET, catalog_rows[1] | {"group_name": None}
        ),
    }
    data_dir = write_tables(
        tmp_path / "data", store_master=[make_store_master_row(9, "42")]
    )
    out_dir = tmp_path / "out"

    landing_dirs = write_landed_files(
        tmp_path / "listings", listing_files
    ), write_landed_files(tmp_path / "catalogs", catalog_files)
    statuses_df = jobs.triage_from_workbooks(
        spark, data_dir, str(out_dir), *landing_dirs, "2021-W09", ["North"]
    )
    assert collect_sorted_rows(statuses_df, "store_name", "store_id", "status") == [
        ("Known", 9, "resolved"),
        ("Lapsed", None, "unknown_chain"),
        ("Padded", None, "new"),
    ]
    assert read_table_rows(
        spark, out_dir / "country_outcomes", "country", "outcome"
    ) == [("North", "unknown_chain")]
    assert read_table_rows(
        spark, out_dir / "onboarding_batches", "batch_week", "SucCodCliente"
    ) == [("2021-W09", "042")]
    assert read_table_rows(spark, out_dir / "listings/skipped_files", "file_name") == [
        ("cut.xlsx",)
    ]
    [export_file] = list_data_files(out_dir / "resolved_stores")
    assert '"Known"' in export_file.read_text("latin-1")


def test_workbook_registration_assigns_ids_once_in_arrival_order(spark, tmp_path):
    def make_onboarding_workbook(*store_codes: str | None) -> bytes:
        return make_layout_workbook(
            ONBOARDING_SHEET,
            *[
                {"chain_id": 7, "store_code": store_code, "district": "X"}
                for store_code in store_codes
            ],
        )

    landing_dir = write_landed_files(
        tmp_path / "files",
        {
            "z.xlsx": make_onboarding_workbook("c", None, "a"),
            "b.xlsx": make_onboarding_workbook("a", "b"),
            "empty.xlsx": b"",
        },
    )
    existing_records = [
        {"target_no": 1, "record_kind": "address", "address_id": 90, "owner_id": 40}
    ]
    out_dir = tmp_path / "out"
    job_args = (
        spark,
        write_tables(tmp_path / "data", target_records=existing_records),
        str(out_dir),
        landing_dir,
    )
    with inject_failure(
        Table, "replace_partitions", lambda table, *_: "target_2" in table.path
    ):
        jobs.register_from_workbooks(*job_args)
    registered_df = jobs.register_from_workbooks(*job_args).filter("target_no < 3")

    assert collect_sorted_rows(
        registered_df,
        "target_no",
        "store_id",
        "address_id",
        "owner_id",
        "store_code",
        "sheet_row",
        "district",
    ) == [
        *[
            (1, 1, 91, 41, "c", 2, None),
            (1, 2, 92, 42, "a", 4, None),
            (1, 3, 93, 43, "b", 3, None),
        ],
        *[
            (2, 1, 1, 1, "c", 2, "X"),
            (2, 2, 2, 2, "a", 4, "X"),
            (2, 3, 3, 3, "b", 3, "X"),
        ],
    ]
    assert read_table_rows(
        spark, out_dir / "target_2/store", "SucID", "SucCodCliente"
    ) == [(1, "c"), (2, "a"), (3, "b")]
    assert read_table_rows(spark, out_dir / "target_1/address", "DirID") == [
        (91,),
        (92,),
        (93,),
    ]
    assert read_table_rows(
        spark, out_dir / "set_aside", "file_name", "key_problem"
    ) == [("b.xlsx", "repeated"), ("z.xlsx", "missing_key")]
    assert read_table_rows(
        spark, out_dir / "skipped_files", "file_name", "problem"
    ) == [("empty.xlsx", "no_payload")]
