"""Tests for store triage, onboarding batch exports and store registration."""

import pytest

from shelfweek.layouts import ONBOARDING_SHEET, TARGETS
from shelfweek.operators.onboarding import SiteCodes
from shelfweek.plans.stores import jobs
from shelfweek.sources.storage import MarkerStore
from shelfweek.sources.tables import Table
from tests.builders import (
    make_catalog_row,
    list_data_files,
    make_delivery_row,
    make_listing_row,
    make_store_master_row,
    make_request_row,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)
from tests.faults import inject_failure

EXISTING_RECORDS = [
    {
        "target_no": 1,
        "record_kind": "store",
        "store_id": 40,
        "chain_id": 7,
        "store_code": "0001",
    },
    {"target_no": 1, "record_kind": "address", "address_id": 90, "owner_id": 39},
    {"target_no": 1, "record_kind": "address", "address_id": 70, "owner_id": 40},
]


def make_unmapped_listing_row(store_number: int, **overrides) -> dict:
    return make_listing_row(store_number, store_id="No Definido", **overrides)


def test_triage_assigns_status_to_each_unmapped_store(spark, tmp_path):
    listing_rows = [
        make_unmapped_listing_row(1, sub_chain="Other"),
        make_unmapped_listing_row(2),
        make_unmapped_listing_row(3),
        make_listing_row(4),
        make_listing_row(5, country="South"),
    ]
    data_dir = write_tables(
        tmp_path,
        store_listing=listing_rows,
        chain_catalog=[make_catalog_row()],
        store_master=[
            make_store_master_row(9, "0003"),
            make_store_master_row(8, "0003"),
        ],
    )
    assert collect_sorted_rows(
        jobs.triage_stores(spark, data_dir), "store_name", "status", "store_id"
    ) == [
        ("Store 1", "unknown_chain", None),
        ("Store 2", "new", None),
        ("Store 3", "resolved", 8),
    ]
    outcomes = collect_sorted_rows(
        jobs.triage_outcome(spark, data_dir), "country", "outcome"
    )
    assert outcomes == [("North", "unknown_chain"), ("South", "nothing_unmapped")]
    assert jobs.triage_stores(spark, data_dir, countries=["South"]).isEmpty()


def test_onboarding_batch_overwrites_only_its_own_partitions(spark, tmp_path):
    def write_input_tables(store_number: int) -> str:
        return write_tables(
            tmp_path / str(store_number),
            store_listing=[
                make_unmapped_listing_row(store_number, country=country)
                for country in ("North", "South")
            ],
            chain_catalog=[
                make_catalog_row(country=country) for country in ("North", "South")
            ],
        )

    out_dir = tmp_path / "out"
    jobs.onboarding_batch(spark, write_input_tables(1), str(out_dir), "2021-W05")
    jobs.onboarding_batch(spark, write_input_tables(2), str(out_dir), "2021-W06")
    jobs.onboarding_batch(
        spark, write_input_tables(3), str(out_dir), "2021-W06", countries=["South"]
    )
    assert read_table_rows(
        spark, out_dir / "onboarding_batches", "batch_week", "country", "SucNombre"
    ) == [
        ("2021-W05", "North", "A EXPRESS (0001)"),
        ("2021-W05", "South", "A EXPRESS (0001)"),
        ("2021-W06", "North", "A EXPRESS (0002)"),
        ("2021-W06", "South", "A EXPRESS (0003)"),
    ]
    batch_df = spark.read.parquet(
        str(out_dir / "onboarding_batches/country=North/batch_week=2021-W05")
    )
    assert batch_df.columns == list(ONBOARDING_SHEET.values())


def test_resolved_stores_are_exported_in_latin1(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_listing=[make_unmapped_listing_row(1, store_name=' Peñón, "Ω" 😀')],
        chain_catalog=[make_catalog_row()],
        store_master=[make_store_master_row(8, "0001")],
    )
    result_df = jobs.export_resolved_stores(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(result_df, "store_name", "store_code") == [
        (' Peñón, "?" ?', "0001")
    ]
    [export_file] = list_data_files(tmp_path / "out/resolved_stores/for_country=North")
    header, row = export_file.read_bytes().splitlines()
    assert header.startswith(b'"country","store_name","sub_chain"')
    assert row.startswith(b'"North"," Pe\xf1\xf3n, ""?"" ?","A Express","0001"')


def test_each_id_sequence_continues_from_its_own_maximum(spark, tmp_path):
    sheet_rows = [
        make_request_row(30, "b"),
        make_request_row(10, "c"),
        make_request_row(20, "c"),
        make_request_row(5, None),
    ]
    data_dir = write_tables(
        tmp_path, onboarding_sheet=sheet_rows, target_records=EXISTING_RECORDS
    )
    out_dir = tmp_path / "out"
    stores_df = jobs.register_stores(
        spark, data_dir, str(out_dir), SiteCodes(city_code=5)
    )
    addresses_df = jobs.register_addresses(spark, data_dir, str(out_dir))

    assert collect_sorted_rows(
        stores_df.filter("target_no < 3"), "target_no", "row_no", "store_id"
    ) == [
        (1, 10, 41),
        (1, 30, 42),
        (2, 10, 1),
        (2, 30, 2),
    ]
    assert collect_sorted_rows(
        addresses_df.filter("target_no = 1"), "address_id", "owner_id", "city_code"
    ) == [
        (91, 41, 5),
        (92, 42, 5),
    ]
    assert read_table_rows(spark, out_dir / "set_aside", "row_no", "key_problem") == [
        (5, "missing_key"),
        (20, "repeated"),
    ]
    column_counts = {
        kind: [
            len(
                spark.read.parquet(
                    str(out_dir / f"target_{target}/{kind}/run_no=1")
                ).columns
            )
            for target in TARGETS
        ]
        for kind in ("store", "address")
    }
    assert column_counts == {"store": [17, 18, 19], "address": [11, 13, 13]}


def test_store_ids_are_stable_when_sheet_and_targets_change(spark, tmp_path):
    out_dir = tmp_path / "out"
    jobs.register_stores(
        spark,
        write_tables(tmp_path / "a", onboarding_sheet=[make_request_row(2, "b")]),
        str(out_dir),
    )
    updated_data_dir = write_tables(
        tmp_path / "b",
        onboarding_sheet=[make_request_row(1, "a"), make_request_row(2, "b")],
        target_records=EXISTING_RECORDS,
    )
    jobs.register_stores(spark, updated_data_dir, str(out_dir))
    assert read_table_rows(
        spark, out_dir / "target_1/store", "SucCodCliente", "SucID"
    ) == [("a", 41), ("b", 1)]
    assert read_table_rows(
        spark, out_dir / "target_2/store", "SucCodCliente", "SucID"
    ) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize(
    "stop",
    [
        pytest.param((MarkerStore, "add"), id="before the IDs are recorded"),
        pytest.param(
            (Table, "replace_partitions", lambda table, df: "target_2" in table.path),
            id="between targets",
        ),
    ],
)
def test_onboarding_retry_completes_all_targets_without_duplicates(
    spark, tmp_path, stop
):
    listing_rows = [
        make_unmapped_listing_row(1),
        make_unmapped_listing_row(2),
        make_unmapped_listing_row(2, store_name="Alias"),
        make_unmapped_listing_row(3, store_code=None),
    ]
    data_dir = write_tables(
        tmp_path,
        store_listing=[*listing_rows, make_unmapped_listing_row(4, sub_chain="Other")],
        chain_catalog=[make_catalog_row()],
        target_records=EXISTING_RECORDS,
    )
    out_dir = tmp_path / "out"
    with inject_failure(*stop):
        jobs.onboard_stores_end_to_end(spark, data_dir, str(out_dir))
    retry_df = jobs.onboard_stores_end_to_end(spark, data_dir, str(out_dir))
    assert collect_sorted_rows(
        retry_df, "target_no", "outcome", "store_id", "address_id", "owner_id"
    ) == [
        (1, "existing", 40, None, None),
        (1, "inserted", 41, 91, 41),
        *[
            (target, "inserted", record_id, record_id, record_id)
            for target in (2, 3)
            for record_id in (1, 2)
        ],
    ]
    rerun_df = jobs.onboard_stores_end_to_end(spark, data_dir, str(out_dir))

    assert collect_sorted_rows(rerun_df, "outcome") == [("existing",)] * 6
    assert read_table_rows(
        spark, out_dir / "target_1/store", "SucID", "SucCodCliente", "SucFax"
    ) == [(41, "0002", "")]
    assert read_table_rows(
        spark,
        out_dir / "target_1/address",
        "DirID",
        "DirEntidadID",
        "DirCalle",
        "CidID",
    ) == [
        (91, 41, "Alias", 216),
    ]
    for target in (2, 3):
        assert read_table_rows(
            spark, out_dir / f"target_{target}/store", "SucID", "SucCodCliente"
        ) == [(1, "0001"), (2, "0002")]
        assert read_table_rows(
            spark, out_dir / f"target_{target}/address", "DirID", "DirEntidadID"
        ) == [(1, 1), (2, 2)]
    blocked_stores = read_table_rows(
        spark, out_dir / "held_back", "store_name", "reason"
    )
    assert blocked_stores == [("Store 3", "missing_code"), ("Store 4", "unknown_chain")]


def test_corrected_sheet_row_is_returned_once_per_target(spark, tmp_path):
    for store_code in ("mistyped", "right"):
        data_dir = write_tables(
            tmp_path / store_code, onboarding_sheet=[make_request_row(1, store_code)]
        )
        stores_df = jobs.register_stores(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(stores_df, "target_no", "row_no", "store_code") == [
        (target, 1, "right") for target in TARGETS
    ]


def test_unknown_sub_chains_are_classified_as_absent_or_incomplete(run):
    sub_chains = ["A Express", "a express", "Half", "Half", None]
    listing_rows = [
        make_unmapped_listing_row(store_number, sub_chain=sub_chain)
        for store_number, sub_chain in enumerate(sub_chains)
    ]
    catalog_rows = [
        make_catalog_row(),
        make_catalog_row(sub_chain="Half", group_name=None),
        make_catalog_row(sub_chain=None),
    ]
    assert collect_sorted_rows(
        run(
            jobs.unknown_sub_chains,
            store_listing=listing_rows,
            chain_catalog=catalog_rows,
        ).drop("country")
    ) == [
        ("Half", 2, "incomplete"),
        ("a express", 1, "absent"),
        (None, 1, "absent"),
    ]


def test_sheet_validation_reports_every_error_per_row(run):
    sheet_rows = [
        make_request_row(1, "a"),
        make_request_row(2, "a", country="South"),
        make_request_row(3, None, street=None),
        make_request_row(4, "b"),
    ]
    master_rows = [make_store_master_row(None, "a"), make_store_master_row(5, "b")]
    errors_df = run(
        jobs.validate_onboarding_sheet,
        onboarding_sheet=sheet_rows,
        chain_catalog=[make_catalog_row()],
        store_master=master_rows,
    )
    assert collect_sorted_rows(errors_df, "row_no", "problem") == [
        *[(2, "repeated"), (2, "unknown_chain")],
        *[(3, "missing_key"), (3, "missing_name"), (4, "already_in_master")],
    ]


def test_each_id_sequence_has_its_own_high_water_mark(run):
    assert collect_sorted_rows(
        run(jobs.id_high_water, target_records=EXISTING_RECORDS)
    ) == [
        (1, 1, 2, 40, 90, 40, 70),
        *[(target, 0, 0, 0, 0, 0, None) for target in (2, 3)],
    ]


def test_target_drift_flags_each_mismatch_type(run):
    ids_by_store_code = {
        "even": ([1, 1], [1], [1]),
        "gap": ([2], [], [2]),
        "moved": ([3], [4, 5], [3]),
        "roofless": ([9], [9], [9]),
    }
    records = [
        {
            "target_no": target,
            "record_kind": "store",
            "store_id": store_id,
            "chain_id": 7,
            "store_code": store_code,
        }
        for store_code in ids_by_store_code
        for target, store_ids in zip(TARGETS, ids_by_store_code[store_code])
        for store_id in store_ids
    ]
    records += [
        {"target_no": target, "record_kind": "address", "owner_id": owner_id}
        for target in TARGETS
        for owner_id in range(5)
    ]
    assert collect_sorted_rows(
        run(jobs.target_drift, target_records=records).drop("chain_id")
    ) == [
        ("gap", 2, None, 2, True, False, False, False),
        ("moved", 3, 4, 3, False, True, True, False),
        ("roofless", 9, 9, 9, False, False, False, True),
    ]


def test_reregistered_and_recoded_store_is_aggregated_under_one_id(run):
    master_rows = [
        make_store_master_row(5, "a"),
        make_store_master_row(8, "a"),
        make_store_master_row(8, "b"),
        make_store_master_row(9, "b"),
        make_store_master_row(2, "a", chain_id=1),
    ]
    delivery_rows = [
        make_delivery_row(store_id=store_id, sold_units=store_id)
        for store_id in (2, 5, 9, 77)
    ]
    fact_df = run(
        jobs.fact_by_physical_store,
        fact_versions=delivery_rows,
        store_master=master_rows,
    )
    assert collect_sorted_rows(fact_df, "store_id", "sold_units") == [
        (2, 2),
        (5, 14),
        (77, 77),
    ]
