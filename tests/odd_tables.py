"""Input tables sampled from small sets of edge-case values, so that keys collide and every edge case occurs.

All names are fictional, and the malformed strings are intentional.
"""

import random
from datetime import date, datetime, timedelta

from shelfweek.schemas import (
    FACT_MEASURES,
    REPORT_LEVELS,
    SALES_MEASURES,
    STOCK_MEASURES,
)
from tests.builders import time_id, week_label

COUNTRIES = ["North", "North", "Altúria/Sur=1%", "", "007"]
CHAINS = ["A", "A", "B", "a", "C", "D", "", None]
SUB_CHAINS = ["A Express", "A Express", "B", "b ", "Lacks Group", "Absent", "", None]
STORE_NAMES = [
    *[f"Store {number}" for number in range(1, 9)],
    *[
        "store 1",
        "Store 1 ",
        "Peñón 𝒜 Ω",
        'Line\r\nbreak, "quoted"\\',
        "#first\rsecond\n",
        "x" * 300,
        "",
        None,
    ],
]
MISSPELT_NAMES = [
    "Stoer 1",
    "STORE  2",
    "Store",
    "penon 𝒜",
    "x" * 299 + "yz",
    "Nothing like it",
]
STORE_CODES = ["1", "01", "1 ", "2", "3", "é", "Z", "～", "😀", "", None]
BARCODES = [
    "1",
    "001",
    " 1.0 ",
    "2",
    "3",
    "4",
    "000",
    "0.0",
    "1.00",
    "9" * 25,
    "X-1",
    "No Definido",
    "",
    None,
]
VALID_NUMBERS = [
    *map(str, range(12)),
    "2.5",
    "100",
    "-3",
    "0",
    "1,234.5",
    " 7 ",
    "+4",
    ".5",
    "1.2E3",
    "0.00005",
    "-0.00005",
]
INVALID_NUMBERS = [None, "", " NaN ", "1.2.3", "$4", "1e20", "\t5", "٣"]
WEEK_ENDS = [
    date(2020, 12, 20),
    date(2020, 12, 27),
    date(2020, 12, 31),
    date(2021, 1, 3),
    date(2021, 1, 10),
]
EDGE_CASE_WEEK_LABELS = [
    "Semana 1 4-1-2021 al 10-1-2021",
    "x y 27-12-2020",
    "Semana 03 18-01-2012 al 24-01-2012",
    "Semana 52 21-12-1020 al 27-12-2020",
    "Semana 52 21-12-0202 al 27-12-0202",
    "Semana 01 10-01-2021 al 03-01-2021",
    "Semana  01 04-01-2021 al 10-01-2021",
    "Semana 01 04-01-2021 al 10-01-2021 ",
    "x 27-12-2020",
    None,
]
EDGE_CASE_DATES = [
    "3-1-2021",
    "24-01-2012",
    "31-02-2021",
    "2021-01-03",
    "03-01-21",
    "03-01-2021\n",
    "",
    None,
]
QUANTITIES = [None, 0, 0, 0, 1, 2, -2, 3, 5, 8.25, 40]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    timestamps = [
        datetime(2020, 12, 20, 23, 59) + timedelta(days=days) for days in range(45)
    ]
    feed_choices = {
        "country": COUNTRIES,
        "landed_at": timestamps,
        "chain": CHAINS,
        "sub_chain": SUB_CHAINS,
        "barcode": BARCODES,
    }
    number_strings = VALID_NUMBERS * 6 + INVALID_NUMBERS
    date_strings = [
        f"{date(2020, 12, 12) + timedelta(days=days):%d-%m-%Y}" for days in range(32)
    ]
    time_ids = [
        time_id(date(2020, 10, 25) + timedelta(weeks=offset)) for offset in range(11)
    ]
    ids = [*range(1, 7), None]
    onboarding_rows = sample_rows(
        60,
        country=COUNTRIES,
        batch_week=["2021-W05", "2021-W06"],
        chain_id=[7, 8, 99, None],
        store_code=STORE_CODES,
        display_name=["Shop", "", None],
        street=STORE_NAMES,
        email=["shop@example.invalid", None],
        district=["Centre", None],
        floor_area=[12.5, None],
        opened_on=[date(2020, 2, 29), None],
        status_code=[9, None],
        postal_code=["0", " 00.0 ", "123", "0.00", "", None],
    )
    return {
        "sellout_feed": sample_rows(
            900,
            **feed_choices,
            store_name=STORE_NAMES * 3 + MISSPELT_NAMES,
            week_label=[week_label(week_end) for week_end in WEEK_ENDS] * 12
            + EDGE_CASE_WEEK_LABELS,
            **dict.fromkeys(SALES_MEASURES, number_strings),
        ),
        "stock_feed": sample_rows(
            900,
            **feed_choices,
            store_name=STORE_NAMES,
            snapshot_date=date_strings * 2 + EDGE_CASE_DATES,
            **dict.fromkeys(STOCK_MEASURES, number_strings),
        ),
        "store_listing": sample_rows(
            110,
            country=COUNTRIES,
            store_name=STORE_NAMES,
            store_id=[
                "1",
                "01",
                " 1.0 ",
                "2",
                "3",
                "9" * 18,
                "9" * 19,
                "0",
                "-1",
                "1.5",
                "No Definido",
                "",
                None,
            ],
            sub_chain=SUB_CHAINS,
            store_code=STORE_CODES,
        ),
        "store_master": sample_rows(
            70,
            store_id=[*ids, *range(7, 40)],
            country=COUNTRIES,
            chain_id=[7, 7, 8, None],
            store_code=STORE_CODES,
        ),
        "product_dim": sample_rows(
            40,
            product_id=ids,
            country=COUNTRIES,
            barcode=BARCODES,
            brand=["Acme", "acme", "Ñu", None, None, None],
            product_group=["Soap", "Tea", "Pills", None],
            product_name=["Thing", None],
        ),
        "chain_catalog": sample_rows(
            50,
            country=[*COUNTRIES, None],
            sub_chain=["A Express", "B", "", None],
            chain_id=[7, 7, 8, None],
            group_name=["Group 1", "Grupo Ω", "", None],
            sub_chain_name=["A", "B", None],
            channel=["Retail", "Pharmacy", None],
        )
        + sample_rows(3, country=COUNTRIES, sub_chain=["Lacks Group"], chain_id=[9]),
        "fact_versions": sample_rows(
            1200,
            delivery_no=[0, 0, 0, 0, 1, 1, 2, 5],
            delivered_at=timestamps,
            product_id=[*ids, 77],
            store_id=[*ids, -5],
            time_id=[*time_ids, time_id(date(2020, 12, 31)), -1, None],
            currency_id=[1, 2, 10, None],
            **dict.fromkeys(FACT_MEASURES, QUANTITIES),
        )
        + sample_rows(
            60,
            delivery_no=[0, 0, 1, 2],
            delivered_at=timestamps,
            product_id=[8],
            store_id=[1, 2, 3],
            time_id=time_ids,
            sold_units=[0] * 9 + [-1, 1],
            store_units=[4] * 9 + [0],
        ),
        "channel_report": sample_rows(
            500,
            edition=["old", "new"],
            report_year=[2020, 2021, 2021, None],
            report_week=[1, 1, 53, None],
            channel=["Retail"] * 4 + ["retail", None],
            group_name=["Group 1", "Group 1", "All", None],
            barcode=["78", "0078", "78.0", "No Definido", None],
            brand=["Acme", "acme", "～", "😀", None],
            product_id=[9, 10, None],
            **dict.fromkeys(SALES_MEASURES + REPORT_LEVELS, QUANTITIES),
        ),
        "onboarding_sheet": [
            {**row, "row_no": row_no}
            for row, row_no in zip(
                onboarding_rows, rng.sample(range(-20, 500), len(onboarding_rows))
            )
        ],
        "target_records": sample_rows(
            90,
            target_no=[1, 1, 2, 2, 3, 4],
            record_kind=["store", "store", "address", "other"],
            store_id=ids,
            chain_id=[7, 8, None],
            store_code=STORE_CODES,
            address_id=[*range(50, 60), None],
            owner_id=ids,
        ),
    }
