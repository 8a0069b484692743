"""Test column expressions on fixed examples, and against a Python reference on generated inputs."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from shelfweek.functions import parsing, text, weeks
from shelfweek.schemas import INT


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert evaluate(spark, column_fn, expected, data_type) == expected


def test_parse_number_strips_commas_and_surrounding_spaces(spark):
    valid_cases = {
        "1,234.5": "1234.5",
        "1,5": "15",
        " 7 ": "7",
        "+4": "4",
        ".5": "0.5",
        "5.": "5",
        "1.2E3": "1200",
    }
    assert_maps(
        spark,
        parsing.parse_number,
        {raw: Decimal(value) for raw, value in valid_cases.items()},
    )


def test_parse_number_rounds_half_up_and_returns_null_on_overflow(spark):
    max_value = "9999999999999999.9999"
    expected = {
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        max_value: Decimal(max_value),
    }
    assert_maps(
        spark, parsing.parse_number, expected | {max_value + "5": None, "1e16": None}
    )


def test_parse_number_short_circuits_extreme_exponents(spark):
    assert_maps(
        spark,
        parsing.parse_number,
        {"1e-99999999": 0, "0e99": 0, "1e99999999": None, "1e-400": 0},
    )


def test_unparseable_numbers_are_classified_as_missing_or_malformed(spark):
    missing = [None, "", " ", "nan", " NaN ", ","]
    malformed = ["abc", "1.2.3", "$4", "-", "\t5", "5\n", "٣", "1 2", "inf"]
    assert_maps(spark, parsing.parse_number, dict.fromkeys(missing + malformed))
    assert_maps(
        spark,
        parsing.is_missing_number,
        dict.fromkeys(missing, True) | dict.fromkeys(malformed, False),
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789" * 2 + ",. +-e", max_size=9), min_size=100, max_size=300
    )
)
def test_parse_number_matches_python_decimal(spark, texts):
    def parse_with_decimal(raw):
        cleaned = raw.replace(",", "").strip(" ")
        if (
            not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cleaned)
            or Decimal(cleaned).copy_abs() >= 10**16
        ):
            return None
        return Decimal(cleaned).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    assert_maps(
        spark, parsing.parse_number, {raw: parse_with_decimal(raw) for raw in texts}
    )


def test_are_parseable_numbers_requires_every_column_to_be_parseable(spark):
    parseable = [
        "7",
        "7.",
        "9" * 15 + ".99999",
        "9" * 16,
        "0" * 30,
        "1,5",
        " -1e3 ",
        None,
        "",
        "NaN",
    ]
    malformed = ["9" * 16 + ".99999", "9" * 17, "1;2", ";", "5\n", "1.2.3", "x"]
    pairs_df = spark.createDataFrame(
        list(product(parseable + malformed, repeat=2)), "one string, other string"
    )
    valid_df = pairs_df.filter(
        parsing.are_parseable_numbers([col("one"), col("other")])
    )
    assert set(map(tuple, valid_df.collect())) == set(product(parseable, repeat=2))


def test_parse_integer(spark):
    expected = {
        "3": 3,
        "3.0": 3,
        "2,021": 2021,
        "-1e2": -100,
        "3.5": None,
        "2147483648": None,
        "x": None,
    }
    assert_maps(spark, lambda column: parsing.parse_integer(column, INT), expected)


def test_parse_date_accepts_only_valid_day_month_year_dates(spark):
    valid_dates = {
        "3-1-2021": date(2021, 1, 3),
        "03-01-2021": date(2021, 1, 3),
        "29-2-2020": date(2020, 2, 29),
    }
    invalid_dates = ["29-2-2021", "0-1-2021", "1-13-2021", "1-1-0000"]
    malformed = ["2021-01-03", "3-1-21", " 3-1-2021", "3-1-2021\n", "", None]
    assert_maps(
        spark,
        parsing.parse_date,
        valid_dates | dict.fromkeys(invalid_dates + malformed),
    )


def test_date_variants_array_lists_all_variants_without_duplicates(spark):
    expected = {
        date(2021, 1, 3): ["3-1-2021", "3-01-2021", "03-1-2021", "03-01-2021"],
        date(21, 12, 3): ["3-12-0021", "03-12-0021"],
        date(2020, 12, 27): ["27-12-2020"],
        None: None,
    }
    assert_maps(spark, parsing.date_variants_array, expected, "date")


def test_week_bounds_are_extracted_from_third_and_last_label_tokens(spark):
    start, end = date(2021, 1, 18), date(2021, 1, 24)
    expected = {
        "Semana 03 18-01-2021 al 24-01-2021": [start, end],
        "a b 24-01-2021": [end, end],
        "a 24-01-2021": [None, end],
        "Semana  03 18-01-2021 al 24-01-2021": [None, end],
        "Semana 03 18-01-2021 al 24-01-2021 ": [start, None],
    }

    def parse_week_bounds(label):
        return array(
            parsing.parse_date(weeks.extract_week_start(label)),
            parsing.parse_date(weeks.extract_week_end(label)),
        )

    assert_maps(spark, parse_week_bounds, expected)


def test_normalize_barcode(spark):
    long_code = "9" * 30
    normalized = {
        "0078": "78",
        "78.0": "78",
        " 078.0 ": "78",
        "000": "0",
        "0" + long_code: long_code,
        " A-1 ": "A-1",
    }
    unchanged = ["No Definido", "078.00", "0x1", "2.04E+12", "780", "", None]
    assert_maps(
        spark, parsing.normalize_barcode, normalized | dict(zip(unchanged, unchanged))
    )


def test_parse_warehouse_id(spark):
    unmapped = ["0", "0.0", "No Definido", "-1", "1.5", "1,000", "9" * 19, "", None]
    mapped = {"42": 42, " 042.0 ": 42, "0" + "9" * 18: 10**18 - 1}
    assert_maps(spark, parsing.parse_warehouse_id, mapped | dict.fromkeys(unmapped))


def test_restore_postal_code_pads_only_all_zero_codes(spark):
    assert_maps(
        spark,
        text.restore_postal_code,
        {"0": "00000", " 00.0 ": "00000", "123": "123", "": "", None: None},
    )


def test_normalize_name(spark):
    assert_maps(
        spark,
        text.normalize_name,
        {"  PEÑÓN   Güemes ": "penon guemes", "Ça\tva": "ça\tva"},
    )


def test_week_tokens_use_iso_year(spark):
    expected = {
        date(2021, 1, 3): "2020-W53",
        date(2021, 1, 4): "2021-W01",
        date(2019, 12, 30): "2020-W01",
    }
    assert_maps(spark, weeks.iso_week_token, expected | {None: None}, "date")
    assert {day: weeks.format_iso_week(day) for day in expected} == expected


def test_reporting_weeks_cross_year_boundary():
    assert weeks.reporting_weeks(date(2021, 1, 13)) == ["2020-W52", "2020-W53"]
    assert weeks.get_week_dates("2020-W53")[::6] == [
        date(2020, 12, 28),
        date(2021, 1, 3),
    ]


@pytest.mark.parametrize("token", ["2021-3", "2021-W3", "2021-W53"])
def test_get_week_dates_rejects_invalid_week(token):
    with pytest.raises(ValueError):
        weeks.get_week_dates(token)


def test_get_date_variants():
    assert weeks.get_date_variants(date(2021, 1, 3)) == {
        "3-1-2021",
        "03-1-2021",
        "3-01-2021",
        "03-01-2021",
    }
