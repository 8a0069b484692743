"""Parsers for numbers, dates, barcodes and IDs in raw feed and workbook strings.

These expressions never raise: unparseable input returns null.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    explode,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    trim,
    when,
)
from pyspark.sql.types import DataType

from shelfweek.schemas import DATE, INT, LONG, QUANTITY, TEXT

_PLAIN_NUMBER = r"\A\d++\.?\d*\z"
# Limit the digit count so that the value fits in QUANTITY even after rounding.
_SHORT_NUMBER = r"\d{1,15}+(?:\.\d*+)?+"
_NUMBER = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_MISSING_NUMBER = r"(?i)\A[ ,]*(n,*a,*n)?[ ,]*\z"
# Matches zero with any exponent, or a negative exponent so large that the cast would take minutes.
_UNDERFLOW_NUMBER = r"\A( *[+-]?[0.]+[eE]|.*[eE]-0*[1-9]\d{4}).*"
_DATE = r"\A\d\d?-\d\d?-(?!0000)\d{4}\z"
_PADDED_DIGITS = r"\A0*(\d+)(\.0)?\z"
_MAPPED_ID = r"\A0*([1-9]\d{0,17})(\.0)?\z"


def parse_number(text: Column) -> Column:
    """Parse a numeric string, ignoring commas and surrounding spaces: ``1,5`` parses as 15."""
    without_commas = replace(text, lit(","))
    cleaned = regexp_replace(without_commas, _UNDERFLOW_NUMBER, "0")
    return (
        when(text.rlike(_PLAIN_NUMBER), text)
        .when(without_commas.rlike(_NUMBER), cleaned)
        .try_cast(QUANTITY)
    )


def is_missing_number(text: Column) -> Column:
    """Check whether a numeric string is a missing value: null, empty or ``nan`` (case-insensitive)."""
    return text.isNull() | text.rlike(_MISSING_NUMBER)


def are_parseable_numbers(columns: Sequence[Column]) -> Column:
    """Check whether every column is numeric or missing. Short plain numbers need one regex match and no parsing."""
    # concat_ws skips nulls, so fill them in; otherwise a separator inside another value could cause a false match.
    joined = concat_ws(";", *[coalesce(text, lit("0")) for text in columns])
    all_short = joined.rlike(r"\A" + ";".join([_SHORT_NUMBER] * len(columns)) + r"\z")
    all_parseable = reduce(
        and_,
        [is_missing_number(text) | parse_number(text).isNotNull() for text in columns],
    )
    return all_short | all_parseable


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse a numeric string as an integer type. Returns null if it has a fractional part or overflows."""
    return regexp_replace(parse_number(text).cast("string"), r"\.0+\z", "").try_cast(
        data_type
    )


def parse_date(text: Column) -> Column:
    """Parse a day-month-year string such as ``3-1-2021`` or ``03-01-2021``."""
    # Reordering and casting is faster than to_date and does not depend on the session's parser policy.
    day = substring_index(text, "-", 1)
    year = substring_index(text, "-", -1)
    month = substring_index(substring_index(text, "-", 2), "-", -1)
    return when(text.rlike(_DATE), concat_ws("-", year, month, day)).try_cast(DATE)


def date_variants_array(day: Column) -> Column:
    """Return the distinct strings ``parse_date`` accepts for a date, with and without zero-padded day and month."""
    formats = ("%d-%d-%04d", "%d-%02d-%04d", "%02d-%d-%04d", "%02d-%02d-%04d")
    variants = array(
        *[format_string(fmt, F.day(day), F.month(day), F.year(day)) for fmt in formats]
    )
    return when(day.isNotNull(), array_distinct(variants))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as the given data type."""
    if data_type == TEXT:
        return text
    if data_type == DATE:
        return parse_date(text)
    if data_type == QUANTITY:
        return parse_number(text)
    if data_type in (INT, LONG):
        return parse_integer(text, data_type)
    raise TypeError(f"cannot read text as {data_type.simpleString()}")


def struct_evaluated_once(fields: Mapping[str, Column]) -> Column:
    """Return a struct of parsed values that is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines projected expressions into every filter on them, so the generated code quickly
    becomes too large to compile. A generator blocks this inlining, hence exploding a single-element array.
    """
    return explode(
        array(struct(*[value.alias(name) for name, value in fields.items()]))
    )


def normalize_barcode(text: Column) -> Column:
    """Remove spreadsheet formatting from barcodes, so that ``0078`` and ``78.0`` both become ``78``.

    Non-numeric values are only trimmed.
    """
    trimmed = trim(text)
    may_be_padded = trimmed.startswith("0") | trimmed.endswith(".0")
    return when(may_be_padded, regexp_replace(trimmed, _PADDED_DIGITS, "$1")).otherwise(
        trimmed
    )


def parse_warehouse_id(text: Column) -> Column:
    """Parse a manually entered warehouse ID. Returns null for ``0``, non-numeric text and other placeholders."""
    trimmed = trim(text)
    return when(trimmed.rlike(_MAPPED_ID), regexp_extract(trimmed, _MAPPED_ID, 1)).cast(
        LONG
    )
