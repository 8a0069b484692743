"""Aggregates and arithmetic on measures."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from shelfweek.schemas import TOTAL


def cast_to_total_type(value: Column) -> Column:
    """Cast a measure to the wider type used for all totals."""
    return value.cast(TOTAL.simpleString())


def null_to_zero(value: Column | str) -> Column:
    """Replace a null measure with 0."""
    return coalesce(value, lit(0))


def sum_measure(value: Column | str) -> Column:
    """Sum a measure without losing precision. Returns 0 for empty or all-null input."""
    return cast_to_total_type(null_to_zero(F.sum(value)))


def sum_measures(columns: Iterable[str]) -> list[Column]:
    """Return the equivalent of ``sum_measure`` for each column, aliased to its original name."""
    return [
        expr(f"CAST(coalesce(sum(`{name}`), 0) AS {TOTAL.simpleString()}) AS `{name}`")
        for name in columns
    ]


def single_row_totals(columns: Iterable[str]) -> list[Column]:
    """Return the equivalent of ``sum_measures`` for single-row groups, without an aggregation."""
    return [
        expr(f"CAST(coalesce(`{name}`, 0) AS {TOTAL.simpleString()}) AS `{name}`")
        for name in columns
    ]


def zero_totals(columns: Iterable[str]) -> dict[str, Column]:
    """Map each column name to a zero total, for use with ``withColumns``."""
    return dict.fromkeys(columns, cast_to_total_type(lit(0)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division keeps only six places. Returns null unless the denominator is > 0."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def unit_price(amount: Column, units: Column) -> Column:
    """Divide amount by units, rounding half up to four decimal places. Returns null for zero units."""
    # Dividing a 38-digit total directly would give a scale of only six, too small to round again safely.
    return F.round(try_divide(amount.cast("decimal(24,4)"), units), 4)


def merge_flow_measure(old: Column, new: Column) -> Column:
    """Return the redelivered flow value unless it is null. Zero also overwrites: it means the sale was reversed."""
    return coalesce(new, old)


def merge_stock_measure(old: Column, new: Column) -> Column:
    """Return the new stock level if nonzero, else the old one or 0. Stock that is not resent arrives as zero."""
    return coalesce(when(new != 0, new), old, lit(0))
