"""Predicates and aggregates for key columns."""

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from shelfweek.layouts import UNDEFINED_BARCODE


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree that stays shallow for long lists."""
    conditions = list(conditions)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]


def is_in_literals(column: Column, values: Iterable) -> Column:
    """Build an IN predicate from a small set of literal values, which allows scan pruning."""
    return column.isin(
        [
            date_literal(value) if isinstance(value, date) else value
            for value in sorted(values)
        ]
    )


def date_literal(day: date) -> Column:
    """Return a DATE literal. ``lit`` fails on years before 1000, which can occur in mistyped feed dates."""
    return expr(f"DATE '{day.isoformat()}'")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def unique_value_or_null(value: Column | str) -> Column:
    """Return a group's only distinct non-null value, or null if there is not exactly one.

    Comparing min and max avoids both the extra shuffle of a distinct count and collecting a set per group.
    """
    min_value = F.min(value)
    return when(min_value == F.max(value), min_value)


def is_undefined(barcode: Column) -> Column:
    """Check whether a barcode is the feed's placeholder. Returns false for null."""
    return barcode.eqNullSafe(UNDEFINED_BARCODE)


def is_product_barcode(barcode: Column) -> Column:
    """Check whether a barcode is neither null nor the feed's placeholder."""
    return barcode.isNotNull() & (barcode != UNDEFINED_BARCODE)


def format_master_key(store_code: Column, chain_id: Column) -> Column:
    """Format the store master's composite key for display. Joins use the individual key columns."""
    return concat(store_code, lit("-"), chain_id.cast("string"))
