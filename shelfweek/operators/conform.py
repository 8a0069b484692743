"""Parsing and validation that split a raw feed into typed rows and malformed rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfweek.functions import parsing, weeks
from shelfweek.functions.keys import any_of
from shelfweek.schemas import SALES_MEASURES, STOCK_MEASURES


@dataclass(frozen=True)
class Feed:
    """Configuration for a sales or stock feed.

    ``dates`` maps each typed date column to the function that extracts its text from ``period_text``.
    ``period`` names the date column that determines which period a row belongs to.
    """

    name: str
    table: str
    period_text: str
    dates: Mapping[str, Callable[[Column], Column]]
    period: str
    measures: Sequence[str]

    def date_text(self, name: str) -> Column:
        return self.dates[name](col(self.period_text))


SALES = Feed(
    name="sales",
    table="sellout_feed",
    period_text="week_label",
    dates={"week_start": weeks.extract_week_start, "week_end": weeks.extract_week_end},
    period="week_end",
    measures=SALES_MEASURES,
)
STOCK = Feed(
    name="stock",
    table="stock_feed",
    period_text="snapshot_date",
    dates={"snapshot_date": lambda text: text},
    period="snapshot_date",
    measures=STOCK_MEASURES,
)
FEEDS = (SALES, STOCK)

# Columns added by ``validate_feed`` to describe a malformed row. Both are null for valid rows.
VALIDATION_COLUMNS = ("bad_column", "raw_row")


def validate_feed(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Parse dates and measures, normalize barcodes, and pass through the raw columns listed in ``keep``.

    For a malformed row, ``bad_column`` names the first column that failed to parse and ``raw_row``
    holds the original record.
    """
    raw_cols = {name: col(name) for name in (feed.period_text, *feed.measures)}
    parse_exprs = {name: parsing.parse_date(col(f"{name}_text")) for name in feed.dates}
    parse_exprs |= {
        name: parsing.parse_number(raw_cols[name]) for name in feed.measures
    }
    typed_cols = {name: col(f"typed.{name}") for name in parse_exprs}

    first_invalid = when(
        any_of(typed_cols[name].isNull() for name in feed.dates), feed.period_text
    )
    for name in feed.measures:
        first_invalid = first_invalid.when(
            typed_cols[name].isNull() & ~parsing.is_missing_number(raw_cols[name]), name
        )
    bad_column = col("bad_column")
    bad_value = coalesce(
        *[when(bad_column == name, raw_col) for name, raw_col in raw_cols.items()]
    )
    raw_row = struct(
        lit(feed.name).alias("feed"),
        *raw.columns,
        bad_column,
        bad_value.alias("bad_value"),
    )
    return (
        raw.withColumns({f"{name}_text": feed.date_text(name) for name in feed.dates})
        .withColumn("typed", parsing.struct_evaluated_once(parse_exprs))
        .withColumn("bad_column", first_invalid)
        .select(
            "country",
            *[typed_cols[name] for name in feed.dates],
            "chain",
            "sub_chain",
            "store_name",
            parsing.normalize_barcode(col("barcode")).alias("barcode"),
            *[typed_cols[name] for name in feed.measures],
            *keep,
            bad_column,
            when(bad_column.isNotNull(), raw_row).alias("raw_row"),
        )
    )


def filter_valid_rows(screened: DataFrame) -> DataFrame:
    """Keep the valid rows of a validated, possibly aggregated feed and drop the validation columns."""
    return screened.filter(col("bad_column").isNull()).drop(*VALIDATION_COLUMNS)


def union_malformed_rows(
    *validated_feeds: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union the malformed rows of validated feeds in raw form, filling missing columns with null."""
    raw_rows = [
        df.filter(col("bad_column").isNotNull()).select("raw_row.*", *keep)
        for df in validated_feeds
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), raw_rows)


def parse_valid_rows(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a raw feed and return its valid rows."""
    return filter_valid_rows(validate_feed(raw, feed, keep))


def get_reported_periods(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one parsed row per country, chain and period text with valid data, leaving other columns unpopulated.

    This is much cheaper than ``parse_valid_rows``: measures are only checked, and dates are parsed once per chain.
    """
    parseable = raw.filter(
        parsing.are_parseable_numbers([col(name) for name in feed.measures])
    )
    periods = parseable.select("country", "chain", feed.period_text).distinct()
    return parse_valid_rows(periods.to(raw.schema.toNullable()), feed)
