"""File exports for downstream systems and users."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from shelfweek.schemas import TEXT
from shelfweek.sources.tables import Table

DEFAULT_CSV_OPTIONS = {"header": "true"}

# By default Spark trims strings on write, escapes quotes with a backslash and rewrites line breaks.
LATIN1_CSV_OPTIONS = {
    "header": "true",
    "encoding": "ISO-8859-1",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    df: DataFrame, path: str, partition_column: str, options: Mapping[str, str]
) -> DataFrame:
    """Overwrite a CSV export partitioned by ``partition_column``, and read it back without that column."""
    table = Table.like(
        df, path, [partition_column], rebalance=True, file_format="csv", options=options
    )
    table.write(df)
    return table.read().drop(partition_column)


def to_latin1(df: DataFrame) -> DataFrame:
    """Replace each non-Latin-1 character with a single question mark in all string columns."""
    string_columns = [column.name for column in df.schema if column.dataType == TEXT]
    return df.withColumns(
        {name: regexp_replace(name, r"[^\x00-\xFF]", "?") for name in string_columns}
    )


def to_headers(df: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Rename columns to a layout's headers. Columns missing from the DataFrame or the layout are ignored."""
    return df.withColumnsRenamed(dict(layout))


def from_headers(df: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Rename a layout's headers back to the internal column names."""
    return df.withColumnsRenamed({header: name for name, header in layout.items()})
