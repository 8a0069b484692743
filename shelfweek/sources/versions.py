"""Read versions of the fact table or channel report, regardless of storage format and column naming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfweek.sources.exports import DEFAULT_CSV_OPTIONS, from_headers
from shelfweek.sources.storage import Location


def read_table_or_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table or a CSV export. CSV columns are read as strings, and headers must match across files."""
    if any(file.path.endswith(".csv") for file in Location(spark, path).files()):
        return spark.read.options(
            **DEFAULT_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
        ).csv(path)
    return spark.read.parquet(path)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    layout: Mapping[str, str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Select and cast the ``schema`` columns, matching by canonical name or ``layout`` header.

    Missing ``optional`` columns are filled with nulls; any other missing column raises ``ValueError``.
    """
    df = from_headers(df, layout)
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_required := [
        f"{name} ({layout[name]})" for name in missing_columns if name not in optional
    ]:
        raise ValueError(
            f"the table lacks required columns: {', '.join(missing_required)}"
        )
    df = df.select("*", *[lit(None).alias(name) for name in missing_columns])
    return df.select(*[col(column.name).cast(column.dataType) for column in schema])
