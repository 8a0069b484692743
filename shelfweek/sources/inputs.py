"""Readers for the input tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfweek.schemas import INPUT_SCHEMAS
from shelfweek.sources.storage import Location

# Some countries' feeds omit the chain's own article code, and no job depends on it.
OPTIONAL_COLUMNS = ("chain_code",)

# By default a file stream ignores files more than a week older than the newest it has seen,
# which would skip late-arriving files copied in with their original modification time.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, optionally filtered by country."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return filter_countries(df, countries)


def read_checked_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    countries: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``read_input``, but raise ``ValueError`` if a required column is missing.

    With an explicit schema, Spark reads a missing column as nulls, which a load would treat as zero sales.
    """
    actual_columns = spark.read.parquet(table_path(data_dir, name)).columns
    missing = [
        column
        for column in INPUT_SCHEMAS[name].names
        if column not in (*actual_columns, *OPTIONAL_COLUMNS)
    ]
    if missing:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
    return read_input(spark, data_dir, name, countries)


def read_delivery(spark: SparkSession, data_dir: str, delivery_no: int) -> DataFrame:
    """Read one fact delivery. Delivery 0 is the stored fact table; later deliveries are corrections."""
    return read_input(spark, data_dir, "fact_versions").filter(
        col("delivery_no") == delivery_no
    )


def stream_input(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``<landing_dir>/<name>``, using the table's declared schema."""
    Location(spark, f"{landing_dir}/{name}").create_folder()
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", MAX_FILE_AGE).parquet(f"{landing_dir}/{name}")


def filter_countries(df: DataFrame, countries: Sequence[str] | None) -> DataFrame:
    """Filter to the given countries, or return all rows if ``countries`` is ``None``."""
    return df if countries is None else df.filter(col("country").isin(*countries))
