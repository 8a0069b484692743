"""Read dimensions and target records from a relational database over JDBC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfweek.sources.inputs import filter_countries


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC URL and its Spark JDBC options, such as the user and password."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        countries: Sequence[str] | None = None,
        split_by: str | None = None,
        connections: int = 8,
    ) -> DataFrame:
        """Read the columns of ``schema`` from a table or a parenthesized subquery.

        The country filter is pushed down to the database. If ``split_by`` names an integer column of the
        schema, the read is range-partitioned on it across ``connections`` parallel connections.
        """
        reader = self._reader(spark).option("dbtable", table)
        if split_by is not None:
            reader = reader.options(**self._ranges(spark, table, split_by, connections))
        columns = [
            col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        ]
        return filter_countries(reader.load(), countries).select(*columns)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(url=self.url, **self.options)

    def _ranges(
        self, spark: SparkSession, table: str, column: str, connections: int
    ) -> dict[str, str | int]:
        bounds_query = (
            f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        )
        min_value, max_value = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        if min_value is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": min_value,
            "upperBound": max_value,
            "numPartitions": connections,
        }
