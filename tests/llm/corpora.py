"""Synthetic test corpora and pure-Python reference implementations for the operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfweek import llm
from shelfweek.plans.statements import read_sql_sources

STATEMENTS = read_sql_sources(Path(llm.__file__).parent)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with at most three partitions from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "doc", "size", "odd.name")}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(random.Random(seed), n_words)) + "."


def get_shingles(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
