"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<unnumbered: boolean, doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Build a non-null, sortable key that identifies documents even when their IDs are null or duplicated."""
    doc_id = col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key, as ``doc``, and its ``text``."""
    return docs.select(document_key().alias("doc"), "text")


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def uniform_hash(*cols: Column | str) -> Column:
    """Hash columns to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2**53


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``results`` to the documents and add the fields of ``build_output(result)`` as columns.

    ``results`` has at most one row per ``doc`` key. ``result`` is that row as a struct, or null if unmatched.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    packed = results.select(
        col("doc").alias(key_col),
        F.struct(*results.drop("doc").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, document_key()).join(packed, key_col, "left")
    return with_struct_fields(joined, build_output(col(result_col))).drop(
        key_col, result_col
    )
