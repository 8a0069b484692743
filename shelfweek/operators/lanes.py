"""Bucketing helpers for aggregating and merging wide, period-partitioned tables with mostly unique keys.

A regular aggregation buffers, spills and shuffles nearly every row, and a write partitioned by period
shuffles them again. These helpers shuffle only the rows that may share a key, and only once.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    try_element_at,
    unix_date,
    xxhash64,
)

from shelfweek.functions.measures import single_row_totals, sum_measures
from shelfweek.schemas import DATE
from shelfweek.sources.scratch import materialize

BUCKET_COLUMN = "lane"
ROWS_PER_BUCKET_CONF = "spark.shelfweek.rowsPerLane"
DEFAULT_ROWS_PER_BUCKET = 250_000
# Smaller buckets do not justify the overhead of a separate task.
MIN_ROWS_PER_BUCKET = 20_000
# Size of the key filter bitmap, in 64-bit words.
FILTER_WORDS = 2**19

PeriodSizes = Mapping[date | int | None, int]


def get_period_sizes(
    rows: DataFrame, period: str, weight: str | None = None
) -> PeriodSizes:
    """Return the row count per period, or the sum of the ``weight`` column if given."""
    return dict(
        rows.groupBy(period).agg(F.sum(weight) if weight else count("*")).collect()
    )


def choose_bucket_size(spark: SparkSession, sizes: PeriodSizes) -> int:
    """Return the target number of rows per bucket, which depends on the cluster's current core count."""
    rows_per_core = max(
        MIN_ROWS_PER_BUCKET,
        math.ceil(sum(sizes.values()) / spark.sparkContext.defaultParallelism),
    )
    return min(
        rows_per_core,
        int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET))),
    )


def repartition_into_buckets(
    rows: DataFrame,
    key: Sequence[Column | str],
    period: str,
    sizes: PeriodSizes,
    lane_rows: int | None = None,
) -> DataFrame:
    """Repartition rows into bounded-size buckets that each span few periods, with bucket IDs in ``BUCKET_COLUMN``.

    Periods map to consecutive ranges split into equal buckets; rows with the same period and key share a bucket.
    Grouping that includes ``BUCKET_COLUMN`` needs no further shuffle, nor does writing by period. ``sizes`` only
    affects bucket balance. Tables bucketed with the same ``sizes`` and ``lane_rows`` are co-partitioned for joins.
    """
    total_rows = sum(sizes.values())
    lane_rows = lane_rows or choose_bucket_size(rows.sparkSession, sizes)
    sorted_sizes = sorted(
        (_period_to_int(value), size)
        for value, size in sizes.items()
        if value is not None and size
    )
    offsets = accumulate((size for _, size in sorted_sizes), initial=0)
    ranges_sql = ", ".join(
        f"{value}L, array({offset}L, {size}L)"
        for (value, size), offset in zip(sorted_sizes, offsets)
    )
    period_number = (
        unix_date(period) if rows.schema[period].dataType == DATE else col(period)
    )
    period_range = coalesce(
        try_element_at(
            expr(f"CAST(map({ranges_sql}) AS map<bigint, array<bigint>>)"),
            period_number.cast("long"),
        ),
        expr(f"array(0L, {max(total_rows, 1)}L)"),
    )
    bucket_id = floor(
        (period_range[0] + pmod(xxhash64(*key), period_range[1])) / lane_rows
    ).cast("int")
    return rows.withColumn(BUCKET_COLUMN, bucket_id).repartitionById(
        max(1, math.ceil(total_rows / lane_rows)), BUCKET_COLUMN
    )


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], period: str, num_periods: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling either.

    Uses a fixed-size, single-hash Bloom filter divided among the ``num_periods`` periods in ``keys``. A period that
    saturates its share lets all its rows through, but the others stay selective. Key matching is null-safe.
    """
    key_hash = xxhash64(*[col(name).cast(rows.schema[name].dataType) for name in key])
    word_index = pmod(
        shiftright(key_hash, 6), lit(max(1, FILTER_WORDS // max(1, num_periods)))
    )
    word_id = xxhash64(col(period).cast(rows.schema[period].dataType), word_index)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_id.alias("filter_word")).agg(
        bit_or(bit_mask).alias("filter_bits")
    )
    joined = rows.withColumn("filter_word", word_id).join(
        broadcast(bitmap), "filter_word", "left"
    )
    might_match = coalesce("filter_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def aggregate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    period: str,
    measures: Sequence[str],
    attributes: Sequence[str] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by key, taking the maximum of ``attributes`` and summing ``measures`` and integer ``counts``.

    A first pass over the key columns finds duplicates, so rows with unique keys can bypass the shuffle.
    ``rows`` is read up to three times, so it should come from files.
    """
    key_counts = rows.groupBy(*key).agg(count("*").alias("key_rows"))
    duplicate_keys = materialize(key_counts.filter(col("key_rows") > 1))
    sizes = get_period_sizes(duplicate_keys, period, "key_rows")
    passthrough_cols: list[Column | str] = [
        *key,
        *attributes,
        *single_row_totals(measures),
    ]
    passthrough_cols += [col(name).cast("long") for name in counts]
    if not sizes:
        return rows.select(*passthrough_cols)
    candidates, unique_rows = split_by_keys(
        rows, duplicate_keys, key, period, len(sizes)
    )
    grouped = repartition_into_buckets(
        candidates, key, period, get_period_sizes(candidates, period)
    ).groupBy(*key, BUCKET_COLUMN)
    aggregated = grouped.agg(
        *[F.max(name).alias(name) for name in attributes],
        *sum_measures(measures),
        *[F.sum(name).alias(name) for name in counts],
    )
    return unique_rows.select(*passthrough_cols).unionByName(
        aggregated.drop(BUCKET_COLUMN)
    )


def _period_to_int(period: date | int) -> int:
    return (period - date(1970, 1, 1)).days if isinstance(period, date) else period
