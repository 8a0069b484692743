"""Join strategies for skewed keys and lookups of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)

from shelfweek.sources.scratch import materialize
from shelfweek.sources.sizes import estimate_size_bytes, is_plain_scan

BROADCAST_LIMIT_CONF = "spark.shelfweek.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 10 * 2**20
PAIRS_PER_LANE = 1_000_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, broadcasting the lookup if it fits within the broadcast limit.

    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits skewed keys across tasks.
    """
    lookup = materialize_if_large(lookup)
    return df.join(
        broadcast(lookup) if can_broadcast(lookup) else lookup, list(on), how
    )


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many left join, salting high-fan-out keys to spread them across tasks.

    AQE misses this skew because it measures a join's input size, not its output size. For each hot key, ``left``
    rows are salted round-robin and ``right`` rows are replicated for every salt value. ``left`` should come
    directly from a scan, so that a retried task assigns the same salts.
    """
    on = list(on)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = left.select(*on, lit(True).alias("is_row")).union(
        right.select(*on, lit(False))
    )
    num_pairs = count_if("is_row").cast("double") * count_if(~col("is_row"))
    salt_counts = tagged_keys.groupBy(*on).agg(
        ceil(least(num_pairs / PAIRS_PER_LANE, lit(num_partitions))).alias("lanes")
    )
    hot_keys = materialize(salt_counts.filter(col("lanes") > 1))
    num_salts = coalesce("lanes", lit(1))

    salted = join_lookup(
        left.withColumn("lane", monotonically_increasing_id()), hot_keys, on
    )
    salted = (
        salted.withColumn("lane", col("lane") % num_salts)
        .drop("lanes")
        .repartition(num_partitions, *on, "lane")
    )
    replicated = join_lookup(right, hot_keys, on).withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop("lanes"), [*on, "lane"], "left").drop("lane")


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize a derived lookup that is estimated to be too large to broadcast, to get its actual size.

    A lookup aggregated from a large table often turns out to be small. Even if it is large, it
    becomes a plain scan, which also helps: Spark cannot apply skew join optimization to a join that
    reads directly from an aggregate.
    """
    return (
        lookup
        if can_broadcast(lookup) or is_plain_scan(lookup)
        else materialize(lookup)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast limit."""
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT_BYTES)
    )
    return estimate_size_bytes(df) <= int(limit)
