"""Test bucketing, key filters and aggregation that avoids shuffling rows with unique keys."""

from pyspark.sql.functions import col, floor, greatest, lit, spark_partition_id

from shelfweek.functions.measures import sum_measures
from shelfweek.operators import lanes
from shelfweek.sources.tables import save
from tests.builders import collect_sorted_rows
from tests.plans import count_operators


def test_bucketing_balances_skewed_periods_and_avoids_extra_shuffle(spark, configure):
    configure({lanes.ROWS_PER_BUCKET_CONF: "500"})
    df = spark.range(4000).withColumn(
        "period", greatest(floor(col("id") / 200), lit(15))
    )
    bucketed_df = lanes.repartition_into_buckets(
        df, ["id"], "period", lanes.get_period_sizes(df, "period")
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            bucketed_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 4000
        and max(partition_sizes) < 600
    )
    assert (
        count_operators(
            bucketed_df.groupBy("id", lanes.BUCKET_COLUMN).count(), "Exchange"
        )
        == 1
    )


def test_aggregate_by_key_is_exact_with_null_keys_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(lanes, "FILTER_WORDS", 1)
    key_columns = ["period", "item"]
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS period",
        "nullif(id % 240, 3) AS item",
        "CAST(nullif(id % 7, 1) AS decimal(20,4)) AS units",
    )
    aggregated_df = lanes.aggregate_by_key(df, key_columns, "period", ["units"])
    assert collect_sorted_rows(aggregated_df) == collect_sorted_rows(
        df.groupBy(*key_columns).agg(*sum_measures(["units"]))
    )


def test_writing_many_partitions_leaves_session_config_unchanged(spark, tmp_path):
    df = spark.range(140, numPartitions=1).withColumn("part", col("id") % 70)
    assert collect_sorted_rows(
        save(df, str(tmp_path / "table"), ["part"])
    ) == collect_sorted_rows(df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
