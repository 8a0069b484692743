"""Compare the distributed algorithms with brute-force results, using data spread over many partitions."""

import random
from itertools import accumulate, groupby
from statistics import median_low

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from shelfweek.operators import identity, ordering, spelling
from shelfweek.operators.joins import join_lookup
from tests.builders import (
    make_df,
    make_listing_row,
    make_store_master_row,
    collect_sorted_rows,
    make_sales_row,
)
from tests.plans import explain_plan


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column + 1] + 1,
                    current[-1] + 1,
                    previous[column] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def make_misspelling(rng: random.Random, name: str, alphabet: str) -> str:
    """Apply one to three random edits to ``name``, some of which may be no-ops."""
    for _ in range(rng.randint(1, 3)):
        position = rng.randint(0, len(name))
        inserted = rng.choice(["", rng.choice(alphabet)])
        num_deleted = rng.randint(0, 1)
        name = name[:position] + inserted + name[position + num_deleted :]
    return name


def assert_finds_all_close_pairs(
    spark, queries: set[str], names: set[str], max_edits: int, **options
) -> None:
    input_dfs = [
        spark.createDataFrame([(1, text) for text in texts], "chain int, text string")
        for texts in (queries, names)
    ]
    matches_df = spelling.fuzzy_join(*input_dfs, ["chain"], max_edits, **options)
    distances = [
        (query, name, edit_distance(query, name))
        for query in queries
        for name in names
        if abs(len(query) - len(name)) <= 2
    ]
    expected = sorted(pair for pair in distances if pair[2] <= max_edits)
    assert collect_sorted_rows(matches_df, "text", "match", "edits") == expected != []


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_finds_matches_for_all_string_lengths(spark, max_edits):
    rng, alphabet = random.Random(3), "abñ😀 "
    names = {
        "".join(rng.choices(alphabet, k=length))
        for length in range(30)
        for _ in range(3)
    }
    queries = {
        make_misspelling(rng, name, alphabet)
        for name in sorted(names)
        for _ in range(12)
    }
    assert_finds_all_close_pairs(spark, queries, names, max_edits)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_splits_oversized_blocks_without_losing_matches(spark, max_edits):
    rng = random.Random(4)
    names = {
        f"a chain whose stores differ only in a number {rng.randrange(3000)}"
        for _ in range(50)
    }
    queries = {
        name[:-5] + make_misspelling(rng, name[-5:], "0123456789")
        for name in sorted(names)[::2]
    }
    queries |= {make_misspelling(rng, name[:-1], "xyz") + "7" for name in sorted(names)}
    assert_finds_all_close_pairs(spark, queries, names, max_edits, crowded_block=3)


def test_suggests_closest_store_name_within_sub_chain(spark):
    listing = [
        make_listing_row(store_name=name)
        for name in ("Peñón 12", "Peñón 13", "PEÑÓN 13", "Peñón 145")
    ]
    listing.append(make_listing_row(store_name="Elsewhere", sub_chain="B"))
    feed = [
        make_sales_row(store_name=name)
        for name in ("penon  12", "Peñón 1", "Elsewher", "Elsewhere")
    ]
    suggestions_df = spelling.suggest_store_names(
        make_df(spark, "sellout_feed", feed), make_df(spark, "store_listing", listing)
    )
    assert collect_sorted_rows(
        suggestions_df, "store_name", "suggestion", "edits", "tied"
    ) == [
        ("Elsewher", None, None, 0),
        ("Peñón 1", "PEÑÓN 13", 1, 3),
        ("penon  12", "Peñón 12", 0, 1),
    ]


@pytest.mark.parametrize("links_per_batch", [1, 40])
def test_clusters_long_paths_and_hubs_under_min_store_id(
    spark, configure, links_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_batch)})
    path_ids = random.Random(5).sample(range(100, 10_000), 120)
    hub_ids = range(20_000, 20_300)
    rows = [
        make_store_master_row(store_id, f"code {i + offset}")
        for i, store_id in enumerate(path_ids)
        for offset in (0, 1)
    ]
    rows += [make_store_master_row(store_id, "hub") for store_id in hub_ids]
    rows += [
        make_store_master_row(1, None),
        make_store_master_row(2, None),
        make_store_master_row(3, "hub", country="South"),
        make_store_master_row(None, "hub"),
    ]

    expected = [
        (store_id, min(cluster), len(cluster))
        for cluster in (path_ids, hub_ids, [1], [2], [3])
        for store_id in cluster
    ]
    assert collect_sorted_rows(
        identity.cluster_store_ids(make_df(spark, "store_master", rows))
    ) == sorted(expected)


def test_running_totals_span_range_partitions_of_large_group(spark, as_if_large):
    rng = random.Random(6)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), position, rng.randint(-5, 50))
        for position in range(2000)
    ]
    source_df = spark.createDataFrame(rows, "name string, place int, amount long")
    result_df = ordering.add_running_totals(
        source_df, {"rank": lit(1), "sum": col("amount")}, [desc("place")], ["name"]
    )

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        _, positions, amounts = zip(*group_rows)
        expected += zip(
            positions,
            range(1, len(rows)),
            accumulate(amounts),
            [sum(amounts)] * len(positions),
        )
    assert collect_sorted_rows(
        result_df, "place", "rank", "sum", "sum_overall"
    ) == sorted(expected)


def test_row_numbers_are_consecutive(spark, as_if_large):
    numbered_df = ordering.add_row_numbers(
        spark.range(0, 3000, 3).repartition(5), "number", ["id"]
    )
    assert collect_sorted_rows(numbered_df) == [(3 * i, i + 1) for i in range(1000)]


def test_medians_are_exact(spark, as_if_large):
    rng = random.Random(7)
    groups = {
        size: [rng.randrange(size) for _ in range(size)] for size in (1, 2, 5, 6, 1500)
    }
    df = spark.createDataFrame(
        [(size, value) for size in groups for value in groups[size]],
        "size int, value int",
    )
    expected = [(size, median_low(values), size) for size, values in groups.items()]
    assert (
        collect_sorted_rows(ordering.compute_exact_medians(df, "value", ["size"]))
        == expected
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).select(
        "id", expr("IF(id % 3 = 0, 0, id)").alias("key")
    )
    lookup_df = spark.range(90_000).groupBy((col("id") + 0).alias("key")).count()
    joined_df = join_lookup(skewed_df, lookup_df, ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in explain_plan(joined_df)
