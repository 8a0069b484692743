import random
from itertools import combinations

from shelfweek.llm.prefix_filter import find_cross_component_pairs
from tests.llm.corpora import make_df


def collect_candidate_pairs(spark, shingle_sets, components):
    rows = [
        (node, components[node], len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    pairs_df = find_cross_component_pairs(
        make_df(
            spark, "node long, component long, size long, shingles array<long>", rows
        ),
        80,
    )
    return [tuple(sorted(pair)) for pair in pairs_df.collect()]


def test_candidates_include_all_similar_cross_component_pairs(spark):
    rng = random.Random(0)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(300)]
    components = [node % 7 for node in range(len(shingle_sets))]
    similar_pairs = {
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if components[i] != components[j]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 80 * len(shingle_sets[i] | shingle_sets[j])
    }
    assert len(similar_pairs) > 100
    assert similar_pairs <= set(
        collect_candidate_pairs(spark, shingle_sets, components)
    )


def test_large_component_and_common_passage_produce_no_candidates(spark):
    passage = set(range(80))
    connected_sets = [passage | {1000 + node} for node in range(500)]
    isolated_sets = [
        passage | set(range(10_000 + 30 * node, 10_030 + 30 * node))
        for node in range(500)
    ]
    assert (
        collect_candidate_pairs(
            spark, connected_sets + isolated_sets, [0] * 500 + list(range(500, 1000))
        )
        == []
    )
