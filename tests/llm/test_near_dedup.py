import random
from itertools import combinations

import numpy as np
import pytest

from shelfweek.llm.components import connected_components
from shelfweek.llm.hyperminhash import (
    band_keys,
    estimate_jaccard,
    expected_collisions,
    compute_registers,
)
from shelfweek.llm.near_dedup import find_near_duplicate_groups
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    random_text,
    random_words,
    get_shingles,
    sort_rows,
    add_conflicting_columns,
)


def make_sketch_pairs(
    size: int, shared: int, n_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unions = np.random.default_rng(size).integers(
        2**64, size=(n_pairs, 2 * size - shared), dtype=np.uint64
    )
    return (
        compute_registers(unions[:, :size]),
        compute_registers(unions[:, -size:]),
        np.full(n_pairs, size),
    )


@pytest.mark.parametrize("size", [9, 90, 4500])
def test_sketches_of_similar_sets_estimate_jaccard_and_share_a_band(size):
    left, right, sizes = make_sketch_pairs(size, size * 8 // 9, 300)
    estimates = estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 0.035
    assert (band_keys(left) == band_keys(right)).any(axis=1).all()


def test_disjoint_sets_match_expected_collision_count():
    left, right, sizes = make_sketch_pairs(500, 0, 8000)
    assert ((left == right) & (left != 0)).sum() == pytest.approx(
        expected_collisions(sizes, sizes).sum(), rel=0.2
    )
    assert not (band_keys(left) == band_keys(right)).any()


def test_components_are_merged_across_tasks(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [*[sorted(edge, reverse=True) for edge in zip(path, path[1:])], (101, 100)]
    components_df = connected_components(
        make_df(spark, "high long, low long", edges), links_per_task=10
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        [*[(node, 0) for node in range(1, 20)], (101, 100)]
    )


def test_groups_match_brute_force_with_skewed_buckets(spark):
    rng = random.Random(0)

    def mutate(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for pos in rng.sample(range(len(words)), n_edits):
            words[pos : pos + 1] = random_words(rng, rng.randrange(3))
        return words

    # Generate many variants of one text, some of which match only each other, plus texts that share a passage.
    base = random_words(rng, 150)
    texts = [base]
    for _ in range(400):
        texts.append(mutate(rng.choice([base, rng.choice(texts)]), rng.randrange(5)))
    texts += [base[:90] + random_words(rng, rng.randrange(40)) for _ in range(100)]
    rng.shuffle(texts)

    shingles, groups = [get_shingles(words) for words in texts], list(range(len(texts)))
    for i, j in combinations(range(len(shingles)), 2):
        if groups[i] != groups[j] and 100 * len(shingles[i] & shingles[j]) >= 85 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    result = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(map(" ".join, texts))), 85
    ).collect()
    assert {row.doc_id: row.component_id for row in result} == dict(enumerate(groups))
    assert 100 < len(set(groups)) < 400


def test_handles_edge_case_documents(spark):
    words = random_text(1, 24).split()
    long_text = random_text(2, 200_000)
    cases = [
        ((1, " ".join(words)), (20, 1, True)),
        ((2, "\n".join(words[:21]).upper()), (17, 1, False)),
        ((3, " ".join(words[4:])), (16, 3, True)),
        ((None, " ".join(words)), (20, 1, False)),
        ((None, "alone"), (1, None, True)),
        *[((4, "Few words"), (1, 4, True))] * 2,
        ((5, "few  words"), (1, 4, False)),
        ((6, "É"), (1, 6, True)),
        ((7, "é"), (1, 7, True)),
        ((8, None), (0, 8, True)),
        ((9, ""), (0, 9, True)),
        ((10, ""), (0, 10, True)),
        ((11, long_text), (199_996, 2, False)),
        ((2, f"{long_text} more"), (199_997, 2, True)),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [row for row, _ in cases]), "node", "kept"
    )
    groups_df = find_near_duplicate_groups(docs_df, 85).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    assert sort_rows(groups_df.collect()) == sort_rows(
        (row[0], *expected) for row, expected in cases
    )
