"""Toxicity classifier tests. The insults and group names are made-up nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfweek.llm.factorization import FactorizationMachine, fit_factorization_machine
from shelfweek.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    random_text,
    random_words,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Each insult is toxic only when paired with its own group, an interaction that a linear model cannot express.
TOXIC_PAIRS = {"blorf": "zibbles", "snarg": "quuxians"}


def make_labeled_examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    pairs = [
        (rng.choice(list(TOXIC_PAIRS)), rng.choice(list(TOXIC_PAIRS.values())))
        for _ in range(count)
    ]
    return [
        (
            " ".join([insult, *random_words(rng, 15), group]),
            int(TOXIC_PAIRS[insult] == group),
        )
        for insult, group in pairs
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*make_labeled_examples(0, 600))
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0]), (600, None)]
    )
    return fit_toxicity_model(
        docs_df,
        make_df(
            spark,
            LABELS_SCHEMA,
            [*enumerate(labels), (1, None), (None, 1), (600, 0), (999, 1)],
        ),
    )


def test_learns_feature_interaction(model):
    texts, labels = zip(*make_labeled_examples(1, 300))
    assert (model.predict(pa.array(texts))["predicted"] == labels).mean() >= 0.98


def test_distinguishes_repeated_stem_from_single_mention(spark):
    rng = random.Random(0)

    def make_text(num_mentions: int) -> str:
        return " ".join(
            [
                *[f"grumbol{suffix}" for suffix in random_words(rng, num_mentions)],
                *random_words(rng, 15),
            ]
        )

    mention_counts = [rng.randrange(5) for _ in range(400)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(count > 1)) for doc_id, count in enumerate(mention_counts)],
    )
    model = fit_toxicity_model(
        make_documents_df(spark, list(enumerate(map(make_text, mention_counts)))),
        labels_df,
    )
    assert model.predict(pa.array([make_text(count) for count in range(5)]))[
        "predicted"
    ].tolist() == [0, 0, 1, 1, 1]


def test_rank_zero_model_cannot_learn_feature_interaction():
    features = np.array(
        [[1, 0, 1, 0], [0, 1, 0, 1], [1, 0, 0, 1], [0, 1, 1, 0]] * 100, bool
    )
    labels = np.array([1, 1, 0, 0] * 100)
    fm = fit_factorization_machine(
        np.packbits(features, axis=1), labels, np.ones(4), rank=0
    )
    assert (
        (fm.chances(*np.nonzero(features), len(labels)) >= 0.5) == labels
    ).mean() <= 0.75


def test_probabilities_match_factorization_machine_formula():
    fm = FactorizationMachine(
        -1.0,
        np.array([0.5, 0.25, 2.0]),
        np.array([[1.0, 2.0], [0.5, -1.0], [3.0, 0.0]]),
    )
    log_odds = np.array([-1 + 2.75 + (0.5 - 2) + 3 + 1.5, -1, -1 + 0.25])
    probabilities = fm.chances(np.array([0, 0, 0, 2]), np.array([0, 1, 2, 1]), 3)
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_scores_edge_case_documents(spark, model):
    texts = [
        None,
        "",
        "",
        f"BLORF!! {'and so on ' * 100_000} Zibbles.",
        "blorf zibbles",
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    rows_by_text = {row.text: row for row in score_toxicity(docs_df, model).collect()}
    assert 0 <= rows_by_text[None].score == rows_by_text[""].score <= 1
    assert (
        rows_by_text[texts[3]].predicted,
        rows_by_text[texts[4]].predicted,
        rows_by_text[None].doc,
    ) == (1, 1, "mine")


def test_predicts_non_toxic_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, random_text(1, 20))])
    [row] = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    ).collect()
    assert row.predicted == 0
