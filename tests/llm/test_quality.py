from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from shelfweek.llm.corpus import read_corpus_table
from shelfweek.llm.crf import LinearChainCRF, compute_marginals
from shelfweek.llm.quality import PRIOR_MODEL, fit_line_model, evaluate_quality
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    random_text,
    sort_rows,
    add_conflicting_columns,
)


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    label_sequences = np.array(list(product([0, 1], repeat=7)))
    transition_scores = [
        sum(model.transitions[step] for step in pairwise(labels))
        for labels in label_sequences
    ]
    scores = label_sequences @ features @ model.weights + transition_scores
    assert model.decode(features) == label_sequences[scores.argmax()].tolist()

    probabilities = np.exp(scores) / np.exp(scores).sum()
    marginals, transition_counts = compute_marginals(model, features[None])
    assert marginals[0] == pytest.approx(probabilities @ label_sequences)
    assert transition_counts[0, 1] == pytest.approx(
        probabilities @ (np.diff(label_sequences) == 1).sum(axis=1)
    )


def test_content_ratio_determines_whether_document_is_kept(spark):
    menus = [" | ".join(random_text(seed, 10).split()) for seed in range(10, 20)]
    rows = [
        (
            1,
            "\n".join(
                [menus[0], "", random_text(1, 80), "Yes.", random_text(2, 80), menus[1]]
            ),
        ),
        (2, "\n".join([random_text(1, 60), *menus])),
    ]
    article, portal = (
        evaluate_quality(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert (article.boilerplate_lines, article.base_failed, article.kept) == (
        [0, 5],
        False,
        True,
    )
    assert (portal.boilerplate_lines, portal.base_failed, portal.kept) == (
        list(range(1, 11)),
        False,
        False,
    )


def test_computes_metrics_for_edge_case_documents(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    long_text = random_text(3, 200_000)
    cases = [
        (None, (0, 0, 0, 0, True, False)),
        ("", (0, 0, 0, 0, True, False)),
        (" \n \n\t", (0, 0, 0, 0, True, False)),
        *[("a b c\na b c\n\na b c \n<é😀> #", (11, 3, 1, 9, True, False))] * 2,
        (random_text(4, 49), (49, 0, 0, 0, True, False)),
        (random_text(4, 50), (50, 0, 0, 0, False, True)),
        (half_repeated, (100, 0, 0, 50, False, True)),
        (
            half_repeated.replace(random_text(2, 50), random_text(2, 49)),
            (99, 0, 0, 50, True, False),
        ),
        (long_text, (200_000, 0, 0, 0, False, True)),
    ]
    quality_df = evaluate_quality(
        add_conflicting_columns(
            make_documents_df(spark, [(None, text) for text, _ in cases]), "kept"
        )
    )
    columns = [
        "word_chars",
        "n_words",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "size",
    ]
    assert sort_rows(quality_df.select(*columns).collect()) == sort_rows(
        (len("".join((text or "").split())), *expected, "mine")
        for text, expected in cases
    )


def test_fitted_model_is_accurate_on_held_out_documents(spark, small_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id", lit(1)) > 0
    quality_df = evaluate_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter(~is_held_out))
    )
    held_out_df = quality_df.filter(~col("base_failed")).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    keep_rate = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate[1] >= 0.98
    assert keep_rate[0] <= 0.1


def test_falls_back_to_prior_without_usable_labels_for_both_classes(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "line\n" * 40), (2, None), (None, "line\n" * 40), (3, "line\n" * 40)],
    )
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [(1, 1), (1, 0), (2, 0), (None, 0), (3, None), (9, 0)],
    )
    assert fit_line_model(docs_df, labels_df) is PRIOR_MODEL
