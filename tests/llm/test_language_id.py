import random

import numpy as np
import pyarrow as pa
import pytest

from shelfweek.llm.language_id import (
    LanguageFilters,
    hash_char_ngrams,
    fit_language_filters,
    identify_languages,
)
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    random_text,
    random_words,
    sort_rows,
    add_conflicting_columns,
)

EXAMPLES_SCHEMA = "lang string, text string"


def test_coverage_corrects_for_false_positives():
    text = pa.array([random_text(0, 20_000)])
    text_hashes = np.concatenate([hashes for hashes, _ in hash_char_ngrams(text)])
    random_hashes = np.random.default_rng(0).integers(
        2**64, size=(20, 100_000), dtype=np.uint64
    )
    filters = LanguageFilters(
        {
            "own": np.unique(text_hashes),
            **{f"other{i}": hashes for i, hashes in enumerate(random_hashes)},
        }
    )
    [coverage], _ = filters.coverage(text)
    assert coverage[0] == pytest.approx(1)
    assert coverage[1:].mean() < 0.01 < filters.false_positive_rates[1:].min() / 2


def test_handles_more_than_eight_languages_and_edge_case_texts(spark):
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyzαβγδεжзиклм"
    alphabets = {f"lang{i}": letters[3 * i : 3 * i + 5] for i in range(11)}

    def sample_text(lang: str, n_words: int) -> str:
        return " ".join(random_words(rng, n_words, alphabets[lang]))

    examples = [(lang, sample_text(lang, 300)) for lang in alphabets for _ in range(5)]
    examples += [
        ("lang3", sample_text("lang3", 300)),
        (None, sample_text("lang0", 300)),
        ("lang1", None),
        ("digits", "123"),
    ]
    filters = fit_language_filters(
        add_conflicting_columns(make_df(spark, EXAMPLES_SCHEMA, examples), "texts")
    )

    cases = [(sample_text(lang, 20).upper(), lang) for lang in alphabets]
    cases += [(f"{sample_text('lang2', 500)} {sample_text('lang9', 200_000)}", "lang9")]
    cases += [
        (None, "und"),
        ("", "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        ("日本語", "lang3"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(None, text) for text, _ in cases]), "score"
    )
    rows = identify_languages(docs_df, filters).collect()
    assert sort_rows((row.text, row.lang_pred) for row in rows) == sort_rows(cases)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 <= row.score <= 1
        for row in rows
    )


def test_language_is_undetermined_without_training_examples(spark):
    [row] = identify_languages(
        make_documents_df(spark, [(1, "some words")]), LanguageFilters({})
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
