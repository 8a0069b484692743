import random
from collections import Counter
from itertools import groupby

import pytest

from shelfweek.llm.substring_dedup import FAN_OUT, remove_repeated_passages
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    sort_rows,
    add_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.parametrize(
    "fan_out", [FAN_OUT, 16, 3], ids=["direct", "few relays", "many relays"]
)


def test_removed_spans_match_brute_force_maximal_spans(spark, fan_out):
    rng, width = random.Random(0), 4
    texts = [
        rng.choices(
            ["a", "A", "b", "é", "😀", "long-enough-for-two-parts", "c", "d", "e"],
            k=size,
        )
        for size in range(80)
    ]
    ngram_counts = Counter(
        tuple(words[i : i + width])
        for words in texts
        for i in range(len(words) - width + 1)
    )
    rows = [
        (doc_id, "".join(word + rng.choice([" ", "\n", "\t "]) for word in words))
        for doc_id, words in enumerate(texts)
    ]

    result = remove_repeated_passages(
        make_documents_df(spark, rows), width, fan_out
    ).collect()
    for row in result:
        words = texts[row.doc_id]
        starts = [
            i
            for i in range(len(words))
            if ngram_counts[tuple(words[i : i + width])] > 1
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        assert [tuple(span) for span in row.removed_spans] == [
            (run[0], run[-1] + 1) for run in runs
        ]
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
    assert len(result) == len(rows)


def test_handles_edge_case_documents(spark, fan_out):
    passage = random_text(1, 35)
    short_passage = random_text(2, 34)
    intra_doc_repeat = random_text(3, 40)
    duplicate_text = random_text(4, 50)
    long_text = random_text(5, 800_000)
    cases = [
        (
            (1, f"Before\n{passage}\n\nafter {short_passage}"),
            (f"Before\nafter {short_passage}", 35),
        ),
        (
            (1, f"{short_passage} apart {long_text} {passage}"),
            (f"{short_passage} apart {long_text} ", 35),
        ),
        ((None, f"{intra_doc_repeat} between {intra_doc_repeat}"), ("between ", 80)),
        *[((2, duplicate_text), ("", 50))] * 2,
        ((3, "same " * 36), ("", 36)),
        ((4, "once " * 35), ("once " * 35, 0)),
        ((5, None), (None, 0)),
        ((6, ""), ("", 0)),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [row for row, _ in cases]), "spans", "n_removed"
    )
    deduped_df = remove_repeated_passages(docs_df, fan_out=fan_out).select(
        "doc_id", "text", "n_removed", "spans"
    )
    assert sort_rows(deduped_df.collect()) == sort_rows(
        (row[0], *expected, "mine") for row, expected in cases
    )
