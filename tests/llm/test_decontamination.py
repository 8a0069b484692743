import random

import pyarrow as pa
import pytest

from shelfweek.llm.decontamination import ItemIndex, flag_contamination
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    random_text,
    random_words,
    get_shingles,
    sort_rows,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_index_search_matches_brute_force(percent):
    rng = random.Random(percent)
    items = [
        random_words(rng, size)
        for size in (5, 6, 9, 14, 20, 21, 37, 60, 300)
        for _ in range(4)
    ]
    texts = []
    for _ in range(300):
        filler_words, item = random_words(rng, rng.choice([0, 10, 200, 5000])), list(
            rng.choice(items)
        )
        for _ in range(rng.randrange(3)):
            item[rng.randrange(len(item))] = "changed"
        split_idx = rng.choice([0, len(item) // 2])
        texts.append(
            item[:split_idx] + filler_words + item[split_idx:] + random_words(rng, 7)
        )

    expected = set()
    item_shingle_sets = [get_shingles(item) for item in items]
    for doc_idx, doc_shingles in enumerate(map(get_shingles, texts)):
        for item_id, item in enumerate(item_shingle_sets):
            if 100 * len(item & doc_shingles) >= percent * len(item):
                expected.add((doc_idx, item_id, len(item & doc_shingles) / len(item)))
    index = ItemIndex(
        pa.table({"item_id": range(len(items)), "text": map(" ".join, items)}),
        percent,
        5,
    )
    assert set(index.matches(pa.array(map(" ".join, texts)))) == expected
    assert len(expected) > 30


def test_handles_edge_case_documents_and_items_across_shards(spark):
    question = random_text(1, 14)
    other_question = random_text(2, 40)
    null_id_text = random_text(3, 20)
    items = [
        (1, question),
        (1, question),
        (2, other_question),
        (None, null_id_text),
        (4, None),
        (5, ""),
        (6, "far too short"),
    ]
    rows = [
        (
            1,
            f"{random_text(4, 100_000)} {question.upper()}!! {random_text(5, 100_000)}",
        ),
        (2, f"{other_question}\n{question}"),
        (2, f"{other_question}\n{question}"),
        (2, "a clean text under the same ID"),
        (3, " ".join(question.split()[:12])),
        (4, " ".join(question.split()[:11])),
        (None, null_id_text),
        (5, "far too short"),
        (6, None),
        (7, ""),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "contaminated", "item_id"
    )
    flagged_df = flag_contamination(
        docs_df,
        add_conflicting_columns(make_df(spark, ITEMS_SCHEMA, items), "shard"),
        shard_bytes=12_000,
    )
    assert sort_rows(
        flagged_df.select(
            "doc_id", "contaminated", "item_ids", "containment", "item_id"
        ).collect()
    ) == sort_rows(
        (*row, "mine")
        for row in [
            (1, True, [1], 1.0),
            (2, True, [1, 2], 1.0),
            (2, True, [1, 2], 1.0),
            (3, True, [1], 0.8),
            (None, True, [], 1.0),
            *[(doc_id, False, [], 0.0) for doc_id in (2, 4, 5, 6, 7)],
        ]
    )


def test_flags_no_documents_when_items_are_empty(spark):
    flagged_df = flag_contamination(
        make_documents_df(spark, [(1, random_text(1, 30))]),
        make_df(spark, ITEMS_SCHEMA, []),
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False]
