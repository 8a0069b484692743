import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, bit_count, col, expr, length

from shelfweek.llm.edit_join import (
    bigram_signature,
    segment_keys,
    is_within_edit_distance,
)
from shelfweek.llm.line_dedup import remove_duplicate_lines
from tests.llm.corpora import (
    make_documents_df,
    edit_distance,
    make_df,
    random_text,
    sort_rows,
    add_conflicting_columns,
)
from tests.plans import explain_plan


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé😀 "
) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_check_is_exact_and_filters_have_no_false_negatives(
    spark, max_edits
):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("abé😀 ", k=rng.randrange(70))) for _ in range(1500)]
    pairs = [
        sorted([text, apply_random_edits(rng, text, rng.randrange(6))], key=len)
        for text in texts
    ]
    short, long = col("short"), col("long")
    index_keys = F.slice(
        segment_keys(short, length(short), max_edits), 1, max_edits + 1
    )
    result_df = make_df(spark, "short string, long string", pairs).select(
        "*",
        is_within_edit_distance(short, long, max_edits),
        is_within_edit_distance(long, short, max_edits),
        arrays_overlap(index_keys, segment_keys(long, length(long), max_edits)),
        bit_count(bigram_signature(short).bitwiseXOR(bigram_signature(long))),
    )
    for (
        left,
        right,
        is_match,
        is_reverse_match,
        keys_overlap,
        hamming_distance,
    ) in result_df.collect():
        assert (
            is_match == is_reverse_match == (edit_distance(left, right) <= max_edits)
        ), (left, right)
        assert not is_match or (keys_overlap and hamming_distance <= 4 * max_edits), (
            left,
            right,
        )


def test_removed_lines_match_brute_force_with_skewed_blocks(spark):
    rng = random.Random(0)
    base_line = random_text(1, 9)
    lines = [
        apply_random_edits(rng, base_line, rng.randrange(7), "xyz") for _ in range(500)
    ]
    lines += [
        f"Order number {rng.randrange(10**6)} was sent to you" for _ in range(400)
    ]
    lines += [
        apply_random_edits(rng, random_text(seed % 40, 6), rng.randrange(4), "xyz")
        for seed in range(200)
    ]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]

    lines_df = make_df(spark, "place int, line string", enumerate(lines))
    is_match = "a.line = b.line OR least(length(a.line), length(b.line)) >= 20 AND levenshtein(a.line, b.line, 2) >= 0"
    duplicates_df = lines_df.alias("a").join(
        lines_df.alias("b"), expr(f"b.place < a.place AND ({is_match})"), "left_semi"
    )
    expected = {row.place for row in duplicates_df.collect()}
    result = remove_duplicate_lines(make_documents_df(spark, rows)).collect()
    assert {
        row.doc_id + line_no for row in result for line_no in row.removed_lines
    } == expected
    assert 300 < len(expected) < 900
    for row in result:
        assert row.text == "\n".join(
            lines[i] for i in range(row.doc_id, row.doc_id + 5) if i not in expected
        )


def test_handles_edge_case_documents(spark):
    line = "This line is long enough for near copies"
    long_line = random_text(1, 30_000)
    cases = [
        ((1, f"{line}\n\n---\nYes\n{line}!"), (f"{line}\n\n---\nYes", 5, 1)),
        ((1, f"{line}\n\n---\nYes\n{line}!"), (f"{line}\n\n---\nYes", 5, 1)),
        ((2, "Yes\nYet\n\n---"), ("Yet\n\n---", 4, 1)),
        ((3, f"{line}!!!"), ("", 1, 1)),
        ((4, f"???{line}"), (f"???{line}", 1, 0)),
        ((None, f"Yet\n{long_line}x"), ("", 2, 2)),
        ((5, long_line), (long_line, 1, 0)),
        ((6, None), (None, 0, 0)),
        ((7, ""), ("", 1, 0)),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [row for row, _ in cases]), "line", "n_removed"
    )
    deduped_df = remove_duplicate_lines(docs_df)
    assert sort_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed", "line").collect()
    ) == sort_rows((row[0], *expected, "mine") for row, expected in cases)
    assert "Python" not in explain_plan(deduped_df)
