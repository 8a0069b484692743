import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfweek.llm.curriculum import plan_curriculum, build_ramp_schedules
from tests.llm.corpora import make_df, sort_rows, add_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def test_caps_targets_and_redistributes_excess_iteratively(spark):
    # Sorted by code point with nulls last, the weights are B 1, a 2, b 3, é 1, null 2. Source b is capped
    # immediately; source a only hits its cap after receiving its share of b's excess.
    sizes = {"B": 4000, "a": 700, "b": 100, "é": 3000, None: 1200}
    targets = {"B": 1650, "a": 2100, "b": 300, "é": 1650, None: 3300}
    sources = [source for source, size in sizes.items() for _ in range(size // 20)]
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        [(doc_id, "word " * 20, source) for doc_id, source in enumerate(sources)],
    )
    usage = plan_curriculum(docs_df, build_ramp_schedules(docs_df)).usage().collect()

    sampled_words = Counter()
    for row in usage:
        source = sources[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            20,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(row.copies - targets[source] / sizes[source]) < 1
        sampled_words[source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 10 for source in sizes)
    assert sort_rows(
        plan_curriculum(docs_df.repartition(5), build_ramp_schedules(docs_df))
        .usage()
        .collect()
    ) == sort_rows(usage)


def test_training_order_follows_schedules(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "word " * rng.randint(1, 9), "early" if doc_id % 2 else "late")
        for doc_id in range(4000)
    ]
    schedules_df = make_df(
        spark, SCHEDULES_SCHEMA, [("early", [1, 1, 0, 0]), ("late", [0, 0, 1, 1])]
    )
    ordered_rows = (
        plan_curriculum(make_df(spark, DOCS_SCHEMA, rows), schedules_df)
        .in_training_order()
        .collect()
    )

    total_words = sum(len(row.text.split()) for row in ordered_rows)
    seen_words = 0
    late_words = 0
    for row in ordered_rows:
        size = len(row.text.split())
        assert row.position == pytest.approx(seen_words + size / 2, abs=10)
        seen_words = seen_words + size
        late_words = late_words + size * (row.source == "late")
        schedule_pos = 3 * seen_words / total_words
        late_weight_integral = min(max(schedule_pos - 1, 0), 1) ** 2 / 2 + max(
            schedule_pos - 2, 0
        )
        assert late_words == pytest.approx(
            late_weight_integral * total_words / 3, abs=15
        )


def test_source_meets_target_despite_large_document(spark):
    sizes = [400, *[10] * 60]
    rows = [
        (100 * source + i, "word " * size, str(source))
        for source in range(10)
        for i, size in enumerate(sizes)
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    deviation_by_source = Counter()
    for row in (
        plan_curriculum(docs_df, build_ramp_schedules(docs_df, weights=(1, 2)))
        .usage()
        .collect()
    ):
        deviation_by_source[row.doc_id // 100] += row.taken - row.target / len(sizes)
    assert max(map(abs, deviation_by_source.values())) <= 5


def test_handles_edge_case_documents(spark):
    rows = [
        *[(1, "two words", "a")] * 2,
        (1, "two words", None),
        (None, "word " * 100_000, "long"),
        (2, None, "a"),
        (3, " ", "blank"),
        (4, "no schedule", "other"),
    ]
    schedules_df = make_df(
        spark,
        SCHEDULES_SCHEMA,
        [(source, [1, 1]) for source in ("a", None, "long", "blank", "absent")],
    )
    plan = plan_curriculum(
        add_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, rows), "position", "origin"
        ),
        schedules_df,
    )
    assert sort_rows(
        plan.usage()
        .select("doc_id", "size", "source_size", "target", "taken")
        .collect()
    ) == sort_rows(
        [
            *[(1, 2, 4, 12.0, 6)] * 2,
            (1, 2, 2, 6.0, 6),
            (None, 100_000, 100_000, 99_990.0, 100_000),
            (2, 0, 4, 12.0, 0),
            (3, 0, 0, 0.0, 0),
            (4, 2, 2, 0.0, 0),
        ]
    )
    sampled_rows = (
        plan.in_training_order()
        .filter(col("position") > 0)
        .select("source", "origin")
        .collect()
    )
    assert Counter(map(tuple, sampled_rows)) == {
        ("a", "mine"): 6,
        (None, "mine"): 3,
        ("long", "mine"): 1,
    }


@pytest.mark.parametrize(
    "schedules",
    [
        [("a", [1, -1])],
        [("a", [1, None])],
        [("a", [1, 1])] * 2,
        [("a", [1, 1]), ("b", [1, 1, 1])],
    ],
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="each source needs one schedule"):
        plan_curriculum(
            make_df(spark, DOCS_SCHEMA, []), make_df(spark, SCHEDULES_SCHEMA, schedules)
        )
