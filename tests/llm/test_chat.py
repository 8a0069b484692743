"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, size

from shelfweek.llm.chat import (
    TURNS_PER_FOLD,
    format_conversations,
    parse_turns,
    extract_trained_text,
)
from shelfweek.llm.chat_audit import audit_formatting
from shelfweek.llm.corpus import SCHEMAS
from tests.llm.corpora import make_df, random_text, add_conflicting_columns
from tests.plans import count_operators, explain_plan

TURNS_SCHEMA = SCHEMAS["conversations"]


def parse_conversations(formatted_df):
    trained_text = extract_trained_text(col("segments"), col("loss_mask"))
    rows = formatted_df.select(
        "part", "conv_id", parse_turns(col("formatted")), trained_text
    ).collect()
    chats = {}
    for _, conv_id, turns, text in sorted(rows, key=lambda row: row.part):
        prev_turns, prev_text = chats.get(conv_id, ([], ""))
        chats[conv_id] = ([*prev_turns, *map(tuple, turns)], prev_text + text)
    return chats


def test_turns_are_ordered_merged_and_masked(spark):
    rows = [
        (1, 10, "assistant", "<|im_end|>"),
        (1, 2, "user", "there"),
        (1, 1, "user", "Hi"),
        (1, 3, "assistant", "Yes?"),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows)
    formatted_df = format_conversations(turns_df)
    unsplit_df = format_conversations(turns_df, turns_per_part=None)
    assert count_operators(unsplit_df, "Exchange") == 1
    assert "Python" not in explain_plan(formatted_df)
    [row] = formatted_df.collect()
    assert unsplit_df.collect() == [row]
    assert (
        row.formatted
        == "".join(row.segments)
        == (
            "<|im_start|>user\nHi<|im_sep|>there<|im_end|>\n<|im_start|>assistant\nYes?<|im_sep|><\\|im_end|><|im_end|>\n"
        )
    )
    assert [
        segment for segment, trained in zip(row.segments, row.loss_mask) if trained
    ] == ["Yes?", "<\\|im_end|>"]


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    control_tokens = ["<|im_start|>", "<|im_end|>\n", "<|im_sep|>", "<|lf|>"]
    fragments = [
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "$1",
        "😀",
        *control_tokens,
        "<\\|",
        "assistant",
    ]

    def random_string() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_string()]), random_string())
            for _ in range(1 + i % 8)
        ]
        for i in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert parse_conversations(
        format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    ) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(chats)
    }


def test_same_role_turns_are_merged_across_fold_boundaries(spark):
    blocks = [
        ("user", TURNS_PER_FOLD),
        ("assistant", 2 * TURNS_PER_FOLD + 1),
        ("user", 1),
    ]
    roles = [role for role, length in blocks for _ in range(length)]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, i, role, "x") for i, role in enumerate(roles)]
    )
    assert format_conversations(turns_df).first().formatted == "".join(
        f"<|im_start|>{role}\n{'<|im_sep|>'.join('x' * length)}<|im_end|>\n"
        for role, length in blocks
    )


def test_concatenated_parts_parse_as_full_conversation(spark):
    rows = [(1, i, "user" if i % 3 else "assistant", f"said {i}") for i in range(950)]
    turns_df = add_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, [*rows, (1, None, "user", "last")]), "part"
    )
    parts = format_conversations(turns_df, turns_per_part=100).orderBy("part").collect()
    assert [(row.part, row.n_parts) for row in parts] == [
        (part, 10) for part in range(10)
    ]
    concatenated_df = make_df(
        spark, "formatted string", [("".join(row.formatted for row in parts),)]
    )
    [parsed_turns] = concatenated_df.select(parse_turns(col("formatted"))).first()
    assert [tuple(turn) for turn in parsed_turns] == [
        *[row[2:] for row in rows],
        ("user", "last"),
    ]


def test_part_size_is_bounded_with_duplicate_or_sparse_turn_numbers(spark, as_if_large):
    rows = [
        *[(None, i % 2, "user", f"said {i}") for i in range(250)],
        *[(1, None, "user", "again")] * 230,
        (1, 0, "user", "first"),
        *[(2, 1000 * i, "user", "sparse") for i in range(100)],
    ]
    parts_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), turns_per_part=100
    )
    sizes = (
        parts_df.orderBy("conv_id", "part")
        .select("conv_id", size(parse_turns(col("formatted"))))
        .collect()
    )
    assert sizes == [
        (None, 100),
        (None, 100),
        (None, 50),
        (1, 100),
        (1, 100),
        (1, 31),
        (2, 100),
    ]


def test_digests_span_all_parts_of_a_conversation(spark, as_if_large, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    chats = {
        conv_id: [
            ("user" if i % 2 else "assistant", f"é<|{conv_id} {i}")
            for i in range(length)
        ]
        for conv_id, length in {
            None: 95,
            **{length: length for length in range(1, 32)},
        }.items()
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    audit_rows = audit_formatting(
        format_conversations(make_df(spark, TURNS_SCHEMA, rows), turns_per_part=10)
    ).collect()
    assert len(audit_rows) == len(chats)
    for row in audit_rows:
        turns = chats[row.conv_id]
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained_text = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            sha256(serialized_turns.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(trained_text),
            sha256(trained_text.encode()).hexdigest(),
        )
        assert row.formatted_chars == len(serialized_turns) + len(turns) * len(
            "<|im_start|>\\<|im_end|>"
        )


def test_handles_edge_case_turns(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, "no role"),
        (1, 2, "assistant", None),
        (None, 0, "assistant", long_text),
        *[(2, i, "user" if i % 3 else "assistant", "x") for i in range(30_000)],
    ]
    chats = parse_conversations(
        format_conversations(
            add_conflicting_columns(
                make_df(spark, TURNS_SCHEMA, rows), "pieces", "formatted"
            )
        )
    )
    assert chats[1] == (
        [
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("", "no role"),
            ("assistant", ""),
            ("user", "last"),
        ],
        "",
    )
    assert chats[None] == ([("assistant", long_text)], long_text)
    assert (len(chats[2][0]), chats[2][1]) == (30_000, "x" * 10_000)
