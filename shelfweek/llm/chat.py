"""Format conversations for training using only native Spark expressions.

Consecutive turns with the same role are merged into one block::

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>

Every control token starts with ``<|``. In a role or text, this is escaped by inserting a backslash between the
two characters (in addition to any already there), so message content cannot end a turn or inject a new one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfweek.llm.expressions import bind
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.ordering import add_running_totals
from shelfweek.sources.scratch import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LINE_FEED_IN_ROLE = "<|lf|>"

# Each fold step copies the accumulator, so a single fold over a whole conversation would take quadratic time.
TURNS_PER_FOLD = 32
TURNS_PER_PART = 4096

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_SEGMENTS_TYPE = "array<struct<text: string, trained: boolean>>"


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and ``part``.

    ``formatted`` is the training text. ``segments`` is the same text split into segments to tokenize separately,
    and ``loss_mask`` is true for the segments that hold message text from ``trained_role``.

    A conversation with more than ``turns_per_part`` turns is split into ``n_parts`` parts, numbered from 0. Each
    is formatted as a self-contained text in a separate task, and concatenated in order they parse as the whole
    conversation. Pass ``None`` to skip counting turns when every conversation is known to fit in one task.

    A null role or text is treated as empty. Rows are sorted by ``turn`` with nulls last, then by role and text.
    Duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select(
        "conv_id", col("turn").isNull().alias("unnumbered"), "turn", role, text
    )
    turns_with_parts = (
        _split_into_parts(turns, turns_per_part)
        if turns_per_part
        else _assign_single_part(turns)
    )

    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS, "copies")))
    expanded_turns = flatten(
        transform(sorted_turns, lambda turn: array_repeat(turn, turn["copies"]))
    )
    segments = bind(
        expanded_turns,
        lambda conversation: _merge_turns_into_segments(conversation, trained_role),
    )
    texts = col("pieces.text")
    mask = col("pieces.trained")
    return (
        turns_with_parts.groupBy("conv_id", "part", "n_parts")
        .agg(segments.alias("pieces"))
        .withColumns(
            {"formatted": array_join(texts, ""), "segments": texts, "loss_mask": mask}
        )
        .drop("pieces")
    )


def _assign_single_part(turns: DataFrame) -> DataFrame:
    return turns.withColumns(
        {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long"), "copies": lit(1)}
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``, ``n_parts`` and ``copies`` (a row's count in that part). Only long conversations are range-sorted.

    Parts are assigned by turn rank, so their size stays bounded even if turn numbers have duplicates, nulls or gaps.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    keyed = turns.withColumn("conversation", struct("conv_id"))
    long_convs = materialize(
        keyed.groupBy("conversation").count().filter(col("count") > turns_per_part)
    )
    short_conv_turns, long_conv_turns = (
        join_lookup(keyed, long_convs, ["conversation"], how).drop("conversation")
        for how in ("left_anti", "left_semi")
    )
    distinct_turns = long_conv_turns.groupBy(*turns.columns).count()
    ranked = add_running_totals(
        distinct_turns, {"stop": col("count")}, _TURN_SORT_COLUMNS, ["conv_id"]
    )

    start = col("stop") - col("count")
    stop = col("stop")
    part_start = col("part") * turns_per_part
    parts = sequence(floor(start / turns_per_part), floor((stop - 1) / turns_per_part))
    copies = least(stop, part_start + turns_per_part) - greatest(start, part_start)
    multipart_turns = ranked.withColumn("part", explode(parts)).select(
        *turns.columns,
        "part",
        ceil(col("stop_overall") / turns_per_part).alias("n_parts"),
        copies.cast("int").alias("copies"),
    )
    return _assign_single_part(short_conv_turns).unionByName(multipart_turns)


def _merge_turns_into_segments(turns: Column, trained_role: str) -> Column:
    """Fold sorted turns into text segments, starting a new block whenever the role changes."""

    def add_turn(acc: Column, turn: Column) -> Column:
        role, prev_role = turn["role"], acc["role"]
        header = concat(
            lit(START),
            replace(escape(role), lit("\n"), lit(LINE_FEED_IN_ROLE)),
            lit("\n"),
        )
        new_block = when(prev_role.isNull(), header).otherwise(concat(lit(END), header))
        prefix = when(role == prev_role, SEPARATOR).otherwise(new_block)
        new_segments = array(
            _make_segment(prefix, False),
            _make_segment(escape(turn["text"]), role == trained_role),
        )
        return struct(
            role.alias("role"), concat(acc["pieces"], new_segments).alias("pieces")
        )

    def fold_chunk(start: Column) -> Column:
        init = struct(
            get(turns, start - 1)["role"].alias("role"),
            array().cast(_SEGMENTS_TYPE).alias("pieces"),
        )
        return aggregate(F.slice(turns, start + 1, TURNS_PER_FOLD), init, add_turn)[
            "pieces"
        ]

    chunk_starts = sequence(lit(0), size(turns) - 1, lit(TURNS_PER_FOLD))
    return array_append(
        flatten(transform(chunk_starts, fold_chunk)), _make_segment(END, False)
    )


def _make_segment(text: Column | str, trained: Column | bool) -> Column:
    return struct(lit(text).alias("text"), lit(trained).alias("trained"))


def escape(text: Column) -> Column:
    """Escape control tokens in a string column."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turn structs with ``role`` and ``text``."""

    def parse_block(block: Column) -> Column:
        def build_turns(parts: Column) -> Column:
            role = unescape(replace(parts[0], lit(LINE_FEED_IN_ROLE), lit("\n"))).alias(
                "role"
            )
            return transform(
                split(parts[1], rf"\Q{SEPARATOR}\E"),
                lambda text: struct(role, unescape(text).alias("text")),
            )

        return bind(split(block, "\n", 2), build_turns)

    blocks = regexp_extract_all(formatted, lit(rf"(?s)\Q{START}\E(.*?)\Q{END}\E"), 1)
    return flatten(transform(blocks, parse_block))


def extract_trained_text(segments: Column, loss_mask: Column) -> Column:
    """Unescape the segments where the loss mask is true and concatenate them without a separator."""
    return array_join(
        zip_with(
            segments, loss_mask, lambda text, trained: when(trained, unescape(text))
        ),
        "",
    )
