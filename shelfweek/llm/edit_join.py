"""An exact edit-distance self-join of lines, using only native Spark expressions.

Based on Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011). Each line is split
into ``max_edits + 1`` segments, so a near-duplicate keeps at least one segment intact and close to its
original position. Lines that share a segment form a block, and lines are only compared within a block.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    call_function,
    ceil,
    col,
    concat,
    count,
    explode,
    get,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from shelfweek.functions.text import common_affix_lengths, strip_common_affixes
from shelfweek.llm.expressions import bind
from shelfweek.llm.staging import get_shuffle_partitions
from shelfweek.sources.scratch import materialize

# Short lines are indexed by exact length. Longer lengths are bucketed, so most lines probe only one index.
SHORT_CHARS, LENGTHS_PER_INDEX = 32, 8
LARGE_BLOCK_LINES = 64
LINES_PER_SALT = 256


def segment_keys(
    text: Column, length: Column, max_edits: int, *scope: Column
) -> Column:
    """Return a line's blocking keys: the hashes of its ``max_edits + 1`` segments, then of its probe substrings.

    A line probes the buckets for its own length and for lengths up to ``max_edits`` shorter. Some intact
    segment ``i`` has at most ``i`` edits before it and ``max_edits - i`` after it, so segments are anchored
    to the nearer end of the line and only probed at shifts up to the smaller of those bounds.
    """
    segments = range(max_edits + 1)
    max_shift = [min(segment, max_edits - segment) for segment in segments]
    probes = [
        (segment, shift)
        for segment in segments
        for shift in range(-max_shift[segment], max_shift[segment] + 1)
    ]
    probes.sort(key=lambda probe: probe[1] != 0)

    def hash_segment(bucket: Column, segment: int, shift: int) -> Column:
        start, stop = (
            (bucket * boundary / len(segments)).cast("int")
            for boundary in (segment, segment + 1)
        )
        offset = start if 2 * segment <= max_edits else start + length - bucket
        return xxhash64(
            *scope, bucket, lit(segment), substr(text, offset + shift + 1, stop - start)
        )

    buckets = [
        _length_bucket(greatest(length - length_diff, lit(0)))
        for length_diff in segments
    ]
    keys = [
        array(*[hash_segment(bucket, *probe) for probe in probes]) for bucket in buckets
    ]
    extra_keys = [
        when(buckets[n] != buckets[n - 1], keys[n]).otherwise(array())
        for n in segments[1:]
    ]
    return array_distinct(concat(keys[0], *extra_keys))


def _length_bucket(length: Column) -> Column:
    return when(length < SHORT_CHARS, length).otherwise(
        length - length % LENGTHS_PER_INDEX
    )


def build_candidate_blocks(lines: DataFrame, max_edits: int) -> DataFrame:
    """Explode ``keys`` into rows with ``block`` and ``block_size``, keeping only segments shared by multiple lines."""
    entries = lines.select("*", posexplode("keys").alias("probe", "block")).drop("keys")
    blocks = entries.groupBy("block").agg(
        count("*").alias("block_size"), F.min("probe").alias("probe")
    )
    candidate_blocks = blocks.filter(
        (col("block_size") > 1) & (col("probe") <= max_edits)
    )
    return entries.drop("probe").join(
        materialize(candidate_blocks.drop("probe")), "block"
    )


def find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` of an earlier line in its block, once per matching block.

    ``candidates`` has the columns ``block``, ``block_size``, ``place``, ``line`` and ``signature``. The semi-join
    avoids materializing pairs and stops at each line's first verified match. Large blocks are salted
    to spread their comparisons across tasks.
    """
    is_large = col("block_size") > LARGE_BLOCK_LINES
    candidates = candidates.filter(~is_large).unionByName(
        _split_blocks(candidates.filter(is_large), max_edits)
    )
    candidates = materialize(candidates.withColumn("length", F.length("line")))

    num_salts = least(
        ceil(col("block_size") / LINES_PER_SALT),
        lit(get_shuffle_partitions(candidates)),
    )
    later = candidates.withColumn("lane", pmod(xxhash64("place"), num_salts)).alias(
        "later"
    )
    earlier = candidates.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    ).alias("earlier")
    join_condition = (
        (col("later.block") == col("earlier.block"))
        & (col("later.lane") == col("earlier.lane"))
        & (F.abs(col("later.length") - col("earlier.length")) <= max_edits)
        & (
            bit_count(col("later.signature").bitwiseXOR(col("earlier.signature")))
            <= 4 * max_edits
        )
        & (col("later.place") > col("earlier.place"))
        & is_within_edit_distance(col("later.line"), col("earlier.line"), max_edits)
    )
    return later.join(earlier, join_condition, "left_semi").select("place")


def _split_blocks(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Strip each block's common prefix and suffix, then re-block its lines on segments of the remaining text.

    This preserves edit distances and separates templated lines by their variable part.
    """
    line = col("line")
    affix_lengths = candidates.groupBy("block").agg(
        common_affix_lengths(line).alias("ends")
    )
    stripped = candidates.join(affix_lengths, "block").withColumn(
        "line", strip_common_affixes(line, col("ends"))
    )
    keys = segment_keys(line, F.length(line), max_edits, col("block"))
    return build_candidate_blocks(
        materialize(stripped.select("place", "line", "signature", keys.alias("keys"))),
        max_edits,
    )


def bigram_signature(text: Column) -> Column:
    """Build a 64-bit signature by flipping one bit per character bigram. An edit changes at most four bigrams."""

    def compute_signature(chars: Column) -> Column:
        hashes = transform(chars, lambda char, i: F.hash(get(chars, i - 1), char))
        one = lit(1).cast("long")
        return aggregate(
            hashes,
            one,
            lambda acc, bit: acc.bitwiseXOR(call_function("shiftleft", one, bit)),
        )

    return bind(split(text, ""), compute_signature)


def is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits`` (supported up to 31).

    Uses the Wu-Manber bit-parallel automaton, restricted to the band of reachable diagonals. After each
    character of ``left``, bit ``max_edits + d`` of state word ``e`` is set if the prefix read so far is within
    ``e`` edits of the prefix of ``right`` that is ``d`` characters longer.
    """
    diagonals = range(-max_edits, max_edits + 1)

    def match_mask(char: Column, i: Column, chars: Column) -> Column:
        bits = [
            when(char == get(chars, i + d), 1 << (max_edits + d)).otherwise(0)
            for d in diagonals
        ]
        return reduce(operator.add, bits)

    def advance_state(state: Column, mask: Column) -> Column:
        words = [state[0].bitwiseAND(mask)]
        for edits in range(1, max_edits + 1):
            substituted = state[edits - 1]
            deleted = shiftright(state[edits - 1], 1)
            inserted = shiftleft(words[-1], 1)
            words.append(
                state[edits]
                .bitwiseAND(mask)
                .bitwiseOR(substituted)
                .bitwiseOR(deleted)
                .bitwiseOR(inserted)
            )
        return array(*words)

    # Prepend a sentinel to avoid splitting an empty string. A common prefix does not affect the distance.
    left_chars, right_chars = (
        split(concat(lit("^"), text), "") for text in (left, right)
    )
    masks = bind(
        right_chars,
        lambda chars: transform(left_chars, lambda char, i: match_mask(char, i, chars)),
    )
    init_state = array(
        *[
            lit((2 ** (edits + 1) - 1) << max_edits).cast("long")
            for edits in range(max_edits + 1)
        ]
    )
    last_diagonal = F.length(right) - F.length(left)
    is_accepted = (
        getbit(
            aggregate(masks, init_state, advance_state)[max_edits],
            last_diagonal + max_edits,
        )
        == 1
    )
    return when(F.abs(last_diagonal) <= max_edits, is_accepted).otherwise(False)
