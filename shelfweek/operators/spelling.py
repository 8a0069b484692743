"""Fuzzy matching of names within an edit distance of one or two, without a cross join.

Names are compared only within blocks that are small on at least one side; oversized blocks are
split until that holds. To split a block, each listed name is cut into segments. An edit affects at
most one segment, so a matching name is identical outside one or two segments. Hashing the unmasked
text for each choice of masked segments gives matching names the same blocking key; unknown names
are expanded to every length and offset the edits allow. Names in one chain share most of their
text, so the blocking key covers most of the name rather than a single segment. The next split
operates on the masked text, so no candidate pair is ever dropped.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfweek.concurrency import run_concurrently
from shelfweek.functions.keys import any_of, unique_value_or_null
from shelfweek.functions.text import (
    normalize_name,
    common_affix_lengths,
    strip_common_affixes,
)
from shelfweek.operators.dimensions import STORE_NAME_KEY
from shelfweek.operators.joins import join_lookup
from shelfweek.sources.scratch import materialize
from shelfweek.sources.sizes import repartition_if_small

NUM_SEGMENTS = 8
# A block is compared pairwise if either side has at most this many names.
LARGE_BLOCK_THRESHOLD = 64
# The larger side of such a block is salted into buckets of about this size to spread it across tasks.
NAMES_PER_BUCKET = 4096

_SUB_CHAIN_KEY = ("country", "sub_chain")
_NORMALIZED_NAME_KEY = (*_SUB_CHAIN_KEY, "text")
# Hashes of the masked segments, set only for two-segment masks.
_PART_COLUMNS = ("first_part", "second_part")


class _Mask(NamedTuple):
    """One or two segments to mask, and the change in each segment's length caused by the edits."""

    first: int
    second: int
    first_growth: int = 0
    second_growth: int = 0


def suggest_store_names(raw_sales: DataFrame, listing: DataFrame) -> DataFrame:
    """For each unlisted store name in the feed, find the closest listed name in the same sub-chain.

    Only names with no match within edit distance 1 are retried at distance 2. When store names differ by little
    more than a number, each has hundreds of neighbors within two edits, and this avoids generating those pairs.
    """
    name_cols = (*_SUB_CHAIN_KEY, "store_name")
    normalized_name = normalize_name(col("store_name")).alias("text")
    feed_names = raw_sales.select(*name_cols).dropna().distinct()
    unlisted = join_lookup(
        feed_names,
        listing.select(*STORE_NAME_KEY).distinct(),
        STORE_NAME_KEY,
        "left_anti",
    )
    name_variants = (
        listing.select(*name_cols)
        .dropna()
        .distinct()
        .groupBy(*_SUB_CHAIN_KEY, normalized_name)
    )
    unknown, listed = run_concurrently(
        listing.sparkSession,
        lambda: materialize(unlisted.select("*", normalized_name)),
        lambda: materialize(
            name_variants.agg(
                F.min("store_name").alias("suggestion"), count("*").alias("tied")
            )
        ),
    )

    unknown_names = unknown.select(*_NORMALIZED_NAME_KEY).distinct()
    one_edit_matches = materialize(
        fuzzy_join(unknown_names, listed, _SUB_CHAIN_KEY, max_edits=1)
    )
    two_edit_matches = fuzzy_join(
        join_lookup(unknown_names, one_edit_matches, _NORMALIZED_NAME_KEY, "left_anti"),
        listed,
        _SUB_CHAIN_KEY,
        max_edits=2,
    )
    best_matches = (
        join_lookup(
            one_edit_matches.union(two_edit_matches),
            listed.withColumnRenamed("text", "match"),
            [*_SUB_CHAIN_KEY, "match"],
            "inner",
        )
        .groupBy(*_NORMALIZED_NAME_KEY, "edits")
        .agg(F.min("suggestion").alias("suggestion"), F.sum("tied").alias("tied"))
        .groupBy(*_NORMALIZED_NAME_KEY)
        .agg(F.min(struct("edits", "suggestion", "tied")).alias("best"))
    )
    suggestions = unknown.join(best_matches, list(_NORMALIZED_NAME_KEY), "left")
    return suggestions.select(
        *name_cols, "best.suggestion", "best.edits", "best.tied"
    ).fillna({"tied": 0})


def fuzzy_join(
    unknown: DataFrame,
    listed: DataFrame,
    within: Sequence[str],
    max_edits: int,
    crowded_block: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Join each unknown ``text`` to every listed ``match`` in its group within ``max_edits`` (1 or 2) edits."""
    unknown_masks = _build_masks(max_edits)
    listed_masks = [
        mask for mask in unknown_masks if mask.first_growth == mask.second_growth == 0
    ]
    name_cols = [*within, "text", "block", "rest"]
    initial_cols = {"block": xxhash64(*within), "rest": col("text")} | dict.fromkeys(
        _PART_COLUMNS, lit(None).cast("long")
    )
    unknown, listed = (
        df.select(*within, "text").withColumns(initial_cols) for df in (unknown, listed)
    )
    is_oversized = col("is_crowded")
    # If a name equals the whole block in one of two masked segments, masking only the other already finds its matches.
    is_redundant = any_of(
        coalesce(col(part) == col(f"common_{part}"), lit(False))
        for part in _PART_COLUMNS
    )
    match_dfs = []
    while True:
        blocks = materialize(
            _find_shared_blocks(unknown, listed, max_edits, crowded_block)
        )
        unknown = join_lookup(unknown, blocks, ["block"], "inner").filter(~is_redundant)
        listed = join_lookup(listed, blocks, ["block"], "inner")
        match_dfs.append(
            _compare_in_blocks(
                unknown.filter(~is_oversized),
                listed.filter(~is_oversized),
                within,
                max_edits,
            )
        )
        if blocks.filter(is_oversized).isEmpty():
            return reduce(DataFrame.union, match_dfs).distinct()
        oversized_dfs = [
            df.filter(is_oversized).select(*name_cols).distinct()
            for df in (unknown, listed)
        ]
        unknown, listed = run_concurrently(
            blocks.sparkSession, *[partial(materialize, df) for df in oversized_dfs]
        )
        unknown, listed = _strip_common_affixes(unknown, listed)
        unknown, listed = _apply_masks(unknown, unknown_masks), _apply_masks(
            listed, listed_masks
        )


def _strip_common_affixes(*dfs: DataFrame) -> list[DataFrame]:
    """Strip each block's common prefix and suffix, so that every segment helps distinguish its names."""
    affix_lengths = materialize(
        reduce(DataFrame.union, dfs)
        .groupBy("block")
        .agg(common_affix_lengths(col("rest")).alias("ends"))
    )
    stripped = strip_common_affixes(col("rest"), col("ends"))
    return [
        join_lookup(df, affix_lengths, ["block"], "inner")
        .withColumn("rest", stripped)
        .select(*df.columns)
        for df in dfs
    ]


def _salt_and_replicate(names: DataFrame, side: str, other_side: str) -> DataFrame:
    """Salt names into this side's buckets and replicate them across the other side's buckets."""
    salted = names.withColumn(
        f"{side}_lane", pmod(xxhash64("text"), col(f"{side}_lanes"))
    )
    return salted.withColumn(
        f"{other_side}_lane", explode(sequence(lit(0), col(f"{other_side}_lanes") - 1))
    )


def _compare_in_blocks(
    unknown: DataFrame, listed: DataFrame, within: Sequence[str], max_edits: int
) -> DataFrame:
    """Return each block's matching pairs, pruning on the short masked text before comparing full names."""
    unknown = _salt_and_replicate(unknown, "unknown", "listed")
    listed = _salt_and_replicate(listed, "listed", "unknown")
    join_keys = [*within, "block", "unknown_lane", "listed_lane"]
    candidates = listed.select(
        *join_keys, col("text").alias("match"), col("rest").alias("match_rest")
    )
    passes_prefilter = levenshtein("rest", "match_rest", max_edits) >= 0
    edit_distance = when(
        passes_prefilter, levenshtein("text", "match", max_edits)
    ).alias("edits")
    return (
        unknown.join(candidates, join_keys)
        .select(*within, "text", "match", edit_distance)
        .filter(col("edits") >= 0)
    )


def _build_masks(max_edits: int) -> list[_Mask]:
    """Return a mask for each possible placement of the edits: all in one segment, or one in each of two."""
    if max_edits not in (1, 2):
        raise ValueError("max_edits must be 1 or 2")
    segments = range(NUM_SEGMENTS)
    masks = [
        _Mask(segment, segment, delta)
        for segment in segments
        for delta in range(-max_edits, max_edits + 1)
    ]
    if max_edits == 2:
        length_deltas = list(product((-1, 0, 1), repeat=2))
        masks += [
            _Mask(*pair, *deltas)
            for pair in combinations(segments, 2)
            for deltas in length_deltas
        ]
    return masks


def _apply_masks(names: DataFrame, masks: Sequence[_Mask]) -> DataFrame:
    """Explode to one row per mask, hashing the unmasked text into ``block`` and keeping the masked text as ``rest``."""
    first, second, first_growth, second_growth = map(col, _Mask._fields)
    rest, length = col("rest"), col("length")
    listed_length = length - first_growth - second_growth

    def get_segment_offset(segment: Column) -> Column:
        return floor(listed_length * segment / NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return rest.substr(start + 1, end - start)

    head_end = get_segment_offset(first)
    middle_start = get_segment_offset(first + 1) + first_growth
    middle_end = greatest(middle_start, get_segment_offset(second) + first_growth)
    tail_start = get_segment_offset(second + 1) + first_growth + second_growth
    unmasked_parts = [
        slice_text(lit(0), head_end),
        slice_text(middle_start, middle_end),
        slice_text(tail_start, length),
    ]
    masked_parts = [
        slice_text(head_end, middle_start),
        slice_text(middle_end, tail_start),
    ]
    block_cols = {
        "block": xxhash64("block", listed_length, first, second, *unmasked_parts),
        "rest": concat(*masked_parts),
    }
    block_cols |= {
        part: when(first < second, xxhash64(text))
        for part, text in zip(_PART_COLUMNS, masked_parts)
    }
    exploded_masks = inline(
        expr(f"array({', '.join(str(tuple(mask)) for mask in masks)})")
    )
    return (
        repartition_if_small(names, "text")
        .withColumn("length", F.length(rest))
        .select("*", exploded_masks.alias(*_Mask._fields))
        .filter(
            (listed_length >= 0)
            & (head_end <= middle_start)
            & (middle_end <= tail_start)
        )
        .withColumns(block_cols)
        .select(*names.columns, *_PART_COLUMNS)
    )


def _find_shared_blocks(
    unknown: DataFrame, listed: DataFrame, max_edits: int, crowded_block: int
) -> DataFrame:
    """Return the blocks present on both sides. A block masking only one character per edit cannot be split further."""
    members = unknown.select("block").unionByName(
        listed.select("block", F.length("rest").alias("hidden"), *_PART_COLUMNS),
        allowMissingColumns=True,
    )
    sizes = {"listed": count("hidden"), "unknown": count("*") - count("hidden")}
    smaller_side_size = least(*sizes.values())
    blocks = members.groupBy("block").agg(
        smaller_side_size.alias("smaller_side"),
        ((smaller_side_size > crowded_block) & (F.max("hidden") > max_edits)).alias(
            "is_crowded"
        ),
        *[
            ceil(size / NAMES_PER_BUCKET).alias(f"{side}_lanes")
            for side, size in sizes.items()
        ],
        *[unique_value_or_null(part).alias(f"common_{part}") for part in _PART_COLUMNS],
    )
    return blocks.filter(col("smaller_side") > 0).drop("smaller_side")
