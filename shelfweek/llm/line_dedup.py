"""Corpus-wide removal of exact and near-duplicate lines.

Identical lines are deduplicated to their first occurrence before any comparison. The near-duplicate
search then runs on hashes, and text is fetched only for lines that share a segment with another line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    first,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from shelfweek.llm.edit_join import (
    bigram_signature,
    segment_keys,
    build_candidate_blocks,
    find_near_duplicate_lines,
)
from shelfweek.llm.expressions import bind, select_keyed_texts, join_document_results
from shelfweek.llm.staging import materialize_if_derived, staging_scope
from shelfweek.sources.scratch import materialize

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_near_chars: int = 20
) -> DataFrame:
    """Remove lines that are identical to, or within ``max_edits`` edits of, an earlier line in any document.

    Lines are split on line feeds and compared against the input, so the earlier line may itself be removed.
    Lines shorter than ``min_near_chars`` only match exact duplicates. Lines with no letters or digits are
    treated as formatting and always kept. Returns the input with the deduplicated ``text``, ``n_lines``
    (before removal), ``n_removed`` and ``removed_lines`` (zero-based line numbers).

    A null text stays null and has no lines; a text becomes empty if all its lines are removed. Rows with
    the same ID and text are treated as one document and get the same result.
    """
    docs = materialize_if_derived(docs)
    with staging_scope(docs.sparkSession) as persist:
        positions = _find_duplicate_positions(
            select_keyed_texts(docs), max_edits, min_near_chars
        ).select("place.*")
        removals = persist(
            positions.groupBy("doc").agg(
                sort_array(collect_set("line_no")).alias("numbers")
            )
        )
    return join_document_results(
        docs, removals, lambda removal: _drop_lines(col("text"), removal["numbers"])
    )


def _find_duplicate_positions(
    texts: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    line, length = col("line"), col("length")
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    occurrences = materialize(
        lines.filter(line.rlike(LETTER_OR_DIGIT))
        .withColumn("length", F.length(line))
        .select(
            struct("doc", "line_no").alias("place"),
            unhex(md5(line)).alias("digest"),
            when(length >= min_near_chars, segment_keys(line, length, max_edits)).alias(
                "keys"
            ),
        )
    )
    distinct_lines = materialize(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("place"),
            first("keys").alias("keys"),
            count("*").alias("copies"),
        )
    )
    duplicated = distinct_lines.filter(col("copies") > 1).select(
        "digest", col("place").alias("first")
    )
    exact_duplicates = (
        occurrences.join(duplicated, "digest")
        .filter(col("place") != col("first"))
        .select("place")
    )

    candidates = materialize(
        build_candidate_blocks(distinct_lines.select("place", "keys"), max_edits)
    )
    candidates = materialize(
        candidates.join(
            _get_lines_at_positions(texts, candidates.select("place.*")), "place"
        )
    )
    return exact_duplicates.union(find_near_duplicate_lines(candidates, max_edits))


def _get_lines_at_positions(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``line`` and its ``signature`` for each distinct position."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )

    requested = positions.groupBy("doc").agg(collect_set("line_no").alias("numbers"))
    matched = (
        texts.join(requested, "doc")
        .select("doc", inline(bind(split("text", "\n"), select_lines)))
        .distinct()
    )
    return matched.select(
        struct("doc", "line_no").alias("place"),
        "line",
        bigram_signature(col("line")).alias("signature"),
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    def build_result(lines: Column) -> Column:
        removed_lines = coalesce(line_numbers, array())
        return struct(
            when(line_numbers.isNull(), text)
            .otherwise(join_remaining_lines(lines))
            .alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            size(removed_lines).cast("long").alias("n_removed"),
            removed_lines.alias("removed_lines"),
        )

    return bind(split(text, "\n"), build_result)
