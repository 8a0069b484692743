"""Corpus processing jobs. Each applies one operator to a full table in ``data_dir`` and returns a row per document."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from shelfweek.llm.chat import TURNS_PER_PART, format_conversations
from shelfweek.llm.corpus import read_corpus_table
from shelfweek.llm.curriculum import plan_curriculum, build_ramp_schedules
from shelfweek.llm.decontamination import flag_contamination
from shelfweek.llm.language_id import fit_language_filters, identify_languages
from shelfweek.llm.line_dedup import remove_duplicate_lines
from shelfweek.llm.near_dedup import find_near_duplicate_groups
from shelfweek.llm.pseudonyms import pseudonymize
from shelfweek.llm.quality import QualityRules, fit_line_model, evaluate_quality
from shelfweek.llm.substring_dedup import remove_repeated_passages
from shelfweek.llm.toxicity import fit_toxicity_model, score_toxicity

logger = logging.getLogger(__name__)

SECRET_SETTING = "spark.shelfweek.pseudonymSecret"
DEMO_SECRET = "published, for trial runs only"


def run_contamination_check(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Flag documents that contain a benchmark item, and list the matching items."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_texts(spark, data_dir), items, percent).drop("text")


def run_line_dedup(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within ``max_edits`` edits."""
    return remove_duplicate_lines(_read_texts(spark, data_dir), max_edits)


def run_pseudonymization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with deterministic, format-preserving pseudonyms.

    The secret is read from the Spark config ``spark.shelfweek.pseudonymSecret``. If it is not set, the job
    falls back to a public demo secret and the output provides no privacy protection.
    """
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        logger.warning(
            "%s is not set: this is a trial run, and anyone can undo its pseudonyms",
            SECRET_SETTING,
        )
    return pseudonymize(_read_texts(spark, data_dir), secret or DEMO_SECRET)


def run_curriculum_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: float = 3.0,
) -> DataFrame:
    """Plan a training order that mixes the sources by weight, and return sampling statistics for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_curriculum(
        docs, build_ramp_schedules(docs, weights), max_epochs=max_epochs
    ).usage()


def run_quality_check(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Report which documents pass the length, diversity and boilerplate quality rules."""
    docs = _read_texts(spark, data_dir)
    return evaluate_quality(
        docs, fit_line_model(docs, read_corpus_table(spark, data_dir, "labels")), rules
    ).drop("text")


def run_substring_dedup(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Remove passages that occur more than once, and report the removed spans and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window_words)
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def run_near_dedup(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir), percent).drop(
        "doc", "leader"
    )


def run_chat_formatting(
    spark: SparkSession, data_dir: str, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations as training texts with a loss mask over the assistant's words, splitting very long ones."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"),
        turns_per_part=turns_per_part,
    )


def run_language_id(
    spark: SparkSession, data_dir: str, folds: int = 4, held_out_fold: int = 2
) -> DataFrame:
    """Predict each document's language, training on the labelled documents outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(folds, held_out_fold)
    )
    filters = fit_language_filters(docs.filter(~col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def run_toxicity_scoring(
    spark: SparkSession, data_dir: str, folds: int = 5, held_out_fold: int = 0
) -> DataFrame:
    """Score each document for toxicity, training on the labels outside the held-out fold."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(folds, held_out_fold)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(folds: int, fold: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC32 of its ID. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
