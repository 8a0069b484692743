"""Corpus pipeline from raw documents to ordered training data: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from shelfweek.llm.corpus import read_corpus_table
from shelfweek.llm.curriculum import plan_curriculum, build_ramp_schedules
from shelfweek.llm.decontamination import flag_contamination
from shelfweek.llm.line_dedup import LETTER_OR_DIGIT, remove_duplicate_lines
from shelfweek.llm.near_dedup import drop_near_duplicates
from shelfweek.llm.quality import fit_line_model, evaluate_quality
from shelfweek.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate. Null and empty texts count as too short."""
    model = fit_line_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _unpack_metadata(
        evaluate_quality(_pack_metadata(docs), model).filter("kept"), docs
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents this leaves with no letter or digit, and update ``n_chars`` if present."""
    deduped = remove_duplicate_lines(_pack_metadata(docs))
    remaining = _unpack_metadata(
        deduped.filter((col("n_removed") == 0) | col("text").rlike(LETTER_OR_DIGIT)),
        docs,
    )
    return (
        remaining.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else remaining
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    flagged = flag_contamination(
        _pack_metadata(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged.filter(~col("contaminated")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order with ``epoch`` and ``position``, one row per occurrence in the mix."""
    return plan_curriculum(docs, build_ramp_schedules(docs)).in_training_order()


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    # Don't materialize the final stage: a scan does not preserve file order.
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        struct(*[f"`{name}`" for name in docs.drop("text").columns]).alias("rest"),
    )


def _unpack_metadata(packed: DataFrame, original: DataFrame) -> DataFrame:
    return packed.select(
        *[
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in original.columns
        ]
    )
