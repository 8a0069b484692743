"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and word prefixes, so inflections of the same stem share a feature. A term repeated within a
text produces an additional term, which distinguishes sustained abuse from a single mention. The model learns a
weight and a latent vector for each term. The dot product of two vectors captures the terms' interaction, such
as an insult that is only toxic when a group is also mentioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, log, when

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import (
    HashIndex,
    find_duplicates,
    mix64,
    counts_to_parent_indices,
    sorted_unique,
)
from shelfweek.llm.expressions import with_struct_fields
from shelfweek.llm.factorization import FactorizationMachine, fit_factorization_machine
from shelfweek.llm.staging import sample_labelled_documents, staging_scope
from shelfweek.llm.words import Words, map_texts, split_batches
from shelfweek.sources.scratch import materialize

register_pickle_by_value(__name__)

STEM_BYTES = (4, 5, 6, 7)
# Critical value of the G-test for independence between a term and the label, at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.8


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of hashed terms and a factorization machine with one feature per term."""

    terms: HashIndex
    machine: FactorizationMachine

    def predict(self, texts: pa.Array) -> dict:
        """Return the ``score`` and ``predicted`` label for each text."""
        scores = self.machine.chances(*_lookup_terms(texts, self.terms), len(texts))
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_predictive_terms: int = 2000,
    max_frequent_terms: int = 50,
    rank: int = 8,
    false_negative_cost: float = 3.0,
) -> ToxicityModel:
    """Train a classifier for ``labels.toxic`` on at most ``max_examples`` documents.

    Spark counts the terms and selects up to ``max_predictive_terms`` by association with the label, plus up
    to ``max_frequent_terms`` by frequency, since these may matter in interactions even if not individually.
    The model is fitted on binary term-presence features. ``false_negative_cost`` is relative to the cost
    of a false positive. With no training examples, every text gets the same score, below 0.5.
    """
    with staging_scope(docs.sparkSession):
        sample = materialize(
            sample_labelled_documents(docs, labels, "toxic", max_examples)
        )
        terms, scales = _select_terms(sample, max_predictive_terms, max_frequent_terms)
        term_bits = map_texts(
            partial(_encode_term_bits, terms=terms), "bits binary", col("text")
        )
        examples = (
            with_struct_fields(sample, term_bits)
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
    packed_features = np.array(
        [np.frombuffer(row, np.uint8) for row in examples["bits"].to_pylist()]
    )
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            packed_features,
            examples["label"].to_numpy(),
            scales,
            rank,
            false_negative_cost,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 (harmless) to 1 (toxic) and a ``predicted`` label thresholded at 0.5.

    Case and punctuation are ignored, and features are not normalized by text length. Null or empty texts
    score the same as texts with no known terms. Each row is scored independently, using only its text.
    """
    return with_struct_fields(
        docs, map_texts(model.predict, "score double, predicted int", col("text"))
    )


def _select_terms(
    sample: DataFrame, max_predictive_terms: int, max_frequent_terms: int
) -> tuple[HashIndex, np.ndarray]:
    """Return the selected terms and each term's absolute marginal effect on the log-odds of the label."""
    num_examples, num_toxic = sample.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    partial_counts = sample.mapInArrow(
        _count_terms, "term long, texts long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    counts = materialize(counts.filter(col("texts") > 1))
    g_stat = _g_statistic(col("texts"), col("toxic"), lit(num_examples), lit(num_toxic))
    predictive_terms = (
        counts.filter(g_stat >= SIGNIFICANCE_THRESHOLD)
        .orderBy(g_stat.desc(), "term")
        .limit(max_predictive_terms)
    )
    frequent_terms = counts.orderBy(desc("texts"), "term").limit(max_frequent_terms)
    selected = predictive_terms.union(frequent_terms).toArrow()

    hashes, indices = np.unique(
        selected["term"].to_numpy().view(np.uint64), return_index=True
    )
    base_rate = (num_toxic + 1) / (num_examples + 2)
    toxic_rates = (selected["toxic"].to_numpy()[indices] + base_rate) / (
        selected["texts"].to_numpy()[indices] + 1
    )
    return HashIndex(hashes), np.abs(
        np.log(toxic_rates / (1 - toxic_rates) * (1 - base_rate) / base_rate)
    )


def _g_statistic(
    texts: Column, toxic: Column, total_texts: Column, total_toxic: Column
) -> Column:
    """Return twice the log-likelihood gain from fitting separate toxicity rates to texts with and without a term."""

    def log_likelihood(total: Column, positives: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0)
            for count in (positives, total - positives)
        )

    split_log_likelihood = log_likelihood(texts, toxic) + log_likelihood(
        total_texts - texts, total_toxic - toxic
    )
    return 2 * (split_log_likelihood - log_likelihood(total_texts, total_toxic))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct term in each text."""
    row_indices, hashes = _hash_words_and_stems(texts)
    is_duplicate, is_representative = find_duplicates(
        hashes + row_indices.view(np.uint64)
    )
    repeat_mask = is_representative & is_duplicate
    return np.append(
        row_indices[is_representative], row_indices[repeat_mask]
    ), np.append(hashes[is_representative], mix64(~hashes[repeat_mask]))


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.folded(texts)
    parent_indices = counts_to_parent_indices(words.counts)
    lengths = words.stops - words.starts
    row_indices = [parent_indices]
    hashes = [words.hashes()]
    for stem_length in STEM_BYTES:
        long_indices = np.flatnonzero(lengths > stem_length)
        row_indices.append(parent_indices[long_indices])
        hashes.append(
            mix64(
                words.hash_bytes(
                    words.starts[long_indices], np.full(len(long_indices), stem_length)
                )
            )
        )
    return np.concatenate(row_indices), np.concatenate(hashes)


def _lookup_terms(texts: pa.Array, terms: HashIndex) -> tuple[np.ndarray, np.ndarray]:
    row_indices, hashes = _hash_terms(texts)
    match_indices, feature_indices = terms.find(hashes)
    return np.divmod(
        sorted_unique(row_indices[match_indices] * len(terms.keys) + feature_indices),
        len(terms.keys),
    )


def _encode_term_bits(texts: pa.Array, terms: HashIndex) -> dict:
    has_term = np.zeros((len(texts), len(terms.keys)), bool)
    has_term[_lookup_terms(texts, terms)] = True
    return {
        "bits": pa.array(
            [row.tobytes() for row in np.packbits(has_term, axis=1)], pa.binary()
        )
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_indices, hashes = _hash_terms(batch["text"])
        terms, term_indices = np.unique(hashes.view(np.int64), return_inverse=True)
        is_toxic = batch["label"].to_numpy()[row_indices] == 1
        text_counts, toxic_counts = (
            np.bincount(indices, minlength=len(terms))
            for indices in (term_indices, term_indices[is_toxic])
        )
        yield pa.record_batch(
            {"term": terms, "texts": text_counts, "toxic": toxic_counts}
        )
