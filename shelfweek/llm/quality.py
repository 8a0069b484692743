"""Quality filtering by content share, using a conditional random field (CRF) to label lines as content or boilerplate.

The CRF is fitted on a bounded sample of lines. Scoring the corpus takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, xxhash64

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import list_array
from shelfweek.llm.crf import LinearChainCRF, fit_crf
from shelfweek.llm.expressions import with_struct_fields
from shelfweek.llm.line_features import PRIOR_WEIGHTS, Lines
from shelfweek.llm.staging import sample_labelled_documents
from shelfweek.llm.words import map_texts, split_batches

register_pickle_by_value(__name__)

PRIOR_MODEL = LinearChainCRF(np.array(list(PRIOR_WEIGHTS.values())), np.eye(2))
RUN_LINES, SEQUENCE_LINES = 4, 16

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 32_000,
) -> LinearChainCRF:
    """Fit the line CRF on ``labels.quality``, using at most ``max_lines`` lines from ``max_documents`` documents.

    Each line inherits its document's label. Short runs of lines from different documents are concatenated into
    sequences so that the CRF also sees label transitions. Returns ``PRIOR_MODEL`` unless the sample has both labels.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_documents)
    lines = sample.mapInArrow(
        _build_line_examples,
        "doc_id long, label long, line_no long, features array<double>",
    )
    sort_keys = [
        xxhash64("doc_id", floor(col("line_no") / RUN_LINES)),
        "doc_id",
        "line_no",
    ]
    train = lines.orderBy(*sort_keys).limit(max_lines).toArrow()
    train = train[: len(train) // SEQUENCE_LINES * SEQUENCE_LINES]
    if len(train["label"].unique()) < 2:
        return PRIOR_MODEL
    features = (
        train["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, SEQUENCE_LINES, len(PRIOR_WEIGHTS))
    )
    return fit_crf(
        features, train["label"].to_numpy().reshape(-1, SEQUENCE_LINES), PRIOR_MODEL
    )


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainCRF = PRIOR_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, characters in words and ``#*$%&|<>`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line in the same text.
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text, including the first occurrence.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``boilerplate_lines``: zero-based numbers of the lines labelled as boilerplate.
    - ``content_share``: the fraction of ``word_chars`` in content lines.
    - ``kept``: whether the base rules pass and the content share meets the threshold.

    Texts that are null or have no words get zero counts and share, and are not kept. Each row is scored independently.
    """
    return with_struct_fields(
        docs,
        map_texts(
            partial(_evaluate_texts, model=model, rules=rules),
            _RESULT_SCHEMA,
            col("text"),
        ),
    )


def _build_line_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = Lines(batch["text"])
        features = list_array(
            lines.features().ravel(), np.full(len(lines.owners), len(PRIOR_WEIGHTS))
        )
        doc_columns = {
            name: batch[name].cast(pa.int64()).take(lines.owners)
            for name in ("doc_id", "label")
        }
        yield pa.record_batch(
            {**doc_columns, "line_no": lines.numbers, "features": features}
        )


def _evaluate_texts(
    texts: pa.Array, model: LinearChainCRF, rules: QualityRules
) -> dict:
    lines = Lines(texts)
    features = lines.features()
    labels = [
        label
        for start, stop in pairwise(lines.firsts)
        for label in model.decode(features[start:stop])
    ]
    is_content = np.array(labels, bool)

    n_words, n_chars, n_repeated = map(
        lines.per_text, (lines.words, lines.chars, lines.repeated_words)
    )
    content_share = lines.per_text(lines.chars * is_content) / np.maximum(n_chars, 1)
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": lines.per_text(lines.bytes["symbol"]),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": list_array(
            lines.numbers[~is_content], lines.per_text(~is_content)
        ),
    }
