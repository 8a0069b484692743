"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and
store one bit per language in each slot, so a single lookup returns all languages that contain an
n-gram. A text's hits are counted per language and corrected for that filter's false positives, which
would otherwise favour the language with the most saturated filter.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, count, desc

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import mix64, counts_to_parent_indices
from shelfweek.llm.expressions import uniform_hash, with_struct_fields
from shelfweek.llm.staging import staging_scope
from shelfweek.llm.words import map_texts, split_batches
from shelfweek.operators.joins import join_lookup
from shelfweek.sources.scratch import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASHES_PER_GRAM, SLOTS_PER_GRAM = 2, 8
MAX_LANGUAGES = 512
# Hit counts within this many standard deviations of the expected false positive count are treated as zero.
NOISE_DEVIATIONS = 4


class LanguageFilters:
    """Per-language Bloom filters built from n-gram hashes. Ties go to the language listed first."""

    def __init__(self, ngram_hashes: Mapping[str, np.ndarray]):
        self.languages = list(ngram_hashes)
        self._slot_bits = (
            SLOTS_PER_GRAM * max(map(len, ngram_hashes.values()), default=1)
        ).bit_length()
        self._planes = np.zeros(
            (math.ceil(len(ngram_hashes) / 8), 2**self._slot_bits), np.uint8
        )
        self.false_positive_rates = np.zeros(len(ngram_hashes))
        for lang_index, hashes in enumerate(ngram_hashes.values()):
            plane = self._planes[lang_index // 8]
            bit = 1 << lang_index % 8
            for slots in self._slots(hashes):
                plane[slots] |= bit
            self.false_positive_rates[lang_index] = (
                np.count_nonzero(plane & bit) / len(plane)
            ) ** HASHES_PER_GRAM

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated fraction of each text's n-grams found in each language, and its n-gram count."""
        mask_counts = np.zeros((len(self._planes), len(texts) * 256), np.int64)
        totals = np.zeros(len(texts), np.int64)
        for hashes, row_indices in hash_char_ngrams(texts):
            totals += np.bincount(row_indices, minlength=len(texts))
            slots_per_hash, bin_offsets = self._slots(hashes), row_indices * 256
            for plane, counts in zip(self._planes, mask_counts):
                masks = np.bitwise_and.reduce(
                    [plane[slots] for slots in slots_per_hash]
                )
                counts += np.bincount(bin_offsets + masks, minlength=len(counts))
        mask_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.hstack(
            [counts.reshape(-1, 256) @ mask_bits for counts in mask_counts]
        )[:, : len(self.languages)]
        expected_fp = totals[:, None] * self.false_positive_rates
        corrected_hits = np.where(
            hits - expected_fp > NOISE_DEVIATIONS * np.sqrt(expected_fp),
            hits - expected_fp,
            0,
        )
        return corrected_hits / np.maximum(totals[:, None] - expected_fp, 1), totals

    def predict(self, texts: pa.Array) -> dict:
        """Return each text's ``lang_pred`` and ``score``."""
        if not self.languages:
            return {
                "lang_pred": pa.array([UNDETERMINED] * len(texts), pa.string()),
                "score": np.zeros(len(texts)),
            }
        scores, totals = self.coverage(texts)
        lang_indices = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            "score": scores.max(axis=1),
        }

    def _slots(self, hashes: np.ndarray) -> list[np.ndarray]:
        shifts = range(0, 64, 64 // HASHES_PER_GRAM)
        return [
            (hashes.view(np.int64) >> shift) & (2**self._slot_bits - 1)
            for shift in shifts
        ]


def fit_language_filters(
    examples: DataFrame, texts_per_language: int = 5000, min_frequency: float = 5e-5
) -> LanguageFilters:
    """Fit filters on a hash-based sample of about ``texts_per_language`` (``text``, ``lang``) rows per language.

    Each filter holds the n-grams with a relative frequency of at least ``min_frequency`` in its language. This excludes
    foreign quotations and limits the data collected to ``1 / min_frequency`` n-grams for each of at most
    ``MAX_LANGUAGES`` languages. Examples with a null ``lang`` or no letters contribute no n-grams.
    """
    labelled = examples.select(col("lang").cast("string"), "text").dropna()
    with staging_scope(examples.sparkSession):
        text_counts = materialize(
            labelled.groupBy("lang").agg(count("*").alias("texts"))
        )
        languages = [
            row.lang
            for row in text_counts.orderBy(desc("texts"), "lang").take(
                MAX_LANGUAGES + 1
            )
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
        sample = labelled.join(broadcast(text_counts), "lang").filter(
            uniform_hash("text") * col("texts") < texts_per_language
        )
        partial_counts = sample.select("lang", "text").mapInArrow(
            _count_ngrams, "lang string, gram long, times long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
        )
        totals = counts.groupBy("lang").agg(F.sum("times").alias("total"))
        frequent_ngrams = join_lookup(counts, totals, ["lang"]).filter(
            col("times") >= min_frequency * col("total")
        )
        profiles = (
            frequent_ngrams.groupBy("lang")
            .agg(collect_list("gram").alias("grams"))
            .toArrow()
        )
    ngrams = {
        lang.as_py(): hashes.values.to_numpy()
        for lang, hashes in zip(profiles["lang"], profiles["grams"])
    }
    return LanguageFilters(
        {language: ngrams[language] for language in languages if language in ngrams}
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction (0 to 1) of the text's n-grams found in the predicted language.

    Ties go to the language with more training examples. Texts that are null or have no letters get ``und`` with
    score 0, as do all texts if no language was fitted. Each row is classified independently, using only its text.
    """
    return with_struct_fields(
        docs, map_texts(filters.predict, "lang_pred string, score double", col("text"))
    )


def hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashes of the within-word n-grams and their row indices.

    Hashing is case-insensitive. Any non-letter is a word boundary and may be the first or last character of an n-gram.
    """
    padded = [f" {(text or '').casefold()} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(codes.view("<U1"))
    codes = (codes * is_letter).astype(np.uint64)
    row_indices = counts_to_parent_indices([len(text) for text in padded])

    hashes = mix64(codes + np.uint64(1))
    yield hashes[is_letter], row_indices[is_letter]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = mix64(hashes[:-1] + codes[offset:])
        if offset == 1:
            is_ngram = is_letter[:-1] | is_letter[1:]
        else:
            is_ngram = np.logical_and.reduce(
                [is_letter[i : i + len(hashes)] for i in range(1, offset)]
            )
        positions = np.flatnonzero(is_ngram)
        yield hashes[positions], row_indices[positions]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for hashes, _ in hash_char_ngrams(texts):
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "times": counts,
                    }
                )
