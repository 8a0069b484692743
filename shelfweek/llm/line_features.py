"""Vocabulary-independent counts and features for each line in a batch of texts."""

import string

import numpy as np
import pyarrow as pa

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import (
    window_coverage_mask,
    find_duplicates,
    counts_to_offsets,
    counts_to_parent_indices,
    run_starts,
)
from shelfweek.llm.words import Words, window_hashes

register_pickle_by_value(__name__)

REPEAT_WINDOW_WORDS = 3

# Feature weights before training. Positive values favour content: long, lower-case lines that end a sentence.
PRIOR_WEIGHTS = {
    "constant": -2.0,
    "log_words": 1.0,
    "ends_sentence": 2.0,
    "is_duplicate": -3.0,
    "symbols_per_word": -12.0,
    "shouts_per_word": -5.0,
    "upper_case_share": -6.0,
    "digit_share": -6.0,
    "markup_share": -10.0,
    "repeated_share": -3.0,
    "stutter_share": -6.0,
}

# Byte categories to count. Unlisted bytes, such as lower-case letters and UTF-8 lead bytes, count as "plain".
_BYTE_KINDS = {
    "plain": b"",
    "space": string.whitespace.encode(),
    "continuation": bytes(range(0x80, 0xC0)),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "symbol": b"#*$%&|<>",
    "shout": b"!?",
    "markup": b"+/=@[\\]^_`{}~",
}
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, members in enumerate(_BYTE_KINDS.values()) if byte in members),
        0,
    )
    for byte in range(256)
)
_SENTENCE_ENDS = list(b".!?:;\"')")


class Lines:
    """Statistics for the non-blank lines in a batch, indexed consecutively across all texts.

    Line ``i`` is line ``numbers[i]`` of text ``owners[i]``; the lines of text ``t`` start at index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array):
        words = Words.verbatim(texts)
        raw_lines = words.data.split(b"\n")[:-1]
        sizes = np.array([len(line) + 1 for line in raw_lines], np.int64)
        line_starts = counts_to_offsets(sizes)
        word_offsets = np.searchsorted(words.starts, line_starts)
        nonblank_indices = np.flatnonzero(np.diff(word_offsets))

        line_offsets = np.searchsorted(line_starts, words.text_starts)
        self.firsts = np.searchsorted(nonblank_indices, line_offsets)
        self.owners = counts_to_parent_indices(np.diff(self.firsts))
        self.numbers = nonblank_indices - line_offsets[self.owners]

        bins = counts_to_parent_indices(sizes) * len(_BYTE_KINDS)
        bins += np.frombuffer(words.data.translate(_KIND_OF_BYTE), np.uint8, len(bins))
        counts = np.bincount(bins, minlength=len(sizes) * len(_BYTE_KINDS)).reshape(
            -1, len(_BYTE_KINDS)
        )
        self.bytes = dict(zip(_BYTE_KINDS, counts[nonblank_indices].T))
        self.chars = (
            sizes[nonblank_indices] - self.bytes["space"] - self.bytes["continuation"]
        )

        def count_per_line(word_mask: np.ndarray) -> np.ndarray:
            return np.diff(counts_to_offsets(word_mask)[word_offsets])[nonblank_indices]

        hashes = words.hashes()
        repeats_previous_word = ~run_starts(hashes)
        repeats_previous_word[word_offsets[nonblank_indices]] = False
        self.words = np.diff(word_offsets)[nonblank_indices]
        self.stutters = count_per_line(repeats_previous_word)
        self.repeated_words = count_per_line(_in_repeated_window(words, hashes))

        last_bytes = np.frombuffer(words.data, np.uint8)[
            words.stops[word_offsets[nonblank_indices + 1] - 1] - 1
        ]
        self.ends_sentence = np.isin(last_bytes, _SENTENCE_ENDS)
        first_seen: dict[tuple[int, bytes], int] = {}
        positions = zip(self.owners.tolist(), nonblank_indices.tolist())
        self.is_duplicate = np.array(
            [
                first_seen.setdefault((text_index, raw_lines[i]), i) != i
                for text_index, i in positions
            ],
            bool,
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and columns in ``PRIOR_WEIGHTS`` order."""
        columns = {
            "constant": np.ones(len(self.words)),
            "log_words": np.log(np.minimum(self.words, 30)),
            "ends_sentence": self.ends_sentence,
            "is_duplicate": self.is_duplicate,
            "symbols_per_word": np.minimum(self.bytes["symbol"] / self.words, 1),
            "shouts_per_word": np.minimum(self.bytes["shout"] / self.words, 1),
            "upper_case_share": self.bytes["upper_case"] / self.chars,
            "digit_share": self.bytes["digit"] / self.chars,
            "markup_share": self.bytes["markup"] / self.chars,
            "repeated_share": self.repeated_words / self.words,
            "stutter_share": self.stutters / self.words,
        }
        return np.column_stack([columns[name] for name in PRIOR_WEIGHTS])

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        """Sum per-line counts for each text."""
        return np.diff(counts_to_offsets(counts)[self.firsts])


def _in_repeated_window(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts, counts = words.windows(REPEAT_WINDOW_WORDS)
    salted_keys = window_hashes(
        hashes, starts, REPEAT_WINDOW_WORDS
    ) + counts_to_parent_indices(counts).view(np.uint64)
    is_repeated, _ = find_duplicates(salted_keys)
    return window_coverage_mask(starts[is_repeated], REPEAT_WINDOW_WORDS, len(hashes))
