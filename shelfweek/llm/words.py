"""Vectorized tokenization and word hashing for batches of texts."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import mix64, counts_to_offsets, concat_ranges, sorted_unique

register_pickle_by_value(__name__)

# Intermediate arrays are tens of times larger than the input text, so batches are sliced to limit memory use.
SLICE_BYTES = 2**20
ROW_BYTES = 256

# Two unrelated odd constants used as bases for polynomial hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95

_IN_WORD = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_IN_TERM = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Punctuation and spaces from the Latin-1, General Punctuation and CJK Unicode blocks.
_WIDE_PUNCTUATION = re.compile(r"[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def compute_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of ``texts`` of about ``limit`` bytes each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    boundaries = np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in compute_slices(batch["text"], limit)
        )


def map_texts(
    func: Callable[..., dict], schema: str, text_col: Column, *other_cols: Column
) -> Column:
    """Apply ``func`` to slices of the given columns as an Arrow UDF. It must return one array per ``schema`` field."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[column[row_slice] for column in columns])
            for row_slice in compute_slices(columns[0])
        ]
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when filtering on its result.
    return arrow_udf(apply, schema).asNondeterministic()(text_col, *other_cols)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    ``data`` holds the UTF-8 texts, each followed by a newline. ``starts`` and ``stops`` are the words'
    byte offsets in ``data``. Text ``i`` has ``counts[i]`` words, starting at word index ``firsts[i]``.
    """

    def __init__(self, texts: list[bytes], word_byte_table: bytes):
        # Pad with spaces so that an 8-byte read from any offset in a word stays in bounds.
        self.data = b"\n".join([*texts, b" " * 8])
        self.text_starts = counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        boundaries = np.flatnonzero(
            np.diff(
                np.frombuffer(self.data.translate(word_byte_table), bool), prepend=False
            )
        )
        self.starts = boundaries[::2].copy()
        self.stops = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenize on whitespace, without normalization."""
        return cls(
            [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()],
            _IN_WORD,
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Case-fold the texts and tokenize on whitespace and punctuation."""
        casefolded = ((text or "").casefold() for text in texts.to_pylist())
        return cls(
            [
                (text if text.isascii() else _WIDE_PUNCTUATION.sub(" ", text)).encode()
                for text in casefolded
            ],
            _IN_TERM,
        )

    def hashes(self) -> np.ndarray:
        """Hash each word."""
        return self.hash_bytes(self.starts, self.stops - self.starts)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash byte ranges of ``data`` in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_indices] - 1) // 8
        parent_indices = np.repeat(long_indices, extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            uint64_view[starts[parent_indices] + offsets]
            & _LOW_BYTES[np.minimum(lengths[parent_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, parent_indices, mix64(mix64(blocks) + offsets.view(np.uint64))
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and the window count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.firsts[:-1], counts), counts

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return sorted, distinct shingle hashes per text. A text with 1 to ``width`` words is a single shingle."""
        widths = np.clip(self.counts, 1, width)
        counts = self.counts - widths + 1
        hashes = window_hashes(
            self.hashes(),
            concat_ranges(self.firsts[:-1], counts),
            np.repeat(widths, counts),
        )
        return [
            sorted_unique(hashes[start:stop])
            for start, stop in pairwise(counts_to_offsets(counts))
        ]


def window_hashes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    width: np.ndarray | int,
    base: int = BASE,
) -> np.ndarray:
    """Return the Rabin-Karp hash of the ``width``-word window at each start index.

    Each hash is the difference of two polynomial prefix sums, divided by the power of ``base`` at the
    window's start, so the cost is independent of the width.
    """
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(base, -1, 2**64), np.uint64)
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
    )
