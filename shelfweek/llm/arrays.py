"""NumPy helpers for ragged arrays and 64-bit hashes, used on executors."""

import numpy as np
import pyarrow as pa

from shelfweek.executors import register_pickle_by_value

register_pickle_by_value(__name__)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and one representative of each distinct value."""
    order = np.argsort(values)
    is_first = run_starts(values[order])
    is_duplicate, is_representative = np.empty((2, len(values)), bool)
    is_duplicate[order] = ~(is_first & np.roll(is_first, -1))
    is_representative[order] = is_first
    return is_duplicate, is_representative


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of ``length`` positions, true within any window of size ``width`` beginning at ``starts``."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        starts + width, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


class HashIndex:
    """A set of 64-bit hashes, optimized for lookups that mostly miss."""

    SLOTS_PER_KEY = 16

    def __init__(self, hashes: np.ndarray):
        self.keys = sorted_unique(hashes)
        self._occupied = np.zeros(
            1 << (self.SLOTS_PER_KEY * len(self.keys)).bit_length(), bool
        )
        self._occupied[self._slots(self.keys)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values found in the set, and their corresponding indices in ``keys``."""
        candidate_indices = np.flatnonzero(self._occupied[self._slots(values)])
        key_indices = np.minimum(
            np.searchsorted(self.keys, values[candidate_indices]), len(self.keys) - 1
        )
        is_found = self.keys[key_indices] == values[candidate_indices]
        return candidate_indices[is_found], key_indices[is_found]

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.view(np.int64) & (len(self._occupied) - 1)
