"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

A set's hashes are partitioned into buckets. Each bucket's register stores its minimum hash as a compact
float: a 6-bit leading-zero count and the next 10 bits of the hash. An empty bucket's register is 0.
"""

from collections.abc import Sequence

import numpy as np

from shelfweek.executors import register_pickle_by_value
from shelfweek.llm.arrays import mix64, counts_to_parent_indices

register_pickle_by_value(__name__)

# The LSH false negative rate (no matching band) is 6e-5 at a similarity of 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
BANDS, REGISTERS_PER_BAND = 32, 6
BUCKETS = BANDS * REGISTERS_PER_BAND
ZERO_COUNT_BITS, MANTISSA_BITS = 6, 10
_LEVELS = 2**ZERO_COUNT_BITS - 1


def compute_registers(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a row of 16-bit registers for each set of 64-bit hashes."""
    hashes = np.concatenate([np.empty(0, np.uint64), *hash_sets])
    slots = counts_to_parent_indices([len(s) for s in hash_sets]) * BUCKETS + (
        hashes % np.uint64(BUCKETS)
    ).view(np.int64)
    min_hashes = np.ones(len(hash_sets) * BUCKETS)
    np.minimum.at(min_hashes, slots, ((hashes >> np.uint64(11)) | np.uint64(1)) / 2**53)
    fraction, exponent = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.uint16)
    return ((1 - exponent).astype(np.uint16) << MANTISSA_BITS | mantissa).reshape(
        len(hash_sets), BUCKETS
    )


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Compute one LSH key per band for each row of registers."""
    bands = _densify(registers).reshape(len(registers), BANDS, REGISTERS_PER_BAND)
    keys = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))
    for register in range(REGISTERS_PER_BAND):
        keys = mix64(keys + bands[:, :, register])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its probe order, to avoid false matches on short texts."""
    probe_order = (
        mix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, BUCKETS)
        .argsort(axis=0)
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in probe_order:
        dense[rows, buckets] = fill_values = registers[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of non-empty sets, correcting for random register collisions."""
    num_matches = ((left == right) & (left != 0)).sum(axis=1)
    num_nonempty = ((left | right) != 0).sum(axis=1)
    collisions = expected_collisions(left_size, right_size)
    return np.clip((num_matches - collisions) / (num_nonempty - collisions), 0, 1)


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. For each leading-zero count, the
    product of the two densities is integrated and multiplied by the width of one mantissa step.
    """
    left_rate = left_size[:, None] / BUCKETS
    right_rate = right_size[:, None] / BUCKETS
    rate = left_rate + right_rate
    lower_bound = 0.5 ** np.arange(1, _LEVELS + 1)
    overlap = (
        left_rate
        * right_rate
        / rate
        * (np.exp(-rate * lower_bound) - np.exp(-2 * rate * lower_bound))
    )
    return BUCKETS * (overlap * lower_bound / 2**MANTISSA_BITS).sum(axis=1)
