"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

A set's hashes are partitioned into buckets. A 16-bit register encodes each bucket's minimum hash as
its leading zero count plus one, followed by the bits after the first 1. Empty buckets store 0.
"""

import numpy as np

from hitwatch.llm.texts import GOLDEN_GAMMA, mix64

BUCKETS = 256
MANTISSA_BITS = 10

# Number of hash bits that a double can represent exactly.
_VALUE_BITS = 53


def sketch(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Build a row of registers for each of ``n_rows`` sets; ``rows`` maps each hash to its set."""
    min_hashes = np.full(n_rows * BUCKETS, np.inf)
    values = np.maximum(hashes >> np.uint64(64 - _VALUE_BITS), 1).astype(float)
    np.minimum.at(
        min_hashes,
        rows * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64),
        values,
    )
    non_empty = np.isfinite(min_hashes)
    fraction, exponent = np.frexp(min_hashes[non_empty])
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(min_hashes), np.uint16)
    registers[non_empty] = (_VALUE_BITS - exponent + 1) << MANTISSA_BITS | mantissa
    return registers.reshape(n_rows, BUCKETS)


def band_keys(registers: np.ndarray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one 64-bit LSH key per band of registers. Sketches must be non-empty.

    Each empty bucket copies the first non-empty bucket in its own fixed random probe order, as in
    Shrivastava, "Optimal Densification" (2017), so small sets collide as often as large ones.
    """
    n_slots = n_bands * rows_per_band
    probe_orders = (
        mix64(np.arange(n_slots * BUCKETS)).reshape(n_slots, BUCKETS).argsort(axis=1)
    )
    source_buckets = np.tile(np.arange(n_slots), (len(registers), 1))
    rows, slots = np.nonzero(registers[:, :n_slots] == 0)
    for probes in probe_orders.T:
        source_buckets[rows, slots] = probes[slots]
        is_empty = registers[rows, probes[slots]] == 0
        if not is_empty.any():
            break
        rows, slots = rows[is_empty], slots[is_empty]
    values = mix64(
        source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
    )
    keys = np.tile(mix64(np.arange(n_bands)), (len(registers), 1))
    for row in range(rows_per_band):
        keys = keys * GOLDEN_GAMMA + values[:, row::rows_per_band]
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sets, correcting for random collisions."""
    matches = ((left == right) & (left != 0)).sum(axis=1)
    non_empty_counts = ((left | right) != 0).sum(axis=1)
    same_zeros_prob = (
        _leading_zero_probabilities(left_sizes)
        * _leading_zero_probabilities(right_sizes)
    ).sum(axis=1)
    expected_collisions = BUCKETS * same_zeros_prob / 2**MANTISSA_BITS
    return np.clip(
        (matches - expected_collisions)
        / np.maximum(non_empty_counts - expected_collisions, 1e-9),
        0,
        1,
    )


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the distribution of leading zero counts in a bucket's minimum hash, per set size."""
    bounds = 0.5 ** np.arange(_VALUE_BITS + 1)
    survival_probs = np.exp(sizes[:, None] * np.log1p(-bounds / BUCKETS))
    return np.diff(survival_probs, axis=1)
