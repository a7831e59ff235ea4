"""HyperMinHash sketches (Yu and Weber, 2017) of sets of 64-bit hashes.

The high bits of a hash select its bucket. Each bucket has a 16-bit register that encodes its
minimum hash as a small floating-point number: the leading-zero count and the ten bits after the
first set bit. A register of 0 marks an empty bucket.
"""

import numpy as np

from lossrun.llm.arrays import changes, mix64, segment_ids

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_VALUE_BITS = 53
_COMPARE_CHUNK_ROWS = 16


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. Each set's hashes must be sorted in ascending order."""
    cells = segment_ids(offsets) * BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = np.flatnonzero(changes(cells))
    values = hashes[min_indices] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _VALUE_BITS
    ) | np.uint64(1)
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    registers = np.zeros((len(offsets) - 1) * BUCKETS, "<u2")
    registers[cells[min_indices]] = (
        _VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, BUCKETS)


def band_keys(registers: np.ndarray, band_rows: int) -> np.ndarray:
    """Return one LSH key per band of ``band_rows`` registers for each non-empty sketch.

    Sketches are densified first (Shrivastava, 2017): each empty bucket copies the first non-empty
    bucket in its own probe order. Registers then match at the same rate for small and large sets,
    and never just because both buckets are empty.
    """
    probe_order = np.argsort(
        mix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS), axis=0
    )
    dense = registers.copy()
    row, bucket = np.nonzero(registers == 0)
    for probe in probe_order:
        dense[row, bucket] = fill_values = registers[row, probe[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    num_bands = BUCKETS // band_rows
    keys = np.tile(mix64(np.arange(1, num_bands + 1)), (len(registers), 1))
    for step in range(band_rows):
        keys = mix64(keys + dense[:, step * num_bands : (step + 1) * num_bands])
    return keys.view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of non-empty register collisions for disjoint sets of these sizes.

    For each leading-zero count, integrates the product of the two minima's densities over the
    values with that count and multiplies by the width of one mantissa step.
    """
    totals, total_indices = np.unique(sizes + other_sizes, return_inverse=True)
    scales = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    survival = np.exp(-totals[:, None] * scales / BUCKETS)
    weights = (scales * survival * (1 - survival)).sum(axis=1) / totals
    return weights[total_indices] * sizes * other_sizes / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate pairwise Jaccard similarities for a small group of sketches.

    Returns the collision-corrected estimates and the number of buckets each is based on.
    """
    matches = np.empty((len(registers), len(registers)))
    for start in range(0, len(registers), _COMPARE_CHUNK_ROWS):
        rows = slice(start, start + _COMPARE_CHUNK_ROWS)
        equal = registers[rows, None] == registers
        matches[rows] = np.bitwise_count(equal.view(np.uint64)).sum(
            axis=2, dtype=np.uint16
        )
    empty = (registers == 0).astype(np.float32)
    both_empty = empty @ empty.T
    collisions = expected_collisions(sizes[:, None], sizes)
    occupied = BUCKETS - both_empty
    return (matches - both_empty - collisions) / occupied, occupied
