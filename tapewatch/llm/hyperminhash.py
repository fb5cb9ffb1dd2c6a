"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into buckets. Each bucket stores its minimum hash in a 16-bit float-like *register*: six
bits count the leading zeros and ten hold the mantissa bits after the leading one. An empty bucket's register is zero.
"""

import numpy as np

from tapewatch.llm.arrays import splitmix64, offsets_to_segment_ids

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used as the value, limited so that a double represents it exactly.
_VALUE_BITS = 52
_ROW_BATCH_SIZE = 16


def compute_registers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each set of 64-bit hashes."""
    empty_sentinel = 1 << _VALUE_BITS
    min_hashes = np.full((len(offsets) - 1) * BUCKETS, empty_sentinel, np.uint64)
    buckets = offsets_to_segment_ids(offsets) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    np.minimum.at(min_hashes, buckets, (hashes & (empty_sentinel - 1)) | 1)
    fraction, bit_length = np.frexp(min_hashes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
    return (
        ((_VALUE_BITS + 1 - bit_length) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of ``width`` registers to an LSH key. Sketches must be non-empty."""
    num_bands = BUCKETS // width
    bands = _densify(registers)[:, : num_bands * width].reshape(-1, num_bands, width)
    keys = splitmix64(np.arange(num_bands))
    for i in range(width):
        keys = splitmix64(keys + bands[:, :, i])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate pairwise Jaccard similarity as the collision-corrected fraction of non-empty buckets that match."""
    match_counts = np.concatenate(
        [
            (left[start : start + _ROW_BATCH_SIZE, None] == right).sum(
                axis=2, dtype=np.uint16
            )
            for start in range(0, len(left), _ROW_BATCH_SIZE)
        ]
    )
    both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    return (
        match_counts
        - both_empty
        - expected_collisions(left_sizes[:, None], right_sizes)
    ) / (BUCKETS - both_empty)


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions due to rounding for two disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed, and the values near ``t`` that share a register span on average
    ``t / (2 ln 2)`` times the mantissa's resolution. The result is the integral of both densities times that span.
    """
    total_size = left_size + right_size
    size_balance = (left_size / total_size) * (right_size / total_size)
    occupancy_factor = 1 - np.exp(-total_size / BUCKETS) * (1 + total_size / BUCKETS)
    return (
        BUCKETS * size_balance * occupancy_factor / (2 * np.log(2) * 2**MANTISSA_BITS)
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed pseudorandom probe sequence.

    Without densification, short texts would collide on bands that contain only empty buckets.
    """
    probe_order = np.argsort(
        splitmix64(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS), axis=0
    )
    dense = registers.astype(np.uint64)
    rows, buckets = np.nonzero(registers == 0)
    for probes in probe_order:
        probed_registers = registers[rows, probes[buckets]]
        dense[rows, buckets] = (probes[buckets] + 1) << 16 | probed_registers
        rows = rows[probed_registers == 0]
        buckets = buckets[probed_registers == 0]
    return dense
