"""Shingle sets and HyperMinHash sketches for a batch of texts.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). Hashes are partitioned into buckets, and a register
stores each bucket's minimum in floating point: a leading-zero count and the bits after the first set bit. This takes
16 bits instead of 64, so registers can collide by chance. The Jaccard estimate corrects for these collisions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Words

BUCKET_BITS = 8
MANTISSA_BITS = 10
REGISTERS = 2**BUCKET_BITS

# Maximum probability that LSH banding misses a pair whose similarity is exactly at the threshold.
MISS_RATE = 3e-6

_FRACTION_BITS = 53
_STANDARD_ERRORS = 6
_DENSIFICATION_ORDER = np.argsort(
    arrays.mix64(np.arange(REGISTERS**2)).reshape(REGISTERS, REGISTERS), axis=0
)


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, where ``hashes[bounds[i]:bounds[i + 1]]`` holds the sorted hashes of set i."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Build the set of ``width``-word shingles for each text after ASCII lowercasing.

        A text with at least one but fewer than ``width`` words yields a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
        starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        hashes = arrays.hash_windows(
            padded, arrays.concat_ranges(starts, counts), width
        )
        bounds = arrays.lengths_to_offsets(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_first_occurrence = arrays.is_run_start(hashes)
        is_first_occurrence[bounds[:-1][counts > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            arrays.lengths_to_offsets(is_first_occurrence)[bounds],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[np.ndarray]:
        """Return a 128-bit hash of each set as two arrays of 64-bit halves."""
        halves = (self.hashes, arrays.mix64(self.hashes))
        return [
            arrays.sum_segments(half, self.bounds).view(np.int64) for half in halves
        ]

    def registers(self) -> np.ndarray:
        """Compute one row of HyperMinHash registers per set, with 0 for empty buckets."""
        buckets = (self.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        register_indices = (
            np.repeat(np.arange(len(self.sizes)) * REGISTERS, self.sizes) + buckets
        )
        is_minimum = arrays.is_run_start(register_indices)
        hash_suffixes = (
            self.hashes[is_minimum] << np.uint64(BUCKET_BITS)
        ) >> np.uint64(64 - _FRACTION_BITS)
        fraction, exponent = np.frexp(hash_suffixes.astype(np.float64))
        mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(
            np.int64
        ) % 2**MANTISSA_BITS
        registers = np.zeros(len(self.sizes) * REGISTERS, np.uint16)
        registers[register_indices[is_minimum]] = (
            (_FRACTION_BITS - exponent + 1) << MANTISSA_BITS
        ) + mantissa
        return registers.reshape(-1, REGISTERS)


def max_band_width(threshold: float) -> int:
    """Return the maximum number of registers per LSH band that keeps false negatives within ``MISS_RATE``."""
    widths = range(1, REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (REGISTERS // width) <= MISS_RATE
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, threshold: float) -> np.ndarray:
    """Compute one row of LSH band keys per non-empty sketch.

    Sets with a similarity of at least ``threshold`` share a key with high probability. Sketches are densified first:
    each empty register copies a non-empty one, using the same probe order for all sketches. Otherwise short texts
    would collide on their empty bands.
    """
    densified = registers.copy()
    sketch_ids, bucket_ids = np.nonzero(registers == 0)
    for source_buckets in _DENSIFICATION_ORDER:
        fill_values = densified[sketch_ids, bucket_ids] = registers[
            sketch_ids, source_buckets[bucket_ids]
        ]
        sketch_ids = sketch_ids[fill_values == 0]
        bucket_ids = bucket_ids[fill_values == 0]
        if not len(sketch_ids):
            break
    width = max_band_width(threshold)
    register_hashes = arrays.mix64(densified + (np.arange(REGISTERS) << 16))[
        :, : REGISTERS // width * width
    ]
    return (
        register_hashes.reshape(len(registers), REGISTERS // width, width)
        .sum(axis=2)
        .view(np.int64)
    )


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity to each other sketch, correcting for the collisions expected at these set sizes."""
    num_matches, num_occupied = _count_register_matches(sketch, other_sketches)
    # Bucket minima are exponentially distributed. Each leading-zero count spans 2**MANTISSA_BITS equal-width bins.
    rate = size / REGISTERS
    other_rates = other_sizes[:, None] / REGISTERS
    lower_bounds = 0.5 ** np.arange(1, 33)
    interval_probs = np.exp(-(rate + other_rates) * lower_bounds) - np.exp(
        -(rate + other_rates) * 2 * lower_bounds
    )
    collision_probs = (
        rate
        * other_rates
        / (rate + other_rates)
        * interval_probs
        * lower_bounds
        / 2**MANTISSA_BITS
    )
    return (num_matches - REGISTERS * collision_probs.sum(axis=1)) / num_occupied


def select_candidates(
    threshold: float,
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return the indices of the other sketches whose Jaccard estimate is not significantly below ``threshold``."""
    num_matches, num_occupied = _count_register_matches(sketch, other_sketches)
    min_similarity = (
        threshold
        - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_occupied)
        - 1 / num_occupied
    )
    # The collision correction only lowers an estimate, so skip it for sketches already below the cutoff.
    candidates = np.flatnonzero(num_matches >= min_similarity * num_occupied)
    return candidates[
        estimate_jaccard(
            sketch, size, other_sketches[candidates], other_sizes[candidates]
        )
        >= min_similarity[candidates]
    ]


def _count_register_matches(
    sketch: np.ndarray, other_sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the matching non-empty registers and the registers that are non-empty in either sketch."""
    num_occupied = np.count_nonzero(other_sketches | sketch, axis=1)
    return (
        np.count_nonzero(other_sketches == sketch, axis=1) - (REGISTERS - num_occupied),
        num_occupied,
    )
