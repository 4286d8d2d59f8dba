"""Locality-sensitive hashing for edit distance, using the CGK embedding.

See Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing edit distance in the low
distance regime" (2016), and Zhang and Zhang, "EmbedJoin" (2017). A random walk emits the current symbol, then stays
or advances based on a hash of the step and the symbol. Walks over similar sequences realign after each edit, so a
small edit distance maps to a small Hamming distance, and similar pairs can be found by sampling positions.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np

from tallyhouse.llm import arrays

TABLES_PER_WALK = 16
SAMPLED_POSITIONS = 3

_TRIALS = 2_000


def embed(symbols: np.ndarray, starts: np.ndarray, width: int, walk: int) -> np.ndarray:
    """Embed windows of ``width`` hashed symbols with one CGK walk. Returns one zero-padded column per window."""
    multipliers = arrays.mix64((walk << 32) + np.arange(2 * width)) | np.uint64(1)
    embeddings = np.zeros((len(multipliers), len(starts)), np.uint64)
    positions = starts.copy()
    ends = starts + width
    for output, multiplier in zip(embeddings, multipliers):
        np.multiply(symbols.take(positions, mode="clip"), positions < ends, out=output)
        positions += (output * multiplier).view(np.int64) < 0
    return embeddings


def compute_lsh_keys(
    symbols: np.ndarray, starts: np.ndarray, width: int, walk: int
) -> np.ndarray:
    """Compute the LSH keys for one walk, with one row per hash table and one column per window."""
    embeddings = embed(symbols, starts, width, walk)
    sample_hashes = arrays.mix64(
        ~((walk << 32) + np.arange(SAMPLED_POSITIONS * TABLES_PER_WALK))
    ).reshape(SAMPLED_POSITIONS, -1)
    return arrays.combine_hashes(
        embeddings[row % np.uint64(len(embeddings))] + row[:, None]
        for row in sample_hashes
    )


@cache
def walks_for_recall(width: int, edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach ``recall`` on windows with ``edits`` random edits.

    The theoretical bound is loose, so this uses a simulation. Actual recall is higher because a real search also
    probes neighbouring windows.
    """
    rng = np.random.default_rng(0)
    originals = rng.integers(1, 2**63, (_TRIALS, width + edits)).astype(np.uint64)
    mutated, positions, trials = (
        originals.copy(),
        np.arange(width + edits),
        np.arange(_TRIALS),
    )
    for _ in range(edits):
        # Shifting the suffix by -1, 0 or 1 produces an insertion, a substitution or a deletion, respectively.
        edit_pos = rng.integers(0, width, _TRIALS)
        shift = rng.integers(-1, 2, _TRIALS)
        source_indices = positions + shift[:, None] * (positions >= edit_pos[:, None])
        mutated = np.take_along_axis(
            mutated, source_indices.clip(0, positions[-1]), axis=1
        )
        mutated[trials[shift < 1], edit_pos[shift < 1]] = rng.integers(
            1, 2**63, np.count_nonzero(shift < 1)
        )
    missed_starts, num_walks = trials * len(positions), 0
    while len(missed_starts) > (1 - recall) * _TRIALS:
        original_keys, mutated_keys = (
            compute_lsh_keys(side.ravel(), missed_starts, width, num_walks)
            for side in (originals, mutated)
        )
        missed_starts, num_walks = (
            missed_starts[(original_keys != mutated_keys).all(axis=0)],
            num_walks + 1,
        )
    return num_walks


def find_closest_substring(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Uses Myers's exact bit-vector algorithm (1999). Ties are resolved by the earliest end offset.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_plus = full_mask
    vert_minus = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_plus) + vert_plus) ^ vert_plus)
            | match_mask
            | vert_minus
        )
        horiz_plus = vert_minus | ~(diag_zero | vert_plus)
        horiz_minus = vert_plus & diag_zero
        distance += bool(horiz_plus & last_bit) - bool(horiz_minus & last_bit)
        vert_plus = ((horiz_minus << 1) | ~(diag_zero | (horiz_plus << 1))) & full_mask
        vert_minus = (horiz_plus << 1) & diag_zero & full_mask
        best = min(best, (distance, end))
    return best
