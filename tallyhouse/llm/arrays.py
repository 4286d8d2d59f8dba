"""Vectorized word tokenization and hashing over Arrow batches, without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2**20

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine hash arrays element-wise into one hash per sequence. Array i holds element i of every sequence."""
    base = mix64(np.array([seed]))[0] | np.uint64(1)
    hash_arrays = iter(hash_arrays)
    combined = next(hash_arrays).astype(np.uint64)
    for hashes in hash_arrays:
        combined *= base
        combined += hashes
    return mix64(combined)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Hash the window of ``width`` elements at each start index."""
    return combine_hashes((hashes[offset:][starts] for offset in range(width)), seed)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in ascending value order, and each element's code in that order."""
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    codes = np.empty(len(values), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return order[is_first], codes


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``chunk_bytes`` of ``text`` each, to bound working memory."""
    for batch in batches:
        starts = np.flatnonzero(
            is_run_start(to_byte_buffers(batch["text"])[1][:-1] // chunk_bytes)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def to_byte_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers. Inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text i spans word indices ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    byte_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        data, offsets = to_byte_buffers(texts)
        return cls.marked(data, offsets, (data != 32) & (data - np.uint8(9) > 4))

    @classmethod
    def marked(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        in_word: np.ndarray,
        *split_offsets: np.ndarray
    ) -> "Words":
        """Tokenize into runs of bytes where ``in_word`` is true, also splitting before each of ``split_offsets``."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[np.concatenate([offsets, *split_offsets])] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            _hash_bytes(data, starts, ends + 1 - starts),
            starts,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each byte range in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[pos] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) // 8
    idx = np.repeat(long_idx, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
    hashes[long_idx] += sum_segments(
        hash_chunks(starts[idx] + offsets, lengths[idx] - offsets),
        lengths_to_offsets(extra_chunks),
    )
    return hashes
