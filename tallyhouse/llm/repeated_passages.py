"""Passage-level deduplication: remove passages seen in an earlier document, using difference-cover anchors.

A difference cover is a set of residues, modulo a period, whose differences give every residue. For any two start
positions, some shift smaller than the period therefore moves both onto the cover. Short word n-grams (anchors) are
hashed only at cover positions, and two equal windows are guaranteed to contain an equal anchor at the same offset.
Only anchors that occur more than once are extended, in both directions, to the windows that contain them. Equal
windows are then grouped by a 128-bit hash. Occurrences are never compared pairwise, however common a passage is.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Words
from tallyhouse.llm.blocks import (
    BLOCK_BYTES,
    BlockGroup,
    Parcels,
    hash_to_bucket,
    map_block_groups,
    expand_duplicates,
)
from tallyhouse.llm.corpus import select_id_and_text

# Perfect difference sets by period. No smaller covers exist.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, parcel_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` and ``n_removed`` for every row; other columns are
    ignored. N-grams are matched against the original input. Each word is removed with its trailing whitespace, and
    all other text is preserved. Null texts become empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and a null id sorts last. Texts are searched in full regardless of length.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    batches = Parcels.deal(select_id_and_text(documents), parcel_bytes)
    search = _PassageSearch(window, batches.count)
    shared_anchors = map_block_groups(
        _flag_shared_anchors, batches.send(search.send_anchors)
    )
    duplicate_windows = map_block_groups(
        _flag_duplicate_windows, batches.send(search.send_windows, shared_anchors)
    )
    schema = "doc_id long, text string, n_words long, n_removed long, copies long"
    return expand_duplicates(
        batches.apply(search.cut, schema, shared_anchors, duplicate_windows)
    )


@dataclass(frozen=True)
class _PassageSearch:
    """The three passes over a batch. Each recomputes the previous one, which is cheaper than shuffling positions."""

    window: int
    buckets: int

    @property
    def period(self) -> int:
        """The longest period that keeps anchors at least half a window long, so that coincidental matches are rare."""
        return max(
            period for period in DIFFERENCE_COVERS if 2 * period <= self.window + 1
        )

    def send_anchors(self, batch: pa.Table, group: BlockGroup):
        keys = arrays.distinct(self._anchors(Words.of(batch["text"]))[1])
        return group.send("anchors", hash_to_bucket(keys, self.buckets), keys)

    def send_windows(self, batch: pa.Table, group: BlockGroup):
        words = Words.of(batch["text"])
        starts = self._extended(words, group)
        high, low, min_ids, _ = _min_id_per_key(
            *self._keys(words, starts), _get_doc_ids(batch)[words.owners()[starts]]
        )
        return group.send(
            "windows", hash_to_bucket(high, self.buckets), high, low, min_ids
        )

    def cut(self, batch: pa.Table, group: BlockGroup) -> pa.Table:
        words = Words.of(batch["text"])
        starts = self._extended(words, group)
        doc_ids = _get_doc_ids(batch)[words.owners()[starts]]
        high, _, min_ids, key_idx = _min_id_per_key(*self._keys(words, starts), doc_ids)
        (earlier_in_other_batch,) = group.answers(
            "windows", hash_to_bucket(high, self.buckets), 1
        )
        duplicate_starts = starts[
            (earlier_in_other_batch[key_idx] > 0) | (min_ids[key_idx] < doc_ids)
        ]
        is_removed = _coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(words.hashes)
        )
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "text": _drop_words(batch["text"], words, is_removed),
                "n_words": words.counts,
                "n_removed": arrays.sum_segments(is_removed, words.bounds),
                "copies": batch["copies"],
            }
        )

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of the anchors. Cover positions count from the end of each text."""
        width = self.window - self.period + 1
        words_remaining = words.room()
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            in_cover[words_remaining % self.period] & (words_remaining >= width)
        )
        return starts, arrays.hash_windows(words.hashes, starts, width)

    def _extended(self, words: Words, group: BlockGroup) -> np.ndarray:
        """Return the start indices of windows that contain an anchor repeated within or across batches."""
        starts, hashes = self._anchors(words)
        unique_idx, key_idx = arrays.factorize(hashes)
        (in_other_batch,) = group.answers(
            "anchors", hash_to_bucket(hashes[unique_idx], self.buckets), 1
        )
        shared_starts = starts[
            ((in_other_batch > 0) | (np.bincount(key_idx) > 1))[key_idx]
        ]
        is_candidate = _coverage_mask(
            np.maximum(shared_starts - self.period + 1, 0),
            shared_starts + 1,
            len(words.hashes),
        )
        return np.flatnonzero(is_candidate & (words.room() >= self.window))

    def _keys(self, words: Words, starts: np.ndarray) -> list[np.ndarray]:
        return [
            arrays.hash_windows(words.hashes, starts, self.window, seed)
            for seed in (1, 2)
        ]


def _flag_shared_anchors(group: BlockGroup):
    """Flag each anchor that also occurs in another batch."""
    key_idx = arrays.factorize(*group.read("anchors", 1))[1]
    return group.answer("anchors", np.bincount(key_idx)[key_idx] > 1)


def _flag_duplicate_windows(group: BlockGroup):
    """Flag each window that occurs in another batch with a smaller document id."""
    high, low, doc_ids = group.read("windows", 3)
    _, _, min_ids, key_idx = _min_id_per_key(high, low, doc_ids)
    return group.answer("windows", min_ids[key_idx] < doc_ids)


def _get_doc_ids(batch: pa.Table) -> np.ndarray:
    return batch["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _min_id_per_key(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the high and low halves of the sorted distinct keys, the minimum id per key, and each row's key index."""
    order = np.lexsort((low, high))
    is_new = arrays.is_run_start(high[order], low[order])
    key_idx = np.empty(len(doc_ids), np.int64)
    key_idx[order] = np.cumsum(is_new) - 1
    return (
        high[order[is_new]],
        low[order[is_new]],
        np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_new)),
        key_idx,
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _drop_words(
    texts: pa.ChunkedArray, words: Words, is_removed: np.ndarray
) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from the texts."""
    data, offsets = arrays.to_byte_buffers(texts)
    ends = np.minimum(
        np.append(words.byte_starts, len(data))[1:], offsets[1:][words.owners()]
    )
    removed_bytes = np.where(is_removed, ends - words.byte_starts, 0)
    boundaries = np.column_stack(
        [words.byte_starts[is_removed], ends[is_removed]]
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    return arrays.from_byte_buffers(
        data[keep_mask],
        offsets - arrays.lengths_to_offsets(removed_bytes)[words.bounds],
    ).cast(pa.string())
