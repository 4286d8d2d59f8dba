"""Detect benchmark contamination: documents that contain an exact or near-exact copy of a benchmark item.

Each text is scanned with sliding windows of roughly the item length. Candidates are generated with the CGK embedding
and repeated bit sampling, then verified by exact edit distance against the full item. A prefilter skips windows that
share too few bigrams with the benchmark. An edit changes at most two bigrams, so the prefilter does not reduce recall.

Matching ignores case and punctuation. In scripts written without spaces, such as Chinese, Japanese and Thai, each
character counts as a word. Null and empty texts never match. Items with a null text or fewer than ``min_words``
words are ignored to avoid chance matches. Document and item ids may be null or duplicated, and duplicate rows get
the same result. If either table is empty, nothing is contaminated. Texts and items are never truncated, and ties
in edit distance are resolved in favour of the earliest match.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import Words
from tallyhouse.llm.corpus import (
    document_key,
    select_id_and_text,
    record,
    unpack_records,
)
from tallyhouse.llm.edit_embedding import (
    find_closest_substring,
    compute_lsh_keys,
    walks_for_recall,
)
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.storage.scratch import materialize_large

# Each item is indexed with the largest window width that fits it. Longer items are split into segments.
_WINDOW_WIDTHS = sorted({round(1.2**power) for power in range(4, 24)})
_PAIR_BITS = 24
_WINDOW_BATCH_SIZE = 16_384
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x1AAF),  # Tai scripts, Buginese
    (0x1B00, 0x1B7F),  # Balinese
    (0x2E80, 0x312F),  # Radicals, CJK punctuation, kana, Bopomofo
    (0x3190, 0xA4CF),  # Han, Yi
    (0xA980, 0xA9FF),  # Javanese, Myanmar extensions
    (0xAA60, 0xAADF),  # Myanmar extensions, Tai Viet
    (0xF900, 0xFAFF),  # Compatibility Han
    (0xFE10, 0xFE1F),  # Vertical punctuation
    (0xFE30, 0xFE6F),  # Compatibility and small punctuation
    (0xFF00, 0xFF9F),  # Full-width forms, half-width kana
    (0xFFE0, 0xFFEF),  # Full-width symbols
    (0x1AFF0, 0x1B2FF),  # Rare kana, Nushu
    (0x20000, 0x3FFFF),  # Rare Han
)
_LETTER, _SIGN = 1, 2


@dataclass(frozen=True)
class MatchTolerance:
    """Match threshold and target recall for contamination detection.

    A match may differ in at most ``edit_share`` of the item's words. Exact matches are always found, and matches at
    the threshold with probability ``recall``. The corpus is scanned once per ``block_bytes`` of distinct items.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    block_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share <= 0.3 and 0 < self.recall < 1 and self.min_words >= 2
        ):
            raise ValueError(
                "Needs an edit share of 0 to 0.3, a recall between 0 and 1, and two words at least"
            )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Add or replace the ``contaminated`` and ``matches`` columns. ``benchmark`` must have ``item_id`` and ``text``.

    Each match holds the ``item_id``, plus the edit distance (``edits``) and exclusive end offset (``end_word``) of
    the item's closest occurrence.
    """
    items = benchmark.select("item_id", F.xxhash64("text").alias("item")).distinct()
    matches_df = adaptive_skew_join(
        _matches(documents, benchmark, tolerance), items, ["item"]
    )
    matches = F.sort_array(F.collect_set(F.struct("item_id", "edits", "end_word")))
    joined_df = adaptive_skew_join(
        _to_keyed_records(documents),
        matches_df.groupBy("key").agg(matches.alias("matches")),
        ["key"],
        "left",
    )
    result_columns = {
        "contaminated": F.col("matches").isNotNull(),
        "matches": F.coalesce("matches", F.array()),
    }
    return unpack_records(joined_df.withColumns(result_columns), *result_columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return the rows that contain no benchmark item, with all columns unchanged."""
    return unpack_records(
        _to_keyed_records(documents).join(
            _matches(documents, benchmark, tolerance), "key", "anti"
        )
    )


def _to_keyed_records(documents: DataFrame) -> DataFrame:
    return documents.select(document_key().alias("key"), record(documents))


def _matches(
    documents: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Return each match's document ``key``, ``item`` hash, ``edits`` and ``end_word``, searching items in blocks."""
    items = materialize_large(
        benchmark.select("text", F.xxhash64("text").alias("item")).dropna().distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / tolerance.block_bytes
    )
    texts = select_id_and_text(documents, document_key().alias("key"))
    schema = (
        "key struct<doc_id long, text_hash long>, item long, edits long, end_word long"
    )

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod("item", F.lit(num_blocks)) == block_id
        ).toArrow()
        index = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(block_items, tolerance)
        )
        matches_df = materialize_large(
            texts.mapInArrow(lambda batches: index.value.search(batches), schema)
        )
        index.destroy()
        return matches_df

    return union_all(map(search_block, range(num_blocks)))


class _LshTables:
    """LSH tables for item windows of a single width, allowing up to ``edits`` edits per window."""

    def __init__(
        self,
        symbols: np.ndarray,
        width: int,
        windows: list[tuple[int, int, int]],
        tolerance: MatchTolerance,
    ):
        items, starts, edits = np.array(windows).T
        self.width, self.edits = width, edits.max()
        self.walks = walks_for_recall(
            width,
            min(self.edits, round(tolerance.edit_share * width)),
            tolerance.recall,
        )
        keys = np.concatenate(
            [
                compute_lsh_keys(symbols, starts, width, walk)
                for walk in range(self.walks)
            ]
        ).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = items[order % len(items)].astype(np.int32)

    def look_up(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each walk, the indices of the items and query windows that share an LSH key."""
        for walk in range(self.walks):
            keys = compute_lsh_keys(symbols, starts, self.width, walk).ravel()
            bucket_starts = arrays.find(self.keys, keys)
            hits = np.flatnonzero(bucket_starts >= 0)
            counts = (
                np.searchsorted(self.keys, keys[hits], "right") - bucket_starts[hits]
            )
            yield self.items[
                arrays.concat_ranges(bucket_starts[hits], counts)
            ], np.repeat(hits % len(starts), counts)


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance) -> None:
        self.ids = items["item"].to_numpy()
        self.words = _tokenize(items["text"])
        self.edits = (self.words.counts * tolerance.edit_share + 1e-9).astype(np.int64)
        self.pair_slots = arrays.distinct(_hash_bigrams(self.words.hashes))
        windows_by_width = defaultdict(list)
        for item in np.flatnonzero(self.words.counts >= tolerance.min_words):
            start, end = self.words.bounds[item : item + 2]
            # By the pigeonhole principle, at least one segment has at most edits // num_segments edits.
            num_segments = math.ceil((end - start) / _WINDOW_WIDTHS[-1])
            segment_length = (end - start) // num_segments
            width = max(width for width in _WINDOW_WIDTHS if width <= segment_length)
            segment_starts = start + segment_length * np.arange(num_segments)
            windows_by_width[width] += [
                (item, pos, self.edits[item] // num_segments)
                for pos in {*segment_starts, *(segment_starts + segment_length - width)}
            ]
        self.tables = [
            _LshTables(self.words.hashes, width, windows, tolerance)
            for width, windows in windows_by_width.items()
        ]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_item_bigram = np.zeros(2**_PAIR_BITS, bool)
        is_item_bigram[self.pair_slots] = True
        for chunk in arrays.split_batches(batches, 4 * arrays.CHUNK_BYTES):
            words, best_matches = _tokenize(chunk["text"]), {}
            for row, item, start, end in self._stretches(
                words, self._candidates(words, is_item_bigram)
            ):
                pattern = self.words.hashes[
                    self.words.bounds[item] : self.words.bounds[item + 1]
                ].tolist()
                span = words.hashes[start:end].tolist()
                # Each word missing from the span costs an edit. This lower bound prunes nearly all chance collisions.
                if len(set(pattern).difference(span)) > self.edits[item]:
                    continue
                edits, match_end = find_closest_substring(pattern, span)
                if edits <= self.edits[item]:
                    match = edits, start + match_end - words.bounds[row]
                    best_matches[row, item] = min(
                        match, best_matches.get((row, item), match)
                    )
            if best_matches:
                rows, items, edits, ends = np.array(
                    [key + match for key, match in best_matches.items()], np.int64
                ).T
                columns = [chunk["key"].take(rows), self.ids[items], edits, ends]
                yield pa.record_batch(
                    columns, names=["key", "item", "edits", "end_word"]
                )

    def _candidates(self, words: Words, is_item_bigram: np.ndarray) -> np.ndarray:
        """Return the windows that collide with an item, encoded as sorted ``item * 2**32 + start`` values."""
        cumulative_hits = arrays.lengths_to_offsets(
            is_item_bigram[_hash_bigrams(words.hashes)]
        ).astype(np.int32)
        remaining_words = words.room()
        candidates = [np.zeros(0, np.int64)]
        for tables in self.tables:
            num_bigrams = tables.width - 1
            valid_starts = np.flatnonzero(
                cumulative_hits[num_bigrams:] - cumulative_hits[:-num_bigrams]
                >= num_bigrams - 2 * tables.edits
            )
            valid_starts = valid_starts[remaining_words[valid_starts] >= tables.width]
            for offset in range(0, len(valid_starts), _WINDOW_BATCH_SIZE):
                starts = valid_starts[offset : offset + _WINDOW_BATCH_SIZE]
                hits = tables.look_up(words.hashes, starts)
                candidates += [
                    arrays.distinct(
                        (items.astype(np.int64) << 32) + starts[window_indices]
                    )
                    for items, window_indices in hits
                ]
        return arrays.distinct(np.concatenate(candidates))

    def _stretches(
        self, words: Words, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the ``(row, item, start, end)`` word spans that could contain a match, merging overlapping spans."""
        items, starts = np.divmod(candidates, 2**32)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        max_lengths = (self.words.counts + self.edits)[items]
        span_starts = np.maximum(starts - max_lengths, words.bounds[rows])
        span_ends = np.minimum(starts + max_lengths, words.bounds[rows + 1])
        is_new_span = arrays.is_run_start(items, rows) | (
            span_starts > np.roll(span_ends, 1)
        )
        return zip(
            rows[is_new_span],
            items[is_new_span],
            span_starts[is_new_span],
            span_ends[np.roll(is_new_span, -1)],
        )


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase alphanumeric tokens, with one token per character in scripts without spaces."""
    data, offsets = arrays.to_byte_buffers(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    # In UTF-8, Latin-1 symbols begin with C2, and typographic quotes, dashes and spaces with E2 80.
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    in_word[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    starts, sizes, code_points = _decode_wide_characters(data)
    char_types = _build_unspaced_char_table()[code_points]
    in_word[
        arrays.concat_ranges(starts[char_types == _SIGN], sizes[char_types == _SIGN])
    ] = False
    return Words.marked(
        data,
        offsets,
        in_word,
        starts[char_types == _LETTER],
        (starts + sizes)[char_types == _LETTER],
    )


def _decode_wide_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, size and code point of each three- or four-byte UTF-8 character."""
    starts = np.flatnonzero(data >= 0xE0)
    lead, second, third, fourth = (
        data.take(starts + offset, mode="clip").astype(np.int32) & 0x3F
        for offset in range(4)
    )
    is_four_byte = lead >= 0x30
    leading_bits = (lead & 0x0F) << 12 | second << 6 | third
    return (
        starts,
        3 + is_four_byte,
        np.where(is_four_byte, leading_bits << 6 | fourth, leading_bits),
    )


@cache
def _build_unspaced_char_table() -> np.ndarray:
    """Build a code point lookup table: ``_LETTER`` or ``_SIGN`` for scripts without spaces, otherwise 0."""
    char_types = np.zeros(0x110000, np.uint8)
    for first, last in _UNSPACED_SCRIPT_RANGES:
        categories = (
            unicodedata.category(chr(code_point))
            for code_point in range(first, last + 1)
        )
        char_types[first : last + 1] = [
            _SIGN if category[0] in "PSZ" else _LETTER for category in categories
        ]
    return char_types


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return (
        arrays.combine_hashes([hashes[:-1], hashes[1:]]) >> np.uint64(64 - _PAIR_BITS)
    ).view(np.int64)
