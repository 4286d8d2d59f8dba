"""Edit-distance similarity self-join on lines, using segment partitioning.

See Li et al., "Pass-Join" (2011). Each line is split into ``max_edits + 1`` segments, so any match contains at least
one segment unchanged. Segments are indexed along with their segment number and the line length. Each line probes the
index with the few substrings that could match a segment from a line of equal or shorter length.

Templated lines share most of their segments, which creates hot keys. For these keys, the shared segment is removed
and the remainders, which contain all the edits, are partitioned recursively. The number of comparisons per line
therefore depends on its length rather than on the corpus size.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.skew import (
    after_fan_out,
    repartition_for_fan_out,
    adaptive_skew_join,
)
from tallyhouse.storage.scratch import materialize_and_count, materialize_large

# Lines sharing a segment key are salted into buckets of about this size to spread frequent keys across tasks.
LINES_PER_SALT_BUCKET = 500

_BITMAP_WORDS = 2**21

# Yields (segment number, length of this line minus that of the indexed line, shift of the segment in this line).
_SegmentGenerator = Callable[[int], Iterator[tuple[int, int, int]]]


def line_id(line: Column) -> Column:
    """Return a 128-bit content hash that identifies the line."""
    return F.unhex(F.md5(line))


def find_similar_lines(
    lines: DataFrame, max_edits: int, lane_lines: int = LINES_PER_SALT_BUCKET
) -> DataFrame:
    """Find all unique pairs of distinct ``line`` values within ``max_edits`` of each other.

    Returns the ``line_id`` of each side as ``left`` and ``right``, and their edit distance as ``edits``. The input
    is scanned several times and may contain duplicates.
    """
    lines = lines.select("line", F.length("line").alias("length"))
    candidate_lines = filter_by_hashes(
        lines.withColumn("hash", F.xxhash64("line")),
        _find_candidate_hashes(lines, max_edits),
    )
    derived_columns = {
        "id": line_id(F.col("line")),
        "parities": _parity_signatures(F.col("line")),
    }
    texts = materialize_large(
        candidate_lines.drop("hash").distinct().withColumns(derived_columns)
    )
    pairs = _candidates(texts, max_edits, lane_lines)
    for side in ("left", "right"):
        pairs = adaptive_skew_join(
            pairs, texts.selectExpr(f"id AS `{side}`", f"line AS {side}_line"), [side]
        )
    edits = banded_edit_distance(F.col("left_line"), F.col("right_line"), max_edits)
    # Drop nulls by exploding a zero- or one-element array, since a filter would evaluate the distance twice.
    return materialize_large(
        pairs.select(
            "left", "right", F.explode(F.array_compact(F.array(edits))).alias("edits")
        )
    )


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance in code points, or null if it exceeds ``max_edits``.

    Uses the bit-parallel recurrence of Wu and Manber (1992) on a diagonal band. Bit b of mask e is set when the first
    j characters of ``right`` are within e edits of the first ``j + b - max_edits`` characters of ``left``.
    """
    if not 0 <= max_edits < 15:
        raise ValueError("The band must fit 30 bits")
    band = range(2 * max_edits + 1)
    edit_counts = range(max_edits + 1)

    def build_state(masks: list[Column]) -> Column:
        return F.struct(
            *(mask.alias(f"within_{edits}") for edits, mask in enumerate(masks))
        )

    def build_match_mask(chars: Column, char: Column, pos: Column) -> Column:
        return sum(
            F.when(F.get(chars, pos + (bit - max_edits)) == char, 1 << bit).otherwise(0)
            for bit in band
        )

    def advance(state: Column, match_mask: Column) -> Column:
        next_masks = [state["within_0"].bitwiseAND(match_mask)]
        for edits in edit_counts[1:]:
            prev_mask = state[f"within_{edits - 1}"]
            edit_mask = prev_mask.bitwiseOR(F.shiftright(prev_mask, 1)).bitwiseOR(
                F.shiftleft(next_masks[-1], 1)
            )
            next_masks.append(
                state[f"within_{edits}"].bitwiseAND(match_mask).bitwiseOR(edit_mask)
            )
        return build_state(next_masks)

    def extract_distance(state: Column) -> Column:
        bit = F.length(left) - F.length(right) + max_edits
        distance = F.coalesce(
            *(
                F.when(F.bit_get(state[f"within_{edits}"], bit) == 1, edits)
                for edits in edit_counts
            )
        )
        return F.when(bit.between(band[0], band[-1]), distance)

    match_masks = let(
        _split_chars(left),
        lambda left_chars: F.transform(
            _split_chars(right),
            lambda char, pos: build_match_mask(left_chars, char, pos),
        ),
    )
    initial_state = build_state(
        [F.lit((2 ** (edits + 1) - 1) << max_edits) for edits in edit_counts]
    )
    return F.aggregate(match_masks, initial_state, advance, extract_distance)


def _find_candidate_hashes(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``hash`` of each line that shares a key with another, without building pairs or shuffling text.

    Each line also probes its own segments, so the minimum and maximum line hash per key are sufficient.
    """
    lines = lines.withColumn("hash", F.xxhash64("line"))
    index, probes = (
        _explode_segment_keys(lines, segment_generator, max_edits).select("hash", "key")
        for segment_generator in (_iter_segments, _probes)
    )
    index = index.groupBy("key").agg(
        F.min("hash").alias("low"), (F.min("hash") != F.max("hash")).alias("is_shared")
    )
    hits = adaptive_skew_join(probes, after_fan_out(index), ["key"]).filter(
        "is_shared OR low != hash"
    )
    return materialize_large(
        hits.select(F.explode(F.array("hash", "low")).alias("hash")).distinct()
    )


def filter_by_hashes(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """Semi-join ``lines`` to ``hashes``, using a fixed-size bitmap to drop most non-matches before the shuffle."""
    word_index = F.expr(f"pmod(shiftright(hash, 6), {_BITMAP_WORDS}) AS word")
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = F.broadcast(
        hashes.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    prefiltered_df = (
        lines.select("*", word_index)
        .join(bitmap, "word")
        .filter(F.col("bits").bitwiseAND(bit_mask) != 0)
    )
    return adaptive_skew_join(
        prefiltered_df.select(lines.columns), hashes, ["hash"], "semi"
    )


def _candidates(texts: DataFrame, max_edits: int, lane_lines: int) -> DataFrame:
    """Return the distinct pairs that share a key at the final partitioning level and pass the parity filter."""
    index = probes = texts.selectExpr(
        "struct(length, id, parities) AS whole", "0L AS key", "line", "length"
    )
    # Even when a line is partitioned exhaustively, its row fan-out is less than the square of its length.
    is_hot_key = F.expr(
        f"count(1) > greatest({lane_lines:d}, pow(min(length), 2)) AND min(length) > {max_edits:d}"
    )
    candidate_dfs = []
    while True:
        index, probes = _explode_remainders(
            index, _iter_segments, max_edits
        ), _explode_remainders(probes, _probes, max_edits)
        key_stats = index.groupBy("key").agg(
            F.ceil(F.count("*") / lane_lines).alias("lanes"),
            is_hot_key.alias("crowded"),
        )
        key_stats, num_hot_keys = materialize_and_count(key_stats, F.col("crowded"))
        sides = [
            adaptive_skew_join(after_fan_out(side), key_stats, ["key"])
            for side in (index, probes)
        ]
        candidate_dfs.append(
            _close_pairs(*(side.filter("NOT crowded") for side in sides), max_edits)
        )
        if not num_hot_keys:
            return union_all(candidate_dfs).distinct()
        index, probes = (
            materialize_large(side.filter("crowded").select(index.columns).distinct())
            for side in sides
        )


def _close_pairs(index: DataFrame, probes: DataFrame, max_edits: int) -> DataFrame:
    index = index.selectExpr(
        "key", "whole AS indexed", "pmod(xxhash64(whole.id), lanes) AS lane"
    )
    probes = probes.selectExpr(
        "key", "whole AS probe", "explode(sequence(0, lanes - 1)) AS lane"
    )
    joined_df = repartition_for_fan_out(probes, "key", "lane").join(
        after_fan_out(index), ["key", "lane"]
    )
    candidate_pairs = joined_df.filter(
        "(probe.length > indexed.length OR probe.id < indexed.id)"
        f" AND bit_count(probe.parities.letters ^ indexed.parities.letters) <= {2 * max_edits:d}"
        f" AND bit_count(probe.parities.pairs ^ indexed.parities.pairs) <= {4 * max_edits:d}"
    )
    return candidate_pairs.select(
        F.col("probe.id").alias("left"), F.col("indexed.id").alias("right")
    ).distinct()


def _explode_segment_keys(
    lines: DataFrame, segment_generator: _SegmentGenerator, max_edits: int
) -> DataFrame:
    """Explode each line into one row per generated segment, with its ``start``, ``end`` and join ``key``."""
    # UTF-32 is fixed-width, so a substring can be located without scanning the line. The generator expression
    # references the encoded column so that Spark encodes each line once rather than once per segment.
    segments_sql = ", ".join(f"struct{spec}" for spec in segment_generator(max_edits))
    encoded_df = lines.withColumn("wide", F.encode("line", "UTF-32"))
    exploded_df = encoded_df.selectExpr(
        "*",
        f"inline(if(length(wide) >= 0, array({segments_sql}), NULL)) AS (segment, shorter, shift)",
    )
    return exploded_df.selectExpr(
        *lines.columns,
        f"int(bigint(length - shorter) * segment div {max_edits + 1}) + shift AS start",
        f"int(bigint(length - shorter) * (segment + 1) div {max_edits + 1}) + shift AS end",
        "xxhash64(length - shorter, segment, substring(wide, 4 * start + 1, 4 * (end - start))) AS key",
    )


def _explode_remainders(
    lines: DataFrame, segment_generator: _SegmentGenerator, max_edits: int
) -> DataFrame:
    """Emit one row per generated segment, with that segment hashed into ``key`` and removed from ``line``."""
    return _explode_segment_keys(
        lines.withColumnRenamed("key", "parent"), segment_generator, max_edits
    ).selectExpr(
        "whole",
        "xxhash64(parent, key) AS key",
        "left(line, start) || substr(line, end + 1) AS line",
        "length - (end - start) AS length",
    )


def _iter_segments(max_edits: int) -> Iterator[tuple[int, int, int]]:
    return ((segment, 0, 0) for segment in range(max_edits + 1))


def _probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield the ``(segment, length_diff, shift)`` combinations to probe.

    Some unchanged segment i has at most i edits before it and ``max_edits - i`` after it, which bounds its shift.
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            remaining_edits = max_edits - segment
            for shift in range(
                max(-segment, length_diff - remaining_edits),
                min(segment, length_diff + remaining_edits) + 1,
            ):
                yield segment, length_diff, shift


def _parity_signatures(line: Column) -> Column:
    """Compute the parity of character (``letters``) and bigram (``pairs``) counts in each of 64 hash buckets.

    One edit flips at most two bits of the character signature and four bits of the bigram signature.
    """

    def compute_parity(hashes: Column) -> Column:
        one = F.lit(1).cast("long")
        return F.aggregate(
            hashes,
            one,
            lambda acc, hash_value: acc.bitwiseXOR(
                F.call_function("shiftleft", one, hash_value)
            ),
        )

    def build_signatures(char_hashes: Column) -> Column:
        bigram_hashes = F.transform(
            char_hashes,
            lambda char_hash, i: F.hash(char_hash, F.get(char_hashes, i + 1)),
        )
        return F.struct(
            compute_parity(char_hashes).alias("letters"),
            compute_parity(bigram_hashes).alias("pairs"),
        )

    return let(
        F.transform(_split_chars(line), lambda char: F.hash(char)), build_signatures
    )


def _split_chars(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")
