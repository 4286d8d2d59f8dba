"""Similarity self-join of lines whose edit distance is within a percentage of the longer line's length.

Extends the segment partitioning in ``edit_join`` to a threshold that grows with line length. Probing each length
separately would be cubic in the threshold, so all lines in a length class share one segment width. A line with k
allowed edits has k + 1 segments, and a matching line of equal or shorter length finds one of them unchanged using
about one probe per character. There are no false negatives: length classes only drive candidate generation, and each
pair is verified against its own threshold.

Lines that share a join key are compared in salt buckets, first by a character-bigram sketch and then by edit distance.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.edit_distance import bounded_edit_distance
from tallyhouse.llm.edit_join import (
    LINES_PER_SALT_BUCKET,
    filter_by_hashes,
    line_id,
    find_similar_lines,
)
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.skew import (
    HotKeys,
    after_fan_out,
    repartition_for_fan_out,
    adaptive_skew_join,
)
from tallyhouse.storage.scratch import materialize_large

# Length classes are assigned round-robin to this many passes, each of which frees its shuffle files before the next.
_NUM_PASSES = 4
_FILTER_BLOCKS = 2**18
_BLOCK_WORDS = 8
# Fraction of lines sampled to detect hot keys (too frequent for one task). Hot keys are still compared like any other.
_SAMPLED_SHARE = 0.01
_MIN_SAMPLED_ROWS = 10
_SKETCH_WORDS = 8
_MAX_LINE_LENGTH = 2**31 - 1


class _LengthClass(NamedTuple):
    """A range of line lengths with a common segment ``width``. Every ``span`` consecutive segments share probes."""

    shortest: int
    longest: int
    width: int
    span: int


def find_similar_lines_relative(
    lines: DataFrame,
    max_edits: int,
    percent: int,
    lane_lines: int = LINES_PER_SALT_BUCKET,
) -> DataFrame:
    """Like ``find_similar_lines``, but allow the larger of ``max_edits`` and ``percent`` of the longer line's length."""
    if not 0 <= percent <= 20:
        raise ValueError("Needs a percentage of 0 to 20")
    if not percent:
        return find_similar_lines(lines, max_edits, lane_lines)
    min_length = -(-100 * (max_edits + 1) // percent)
    # Exact duplicates have the same matches, so each distinct line is stored and probed once.
    lines = lines.select("line").distinct()
    lines = materialize_large(
        lines.selectExpr(
            "line", "bigint(length(line)) AS length", "xxhash64(line) AS hash"
        )
    )
    short_lines = materialize_large(
        lines.filter(F.col("length") < min_length).select("line")
    )
    short_pairs = find_similar_lines(short_lines, max_edits, lane_lines)

    lines = lines.filter(F.col("length") >= min_length - max_edits - 1)
    sample = materialize_large(lines.sample(_SAMPLED_SHARE, seed=0))
    classes = list(_iter_length_classes(min_length, percent))
    hits_by_pass = [
        _find_candidate_keys(lines, sample, classes[i::_NUM_PASSES], percent)
        for i in range(_NUM_PASSES)
    ]
    candidates = filter_by_hashes(
        lines, materialize_large(union_all(hits_by_pass).select("hash").distinct())
    )
    texts = materialize_large(candidates.withColumn("id", line_id(F.col("line"))))
    sketches = materialize_large(_compute_parity_sketches(texts))
    # A pair is generated only in the length class of its longer line, so there are no duplicates across passes.
    pairs = union_all(
        materialize_large(_close_pairs(hits, sketches, percent, lane_lines))
        for hits in hits_by_pass
    )
    for side in ("left", "right"):
        pairs = adaptive_skew_join(
            pairs, texts.selectExpr(f"id AS `{side}`", f"line AS {side}_line"), [side]
        )
    distance = bounded_edit_distance(
        F.col("left_line"), F.col("right_line"), F.col("allowed")
    )
    # Exploding the distance keeps the filter from computing it a second time.
    edits = F.explode(F.array(distance)).alias("edits")
    return short_pairs.unionByName(
        materialize_large(pairs.select("left", "right", edits).filter("edits >= 0"))
    )


def _iter_length_classes(min_length: int, percent: int) -> Iterator[_LengthClass]:
    """Yield length classes that grow by 25%, each with a width at which every line's segments fit within it."""
    while min_length <= _MAX_LINE_LENGTH:
        max_length = min_length + min_length // 4
        width = 100 * min_length // (min_length * percent + 100)
        max_edits = max_length * percent // 100
        # Group segments that can shift by more than their width, to avoid probing the same positions repeatedly.
        yield _LengthClass(
            min_length,
            max_length,
            width,
            1 if max_edits <= width else 4 * max_edits // width,
        )
        min_length = max_length + 1


def _find_candidate_keys(
    lines: DataFrame, sample: DataFrame, classes: Sequence[_LengthClass], percent: int
) -> DataFrame:
    """Return each join ``key`` that distinct lines may share, with each line's ``hash`` and ``is_segment`` flag.

    A line's probes include its own segments, so one shuffle of the probes finds all shared keys. Hot keys are kept
    without this check.
    """
    sample, lines = (
        _assign_length_classes(df, classes, percent) for df in (sample, lines)
    )
    bloom = materialize_large(_build_bloom_filter(_explode_segment_keys(lines)))
    # The sample is small, so shuffle its probes to avoid the memory cost of a second broadcast.
    sampled_probes = _apply_bloom_filter(after_fan_out(_probes(sample, percent)), bloom)
    hot_keys = HotKeys.find("key", sampled_probes, min_rows=_MIN_SAMPLED_ROWS)
    regular_probes, hot_probes = hot_keys.split(
        _apply_bloom_filter(_probes(lines, percent), F.broadcast(bloom))
    )
    key_window = Window.partitionBy("key")
    has_match = F.max("is_segment").over(key_window) & (
        F.min("hash").over(key_window) != F.max("hash").over(key_window)
    )
    hits = (
        regular_probes.withColumn("is_met", has_match)
        .filter("is_met")
        .drop("is_met")
        .unionByName(hot_probes)
    )
    return materialize_large(
        hits.groupBy("key", "hash").agg(F.max("is_segment").alias("is_segment"))
    )


def _assign_length_classes(
    lines: DataFrame, classes: Sequence[_LengthClass], percent: int
) -> DataFrame:
    """Tag lines with the length class they can match in, dropping the rest. The classes are too far apart to overlap."""
    cases = " ".join(
        f"WHEN length >= {length_class.shortest - length_class.shortest * percent // 100} AND length <= {length_class.longest}"
        f" THEN array(struct({', '.join(f'{value}L' for value in length_class)}))"
        for length_class in classes
    )
    lines = lines.selectExpr(
        "*", f"inline(CASE {cases} END) AS ({', '.join(_LengthClass._fields)})"
    )
    return lines.selectExpr(
        "*",
        "encode(line, 'UTF-32') AS wide",
        f"if(length >= shortest, {_max_edits_sql('length', percent)} + 1, 0) AS segments",
        f"least(longest, length * 100 div {100 - percent}) AS partner_length",
    )


def _explode_segment_keys(lines: DataFrame) -> DataFrame:
    """Return one join ``key`` row per segment of each line."""
    segments = _explode_range(
        lines.filter("segments > 0"), "0L", "segments - 1", "segment"
    )
    return segments.selectExpr("*", "segment - segment % span AS head").selectExpr(
        f"{_key('segment * width')} AS key"
    )


def _probes(lines: DataFrame, percent: int) -> DataFrame:
    """Return the ``key`` of each substring that could match a segment, from ``head`` on, of a line at least as long.

    Some unchanged segment i has i edits before it and the rest after it, which bounds its shift. The probes include
    the line's own segments.
    """
    lines = lines.selectExpr(
        "*", f"{_max_edits_sql('partner_length', percent)} AS edits"
    )
    spans = _explode_range(lines, "0L", "edits div span", "number")
    spans = spans.selectExpr(
        "*", "number * span AS head", "least((number + 1) * span - 1, edits) AS tail"
    )
    spans = spans.selectExpr(
        "*",
        "head * width + greatest(-head, length - partner_length - (edits - head)) AS earliest",
        "least(tail * width + least(tail, least(length - shortest, 0) + edits - tail), length - width) AS latest",
    )
    return _explode_range(
        spans.filter("earliest <= latest"), "earliest", "latest", "start"
    ).selectExpr(
        "hash",
        f"{_key('start')} AS key",
        "start % width = 0 AND start >= head * width AND start < least(head + span, segments) * width AS is_segment",
    )


def _explode_range(lines: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Explode an inclusive range into rows. Referencing ``wide`` makes Spark encode once per line, not per row."""
    return lines.selectExpr(
        "*",
        f"explode(if(length(wide) >= 0, sequence({first}, {last}), NULL)) AS {name}",
    )


def _key(start: str) -> str:
    return f"xxhash64(shortest, head, substring(wide, int(4 * {start} + 1), int(4 * width)))"


def _build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a fixed-size split-block Bloom filter: each ``key`` sets one bit in every word of one ``block``."""
    words = (
        F.expr(f"bit_or(shiftleft(1L, {_bloom_bit_sql(word)})) AS word_{word}")
        for word in range(_BLOCK_WORDS)
    )
    return keys.groupBy(_bloom_block_index()).agg(*words)


def _apply_bloom_filter(probes: DataFrame, bloom: DataFrame) -> DataFrame:
    """Keep the probes whose key passes the Bloom filter, including a few false positives."""
    bits = " & ".join(
        f"shiftright(word_{word}, {_bloom_bit_sql(word)})"
        for word in range(_BLOCK_WORDS)
    )
    joined = probes.select("*", _bloom_block_index()).join(bloom, "block")
    return joined.filter(f"({bits} & 1) = 1").select(probes.columns)


def _bloom_block_index() -> Column:
    return F.hash("key").bitwiseAND(_FILTER_BLOCKS - 1).alias("block")


def _bloom_bit_sql(word: int) -> str:
    return f"int(shiftright(key, {6 * word}) & 63)"


def _compute_parity_sketches(texts: DataFrame) -> DataFrame:
    """Sketch each line as the parity of its character-bigram count per hash bucket. An edit flips at most four bits."""
    bigrams = _explode_range(
        texts.selectExpr("*", "encode(line, 'UTF-32') AS wide"),
        "0",
        "int(length) - 2",
        "start",
    )
    bigrams = bigrams.selectExpr(
        "hash", "id", "length", "hash(substring(wide, 4 * start + 1, 8)) AS pair"
    )
    words = (
        F.expr(
            f"bit_xor(if(pmod(shiftright(pair, 6), {_SKETCH_WORDS}) = {word}, shiftleft(1L, pair), 0L)) odd_{word}"
        )
        for word in range(_SKETCH_WORDS)
    )
    sketches = bigrams.groupBy("hash", "id", "length").agg(*words)
    return sketches.select("hash", F.struct(*sketches.columns[1:]).alias("whole"))


def _close_pairs(
    hits: DataFrame, sketches: DataFrame, percent: int, lane_lines: int
) -> DataFrame:
    """Return the distinct pairs that share a join key and pass the length and sketch filters for ``allowed`` edits."""
    salt_counts = (
        hits.filter("is_segment")
        .groupBy("key")
        .agg(F.ceil(F.count("*") / lane_lines).alias("lanes"))
    )
    hits = adaptive_skew_join(
        adaptive_skew_join(hits, salt_counts, ["key"]), sketches, ["hash"]
    )
    index = hits.filter("is_segment").selectExpr(
        "key", "whole AS indexed", "pmod(hash, lanes) AS lane"
    )
    probes = hits.selectExpr(
        "key", "whole AS probe", "explode(sequence(0, lanes - 1)) AS lane"
    )
    candidates = repartition_for_fan_out(probes, "key", "lane").join(
        after_fan_out(index), ["key", "lane"]
    )
    max_edits = _max_edits_sql("indexed.length", percent)
    hamming_distance = " + ".join(
        f"bit_count(probe.odd_{word} ^ indexed.odd_{word})"
        for word in range(_SKETCH_WORDS)
    )
    filtered = candidates.filter(
        f"indexed.length - probe.length BETWEEN 0 AND {max_edits} AND {hamming_distance} <= 4 * {max_edits}"
        " AND (probe.length < indexed.length OR probe.id < indexed.id)"
    )
    pairs = filtered.selectExpr(
        "probe.id AS `left`", "indexed.id AS `right`", f"int({max_edits}) AS allowed"
    )
    return repartition_for_fan_out(pairs, "left", "right").distinct()


def _max_edits_sql(length: str, percent: int) -> str:
    return f"({length} * {percent:d} div 100)"
