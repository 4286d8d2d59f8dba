"""Edit distance for long texts, with a cost that scales with the number of edits rather than the squared length.

See Ukkonen, "Algorithms for approximate string matching" (1985). For each edit count, the algorithm tracks only the
furthest position reached in the left text on each diagonal, where a diagonal is an offset between the two texts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let

# Spark's ``levenshtein`` takes quadratic time even with a threshold, so only run it on short prefixes.
_MAX_PREFIX_LENGTH = 2_000


def bounded_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return the edit distance in code points, or -1 if it exceeds ``max_edits``, which may vary by row."""
    length_diff = F.length(right) - F.length(left)
    pair = F.struct(
        F.encode(left, "UTF-32").alias("left"),
        F.encode(right, "UTF-32").alias("right"),
        F.length(left).alias("length"),
        length_diff.alias("gap"),
        max_edits.alias("allowed"),
    )
    # Distances never decrease along a diagonal, so comparing prefixes rejects most unrelated texts.
    prefix_distance = F.call_function(
        "levenshtein",
        F.left(left, 2 * max_edits),
        F.left(right, 2 * max_edits + length_diff),
        max_edits,
    )
    is_candidate = (F.abs(length_diff) <= max_edits) & (
        (2 * max_edits > _MAX_PREFIX_LENGTH) | (prefix_distance >= 0)
    )
    return F.when(is_candidate, let(pair, _diagonal_edit_distance)).otherwise(-1)


def _diagonal_edit_distance(pair: Column) -> Column:
    """Advance the frontier one edit at a time, over the diagonals that can still finish within the edit limit."""
    length = pair["length"]
    length_diff = pair["gap"]
    max_edits = pair["allowed"]

    def build_frontier(
        edits: Column, min_diagonal: Column, positions: Column
    ) -> Column:
        return F.struct(
            edits.alias("edits"), min_diagonal.alias("lowest"), positions.alias("reach")
        )

    def get_position(frontier: Column, diagonal: Column) -> Column:
        return F.get(frontier["reach"], diagonal - frontier["lowest"])

    def advance(frontier: Column, edits: Column) -> Column:
        def apply_edit(diagonal: Column) -> Column:
            furthest = F.greatest(
                get_position(frontier, diagonal - 1),
                get_position(frontier, diagonal) + 1,
                get_position(frontier, diagonal + 1) + 1,
            )
            return F.least(furthest, length, length + length_diff - diagonal)

        min_diagonal = F.greatest(-edits, length_diff - (max_edits - edits), -length)
        max_diagonal = F.least(
            edits, length_diff + (max_edits - edits), length + length_diff
        )
        starts = F.transform(F.sequence(min_diagonal, max_diagonal), apply_edit)
        positions = F.transform(
            starts, lambda start, i: _find_next_mismatch(pair, start, min_diagonal + i)
        )
        return F.when(
            get_position(frontier, length_diff) >= length, frontier
        ).otherwise(build_frontier(edits, min_diagonal, positions))

    def extract_distance(frontier: Column) -> Column:
        return F.when(
            get_position(frontier, length_diff) >= length, frontier["edits"]
        ).otherwise(-1)

    return F.aggregate(
        F.sequence(F.lit(0), max_edits),
        build_frontier(F.lit(-1), F.lit(0), F.array(F.lit(-1))),
        advance,
        extract_distance,
    )


def _find_next_mismatch(pair: Column, start: Column, diagonal: Column) -> Column:
    """Return the first mismatch on a diagonal from ``start``, or a position at or past the end if there is none."""

    def substrings_match(pos: Column, num_bytes: Column | int) -> Column:
        return F.substring(pair["left"], 4 * pos + 1, num_bytes) == F.substring(
            pair["right"], 4 * (pos + diagonal) + 1, num_bytes
        )

    def advance(pos: Column, bit: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), bit)
        return F.when(substrings_match(pos, 4 * step), pos + step).otherwise(pos)

    # Nearly all diagonals are misaligned and mismatch within a few characters, so skip the full search for those.
    top_bit = F.when(
        substrings_match(start, 4 * 2**4), F.log2(pair["length"] + 1.5).cast("int")
    ).otherwise(3)
    mismatch_pos = F.aggregate(F.sequence(top_bit, F.lit(0)), start, advance)
    return (
        F.when(~substrings_match(start, 4), start)
        .when(~substrings_match(start, 8), start + 1)
        .otherwise(mismatch_pos)
    )
