"""Fuzzy string joins. Both generate candidates with an equi-join on signatures, then verify them exactly."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import jaccard, trigrams
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.skew import (
    after_fan_out,
    repartition_for_fan_out,
    adaptive_skew_join,
)
from tallyhouse.storage.scratch import materialize, materialize_and_count

MAX_EDITS = 2
NUM_SEGMENTS = 5
LARGE_BUCKET_THRESHOLD = 200

# Signatures hash a set's first six and last six elements under each of 24 random permutations. Two sets with
# similarity 0.7 share a signature with 99% probability. Small sets rarely match on six, so they also use width three.
NUM_PERMUTATIONS = 24
SIGNATURE_WIDTH = 6
SMALL_SET_SIGNATURE_WIDTH = 3
SMALL_SET_THRESHOLD = 16


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return all string pairs in the same block with Levenshtein distance at most two, with no false negatives.

    Both inputs have non-null ``block`` and ``text`` columns; for best performance, pass the smaller as ``right``.
    The result has one row per ``block``, ``left_text`` and ``right_text``, with their ``distance``.

    Each left string is split into five segments. Two edits leave at least three intact, so a matching right
    string contains those three at slightly shifted offsets. Each combination of three defines a bucket, and
    strings are only compared within a bucket, regardless of block size. An oversized bucket, whose strings
    differ in only one region, is subdivided by applying the same procedure to that region.
    """
    left, right = (
        repartition_for_fan_out(df.select("block", "text"), "block", "text")
        .distinct()
        .selectExpr("*", "xxhash64(block) AS bucket", "text AS rest")
        for df in (left, right)
    )
    candidates = []
    while True:
        left, right = _refine_segment_buckets(
            left, shifts=[0]
        ), _refine_segment_buckets(right, shifts=[-1, 0, 1])
        bucket_sizes = (
            left.filter(F.length("rest") > MAX_EDITS).groupBy("bucket").count()
        )
        large_buckets, large_bucket_count = materialize_and_count(
            bucket_sizes.filter(F.col("count") > large_bucket_threshold).select(
                "bucket"
            )
        )
        joinable_left = (
            adaptive_skew_join(left, large_buckets, ["bucket"], "anti")
            if large_bucket_count
            else left
        )
        candidates.append(
            adaptive_skew_join(
                joinable_left.selectExpr("block", "bucket", "text AS left_text"),
                after_fan_out(
                    right.selectExpr("block", "bucket", "text AS right_text")
                ),
                ["block", "bucket"],
            )
        )
        if not large_bucket_count:
            break
        left, right = (
            materialize(
                adaptive_skew_join(df, large_buckets, ["bucket"], "semi").distinct()
            )
            for df in (left, right)
        )
    distance = F.levenshtein("left_text", "right_text", MAX_EDITS).alias("distance")
    return (
        union_all(candidates)
        .select("block", "left_text", "right_text", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _refine_segment_buckets(df: DataFrame, shifts: list[int]) -> DataFrame:
    """Emit a refined ``bucket`` for each way to mask two segments of ``rest``; those become the new ``rest``.

    ``shifts`` lists the allowed length changes of a masked segment, in characters, relative to the left string.
    """
    masks = {
        # Adjacent masked segments form a single gap, so only the sum of their shifts matters.
        (
            (first, second, 0, first_shift + second_shift)
            if second == first + 1
            else (first, second, first_shift, second_shift)
        )
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for first_shift, second_shift in product(shifts, repeat=2)
    }
    masks_sql = ", ".join(f"struct{mask}" for mask in sorted(masks))
    exploded_df = df.selectExpr(
        "*", f"inline(array({masks_sql})) AS (first, second, gain, later_gain)"
    )
    segment_bounds = exploded_df.selectExpr(
        "*",
        "length(rest) - gain - later_gain AS size",
        f"int(size * first div {NUM_SEGMENTS}) AS start",
        f"int(size * (first + 1) div {NUM_SEGMENTS}) + gain AS stop",
        f"int(size * second div {NUM_SEGMENTS}) + gain AS later_start",
        f"int(size * (second + 1) div {NUM_SEGMENTS}) + gain + later_gain AS later_stop",
    )
    return segment_bounds.selectExpr(
        "block",
        "text",
        """xxhash64(bucket, size, first, second, left(rest, start),
                    substr(rest, stop + 1, later_start - stop), substr(rest, later_stop + 1)) AS bucket""",
        """if(second = first + 1, substr(rest, start + 1, later_stop - start),
              substr(rest, start + 1, stop - start) || substr(rest, later_start + 1, later_stop - later_start)
           ) AS rest""",
    )


def trigram_similarity_join(
    left: DataFrame, right: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Return string pairs whose trigram sets have a Jaccard similarity of at least ``min_similarity``.

    Both inputs have a ``text`` column. The result has one row per ``left_text`` and ``right_text``, with
    their exact ``similarity``. Candidates come from MinHash signatures: identical sets are always found and
    pairs at 0.7 almost always, but recall drops at lower thresholds.

    Strings that share only common words cause spurious collisions. Each trigram flips one bit of its string's
    64-bit ``parity``, so the Hamming distance between parities is at most the number of differing trigrams.
    This bound prunes nearly all false positives inside the join without dropping any true match.
    """
    candidates = adaptive_skew_join(
        _compute_minhash_signatures(left, "left"),
        _compute_minhash_signatures(right, "right"),
        ["signature"],
    )
    max_hamming_distance = F.ceil(
        F.expr("left_size + right_size") * (1 - min_similarity) / (1 + min_similarity)
    )
    filtered_candidates = candidates.filter(
        F.expr("bit_count(left_parity ^ right_parity)") <= max_hamming_distance
    )
    pairs = filtered_candidates.select("left_text", "right_text").distinct()
    # The explode prevents predicate pushdown below the distinct, so similarity is computed once per pair.
    similarity = F.explode(
        F.array(jaccard(trigrams("left_text"), trigrams("right_text")))
    )
    return pairs.withColumn("similarity", similarity).filter(
        F.col("similarity") >= min_similarity
    )


def _compute_minhash_signatures(df: DataFrame, side: str) -> DataFrame:
    """Return one row per distinct string and ``signature``, with text, set size and parity prefixed by ``side``."""

    def hash_prefix_and_suffix(width: int) -> list[Column]:
        return [
            F.xxhash64(F.slice("shuffled", 1, width)),
            F.xxhash64(F.slice(F.reverse("shuffled"), 1, width)),
        ]

    distinct_df = repartition_for_fan_out(
        df.select("text").filter("length(text) >= 3"), "text"
    ).distinct()
    trigram_sets = distinct_df.withColumn("grams", trigrams("text")).selectExpr(
        f"text AS {side}_text",
        f"size(grams) AS {side}_size",
        f"aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, hash(gram) & 63)) AS {side}_parity",
        "grams",
    )
    permuted_sets = trigram_sets.withColumn(
        "seed", F.expr(f"explode(sequence(1, {NUM_PERMUTATIONS}))")
    ).withColumn(
        "shuffled", F.expr("sort_array(transform(grams, gram -> xxhash64(seed, gram)))")
    )
    small_set_signatures = [
        F.when(F.size("shuffled") <= SMALL_SET_THRESHOLD, signature)
        for signature in hash_prefix_and_suffix(SMALL_SET_SIGNATURE_WIDTH)
    ]
    signatures_df = permuted_sets.withColumn(
        "signature",
        F.explode(
            F.array(*hash_prefix_and_suffix(SIGNATURE_WIDTH), *small_set_signatures)
        ),
    )
    return after_fan_out(
        signatures_df.drop("grams", "seed", "shuffled").dropna(subset=["signature"])
    )
