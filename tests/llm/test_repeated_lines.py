"""Tests for the edit-distance join and line deduplication against a brute-force pairwise comparison."""

import hashlib
import random
from itertools import combinations, product
from string import ascii_letters

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import edit_join, relative_edit_join
from tallyhouse.llm.edit_distance import bounded_edit_distance
from tallyhouse.llm.edit_join import banded_edit_distance, find_similar_lines
from tallyhouse.llm.relative_edit_join import find_similar_lines_relative
from tallyhouse.llm.repeated_lines import remove_repeated_lines
from tallyhouse.operators.skew import HotKeys
from tests.llm.support import (
    edit_distance,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    table,
)
from tests.support import assert_same_rows

ALPHABET = "abcé😀"


def generate_variants(rng: random.Random, count: int) -> list[str]:
    originals = [rng.choices(ALPHABET, k=size) for size in (1, 4, 7, 12, 25, 26)]
    return [
        "".join(
            apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4), ALPHABET)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_banded_edit_distance_is_exact_up_to_max_edits(spark, max_edits):
    pairs = spark.createDataFrame(
        list(combinations(["", "", *generate_variants(random.Random(1), 60)], 2)),
        ["a", "b"],
    )
    for left, right, actual in pairs.select(
        "*", banded_edit_distance(F.col("a"), F.col("b"), max_edits)
    ).collect():
        distance = edit_distance(left, right)
        assert actual == (distance if distance <= max_edits else None)


@pytest.mark.parametrize(("max_edits", "lane_lines"), [(2, 500), (3, 2)])
def test_edit_join_finds_all_similar_pairs(spark, max_edits, lane_lines):
    lines = generate_variants(random.Random(max_edits), 200)
    line_by_hash = {hashlib.md5(line.encode()).digest(): line for line in lines}
    matches = find_similar_lines(
        spark.createDataFrame(lines, "string").toDF("line"), max_edits, lane_lines
    ).collect()
    distances = [
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(set(lines)), 2)
    ]
    actual = [
        (*sorted([line_by_hash[bytes(left)], line_by_hash[bytes(right)]]), edits)
        for left, right, edits in matches
    ]
    assert_same_rows(actual, [row for row in distances if row[2] <= max_edits])


def test_templated_lines_are_repartitioned_without_losing_matches(spark, monkeypatch):
    def spy_close_pairs(index, probes, max_edits):
        max_bucket_sizes.append(
            index.groupBy("key").count().agg(F.max("count")).first()[0] or 0
        )
        return close_pairs(index, probes, max_edits)

    rng = random.Random(4)
    max_bucket_sizes = []
    close_pairs = edit_join._close_pairs
    monkeypatch.setattr(edit_join, "_close_pairs", spy_close_pairs)
    codes = ("".join(rng.choices(ascii_letters, k=4)) for _ in range(500))
    lines = sorted(
        {
            "".join(apply_random_edits(rng, f"page {code}", rng.random() < 0.2, "xy"))
            for code in codes
        }
    )
    num_matches = find_similar_lines(
        spark.createDataFrame(lines, "string").toDF("line"), 2, lane_lines=20
    ).count()
    assert (
        num_matches
        == sum(edit_distance(*pair) <= 2 for pair in combinations(lines, 2))
        > 100
    )
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) < 50


@pytest.mark.parametrize(
    ("percent", "sizes"), [(5, (58, 61, 76, 96, 120)), (20, (14, 19, 30, 48, 75))]
)
def test_relative_edit_join_finds_all_similar_pairs(spark, percent, sizes):
    rng, lines = random.Random(percent), set()
    for size in sizes:
        original, limit = "".join(rng.choices(ALPHABET, k=size)), size * percent // 100
        lines |= {
            original,
            original[limit:],
            original[:-limit],
            "z" * limit + original,
            "z" * (limit + 1) + original,
        }
        lines |= {
            "".join(
                apply_random_edits(rng, original, rng.randint(1, limit + 2), ALPHABET)
            )
            for _ in range(12)
        }
    line_by_hash = {hashlib.md5(line.encode()).digest(): line for line in lines}
    matches = find_similar_lines_relative(
        spark.createDataFrame(sorted(lines), "string").toDF("line"), 2, percent, 3
    )
    actual = [
        (*sorted([line_by_hash[bytes(left)], line_by_hash[bytes(right)]]), edits)
        for left, right, edits in matches.collect()
    ]
    limits = {
        pair: max(2, max(map(len, pair)) * percent // 100)
        for pair in combinations(sorted(lines), 2)
    }
    distances = [
        (a, b, edit_distance(a, b))
        for (a, b), limit in limits.items()
        if abs(len(a) - len(b)) <= limit
    ]
    assert_same_rows(actual, [row for row in distances if row[2] <= limits[row[:2]]])


def test_length_classes_are_joined_in_separate_passes(spark, monkeypatch):
    def spy_close_pairs(hits, *args):
        lines_per_pass.append(hits.select("hash").distinct().count())
        return close_pairs(hits, *args)

    rng = random.Random(6)
    lines_per_pass = []
    close_pairs = relative_edit_join._close_pairs
    monkeypatch.setattr(relative_edit_join, "_close_pairs", spy_close_pairs)
    originals = ["".join(rng.choices(ascii_letters, k=size)) for size in (65, 85)]
    lines = spark.createDataFrame(
        [line + suffix for line in originals for suffix in ".!"], "string"
    ).toDF("line")
    assert [
        pair.edits for pair in find_similar_lines_relative(lines, 2, 5).collect()
    ] == [1, 1]
    assert max(lines_per_pass) == 2


def test_duplicate_lines_do_not_increase_probe_count(spark, monkeypatch):
    def spy_probes(lines, percent):
        rows = probes(lines, percent)
        probe_counts.append(
            sorted(count for _, count in rows.groupBy("hash").count().collect())
        )
        return rows

    probe_counts = []
    probes = relative_edit_join._probes
    monkeypatch.setattr(relative_edit_join, "_probes", spy_probes)
    line = "".join(random.Random(9).choices(ascii_letters, k=64))
    lines = spark.createDataFrame([line + "."] * 50 + [line + "!"], "string").toDF(
        "line"
    )
    assert [
        pair.edits for pair in find_similar_lines_relative(lines, 2, 5).collect()
    ] == [1]
    unique_line_probes, duplicated_line_probes = max(probe_counts, key=sum)
    assert unique_line_probes == duplicated_line_probes


def test_bounded_edit_distance_is_exact_up_to_max_edits(spark):
    rng = random.Random(7)
    long_texts = [rng.choices(ALPHABET, k=128), "ab" * 40]
    texts = ["", "a", "aa", "aba", "ababab", *generate_variants(rng, 30)]
    texts += [
        "".join(apply_random_edits(rng, text, edits, ALPHABET))
        for text in long_texts
        for edits in (0, 1, 2, 5, 12, 25)
    ]
    distances = {pair: edit_distance(*pair) for pair in product(texts, repeat=2)}
    cases = [
        (*pair, limit)
        for pair, edits in distances.items()
        for limit in {0, 4, 30, edits, max(edits - 1, 0)}
    ]
    df = spark.createDataFrame(cases, "a string, b string, allowed int")
    for left, right, max_edits, actual in df.select(
        "*", bounded_edit_distance(*map(F.col, df.columns))
    ).collect():
        assert actual == (
            distances[left, right] if distances[left, right] <= max_edits else -1
        )


def test_bounded_edit_distance_handles_million_character_lines(spark):
    left, right = (
        F.expr(f"repeat('é', 500000) || '{word}' || repeat('b', 500000) || id")
        for word in ("moon", "m")
    )
    assert (
        spark.range(1)
        .select(bounded_edit_distance(left, right, F.lit(50_000)))
        .first()[0]
        == 3
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(relative_edit_join, "_FILTER_BLOCKS", 256)
    keys = spark.range(110_000).selectExpr(
        "id < 10000 AS is_segment", "xxhash64(id) AS key"
    )
    filtered = relative_edit_join._apply_bloom_filter(
        keys, relative_edit_join._build_bloom_filter(keys.filter("is_segment"))
    )
    true_positives, false_positives = filtered.selectExpr(
        "count_if(is_segment)", "count_if(NOT is_segment)"
    ).first()
    assert true_positives == 10_000 and false_positives < 500


def test_relative_edit_join_finds_pairs_sharing_only_hot_keys(spark, monkeypatch):
    def mark_all_keys_hot(column, probes, min_rows):
        return HotKeys(
            column, tuple(row[0] for row in probes.select(column).distinct().collect())
        )

    monkeypatch.setattr(relative_edit_join, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(HotKeys, "find", mark_all_keys_hot)
    rng = random.Random(8)
    template, unrelated = ("".join(rng.choices(ascii_letters, k=70)) for _ in range(2))
    lines = spark.createDataFrame(
        [unrelated, unrelated, *(template + suffix for suffix in "abcde")], "string"
    ).toDF("line")
    assert [
        pair.edits for pair in find_similar_lines_relative(lines, 2, 5).collect()
    ] == [1] * 10


def test_removes_paragraphs_within_five_percent_edit_distance(spark):
    def replace_chars(line: str, replacement: str, positions: range) -> str:
        return "".join(
            replacement if index in positions else char
            for index, char in enumerate(line)
        )

    # The paragraphs and their edits are synthetic.
    rng = random.Random(5)
    prefix = random_text(rng, 90)
    suffix = random_text(rng, 90)
    long_line = random_text(rng, 900)[:3_999] + "."
    texts = [f"{prefix} moon {suffix}", f"{prefix} spur {suffix}", long_line]
    texts += [
        replace_chars(long_line, "#", range(0, 200 * 19, 19)),
        replace_chars(long_line, "%", range(5, 201 * 19, 19)),
    ]
    deduplicated = remove_repeated_lines(table(spark, list(enumerate(texts)))).collect()
    removed = {row.doc_id: list(map(tuple, row.removed)) for row in deduplicated}
    assert removed == {0: [], 1: [(0, 0, 0, 4)], 2: [], 3: [(0, 2, 0, 200)], 4: []}


def test_removes_later_duplicates_and_reports_the_matched_line(spark):
    line = "all rights reserved by the publisher"
    rows = [
        (2, f"cat\n\n  {line}!!\r\ncar\n\ncat"),
        (1, f"{line}\nfirst"),
        (3, f"{line}!!??\n{line}###\n"),
        (None, "first"),
    ]
    deduplicated = remove_repeated_lines(table(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_links", "removed"
    )
    assert {
        row[0]: (*row[1:4], list(map(tuple, row.removed)))
        for row in deduplicated.collect()
    } == {
        1: (f"{line}\nfirst", 2, 1, []),
        2: ("cat\n\ncar\n", 6, 2, [(2, 1, 0, 2), (5, 2, 0, 0)]),
        3: (f"{line}###\n", 3, 1, [(0, 2, 2, 2)]),
        None: ("", 1, 0, [(0, 1, 1, 0)]),
    }


def test_edge_case_rows_keep_text_unless_duplicated_from_an_earlier_id(spark):
    rows = [*make_edge_case_rows(), (9010, "x" * 99_999 + "y", "a")]
    expected = [
        (row[0], "" if index in (11, 14) else row[1], "theirs")
        for index, row in enumerate(rows)
    ]
    assert_same_rows(
        remove_repeated_lines(table(spark, rows))
        .select("doc_id", "text", "key")
        .collect(),
        expected,
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_lines(table(spark, [])).isEmpty()
