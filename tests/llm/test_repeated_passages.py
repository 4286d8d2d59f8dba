"""Tests for passage deduplication against a brute-force index of all sliding windows."""

import math
import random

import pytest

from tallyhouse.llm.repeated_passages import DIFFERENCE_COVERS, remove_repeated_passages
from tallyhouse.storage.scratch import materialize
from tests.llm.support import make_edge_case_rows, random_text, table, split_words
from tests.support import assert_same_rows, get_final_plan


def brute_force_repeated_passages(rows: list[tuple], window: int) -> list[tuple]:
    first_seen_rank, result = {}, []
    ranked = [
        (math.inf if row[0] is None else row[0], row[0], split_words(row[1]))
        for row in rows
    ]
    for rank, doc_id, words in sorted(ranked, key=lambda entry: entry[0]):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_seen_rank.setdefault(tuple(words[i : i + window]), rank) < rank
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        result.append(
            (
                doc_id,
                " ".join(word for i, word in enumerate(words) if i not in removed),
                len(words),
                len(removed),
            )
        )
    return result


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [2, 13, 50])
def test_removes_only_passages_of_at_least_window_length_at_any_offset(spark, window):
    rng = random.Random(window)
    passages = [random_text(rng, window + extra) for extra in (-1, 0, 0, 0, 1, 30)] + [
        "ha " * (window + 3)
    ]
    texts = [
        f"{random_text(rng, n % 23)} {rng.choice(passages)}\n{random_text(rng, n // 23)}"
        for n in range(23 * 23)
    ]
    rows = list(zip(rng.sample(range(2000), len(texts)), texts)) + make_edge_case_rows()
    deduplicated = remove_repeated_passages(
        table(spark, rows), window, parcel_bytes=40_000
    ).collect()
    actual = [
        (doc_id, " ".join(split_words(text)), *counts)
        for doc_id, text, *counts in deduplicated
    ]
    assert_same_rows(actual, brute_force_repeated_passages(rows, window))


def test_preserves_remaining_whitespace_and_scans_input_once(spark):
    deduplicated = remove_repeated_passages(
        materialize(table(spark, [(1, "a b c"), (2, " x\n\na b\tc y\n z")])), window=3
    )
    assert sorted(row.text for row in deduplicated.collect()) == [
        " x\n\ny\n z",
        "a b c",
    ]
    assert get_final_plan(deduplicated).count("FileScan") == 1


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_same_rows(
        remove_repeated_passages(table(spark, rows)).collect(),
        brute_force_repeated_passages(rows, 13),
    )
