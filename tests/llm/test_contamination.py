"""Tests for benchmark decontamination against a reference edit distance."""

import random

import pytest

from tallyhouse.llm.contamination import (
    MatchTolerance,
    drop_contaminated,
    flag_contamination,
)
from tallyhouse.llm.edit_embedding import find_closest_substring
from tests.llm.support import (
    edit_distance,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    table,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"
ONE_ITEM = [(1, "a b c d e")]


def test_bit_vector_search_matches_reference_edit_distance():
    rng = random.Random(7)
    for _ in range(300):
        pattern = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randint(0, 90))
        assert find_closest_substring(pattern, text)[0] == edit_distance(
            pattern, text, anywhere=True
        )


def test_flags_edited_copies_at_target_recall_without_false_positives(spark):
    rng = random.Random(8)
    vocabulary = random_text(rng, 500).split()
    items = [
        random_text(rng, size).split()
        for size in [5, 9, 14, 20, 33, 47, 66, 67, 150, 12, 25, 40]
    ]
    rows, expected = [], {}
    for doc_id in range(480):
        item_id = doc_id % len(items)
        edit_rate = rng.choice([0, 0.1, 0.2, 0.2, 0.3])
        item = items[item_id]
        edited_item = apply_random_edits(
            rng, item, int(edit_rate * len(item)), vocabulary
        )
        words = [
            *random_text(rng, rng.randint(0, 9)).split(),
            *edited_item,
            *random_text(rng, rng.randint(0, 9)).split(),
        ]
        rows.append((doc_id, " ".join(words)))
        if (edits := edit_distance(item, words, anywhere=True)) <= len(item) // 5:
            expected[doc_id, item_id] = edits
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    flagged = flag_contamination(
        table(spark, rows), benchmark, MatchTolerance(block_bytes=1_500)
    ).collect()
    actual = {
        (row.doc_id, match.item_id): match.edits
        for row in flagged
        for match in row.matches
    }
    assert actual.items() <= expected.items() and len(actual) >= 0.99 * len(expected)
    assert all(pair in actual for pair, edits in expected.items() if edits == 0)


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    item = "Was kostet ein Brötchen, wenn zwei davon vier Taler kosten?"
    rng = random.Random(9)
    uppercased = item.upper().replace(",", " —")
    contaminated_rows = [
        (1, f"{random_text(rng, 20_000)} “{uppercased}”", "a"),
        (None, item, "a"),
        (9009, item, "a"),
    ]
    partial_matches = [(2, item[:25], "a"), (3, item[25:], "a")]
    benchmark = spark.createDataFrame(
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one")],
        ITEM_SCHEMA,
    )
    documents = table(
        spark, make_edge_case_rows() + contaminated_rows + partial_matches
    )
    clean = drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert_same_rows(
        [row[:3] for row in clean.collect()], make_edge_case_rows() + partial_matches
    )


def test_items_in_scripts_without_spaces_are_compared_by_character(spark):
    # The benchmark questions and their edited copies are synthetic.
    items = [
        "小明有三个苹果，又买了五个，一共有几个？",
        "𠮷田さんはりんごをいくつ買いましたか。",
        "แมวมีกี่ขา",
        "苹果。",
    ]
    rows = [
        (0, f"请看题目{items[0]}答案是八"),
        (1, "小红有三个苹果 又买了五个、一共有几个!"),
        (2, f"quiz{items[1]}"),
        (3, f"ถาม{items[2]}"),
        (4, "今天的苹果很便宜。"),
    ]
    flagged = flag_contamination(
        table(spark, rows), spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    )
    actual = {row.doc_id: list(map(tuple, row.matches)) for row in flagged.collect()}
    assert actual == {
        0: [(0, 0, 21)],
        1: [(0, 1, 17)],
        2: [(1, 0, 19)],
        3: [(2, 0, 13)],
        4: [],
    }


@pytest.mark.parametrize(
    ("rows", "items"), [([], ONE_ITEM), ([(1, None)], ONE_ITEM), (ONE_ITEM, [])]
)
def test_empty_corpus_or_benchmark_flags_nothing(spark, rows, items):
    flagged = flag_contamination(
        table(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert [(row.contaminated, row.matches) for row in flagged.collect()] == [
        (False, [])
    ] * len(rows)
