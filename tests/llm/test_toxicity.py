"""Tests for the toxicity classifier on held-out texts."""

import random

import pytest

from tallyhouse.llm.toxicity import (
    _count_ngrams,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import make_edge_case_rows, random_text, table

# Made-up words that stand in for insults.
INSULTS = ["grubnick", "snarvle", "plonkwit", "dräzzock"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng: random.Random, toxic: bool, num_words: int) -> str:
    words = random_text(rng, num_words).split()
    for _ in range(toxic * (2 + num_words // 40)):
        words.insert(
            rng.randrange(num_words),
            rng.choice([str.lower, str.upper])(rng.choice(INSULTS)) + rng.choice("!, "),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [
        (n, text(rng, n % 5 == 0, rng.randint(20, 200))) for n in range(400)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9001, 0),
        (9009, 0),
    ]
    return train_toxicity(
        table(spark, rows),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        max_examples=350,
    )


def test_classifies_held_out_texts_correctly(spark, model):
    rng = random.Random(6)
    rows = [(n, text(rng, n % 2, rng.randint(20, 2_000))) for n in range(100)]
    rows.append((101, text(rng, False, 20_000) + " " + text(rng, True, 20_000)))
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in score_toxicity(table(spark, rows), model).collect()
    )


def test_ngram_counts_are_aggregated_by_slot_across_partitions(spark):
    # With space padding, a two-letter word yields one n-gram and a three-letter word yields three.
    rows = [("ab", True)] * 3 + [("ab", False)] * 2 + [("xyz", False), ("", True)]
    counts = _count_ngrams(
        spark.createDataFrame(rows, "text string, toxic boolean").repartition(9)
    ).collect()
    assert sorted(row[1:] for row in counts) == [(0, 1, 0)] * 3 + [(3, 2, 3)]


def test_score_depends_only_on_text(spark, model):
    rows = [
        (1, "grub"),
        (2, "nick snarvle"),
        (3, ""),
        (4, "nick snarvle"),
        (5, None),
        (6, "grub"),
    ]
    scores = [row.score for row in score_toxicity(table(spark, rows), model).collect()]
    assert (scores[0], scores[1], scores[2]) == (scores[5], scores[3], scores[4])


def test_edge_case_rows_and_empty_input_pass_through_unchanged(spark, model):
    documents = table(spark, make_edge_case_rows())
    assert drop_toxic(documents, model).collect() == documents.collect()
    assert drop_toxic(table(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(9004, 0)], [(9001, 1), (9002, 0)]])
def test_model_trained_on_uninformative_labels_drops_no_rows(spark, labels):
    documents = table(spark, make_edge_case_rows())
    model = train_toxicity(documents, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert drop_toxic(documents, model).count() == len(make_edge_case_rows())
