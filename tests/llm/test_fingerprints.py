"""Tests for fingerprints against the theoretical collision probabilities of Order MinHash."""

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    OrderMinHash,
    fingerprint_to_hex,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import make_edge_case_rows, random_text, table


def mean_similarity(spark, pairs, hasher=OrderMinHash(kmer_words=1)) -> float:
    texts = spark.createDataFrame(
        [(" ".join(left), " ".join(right)) for left, right in pairs],
        "a string, b string",
    )
    return mean(
        row[0]
        for row in texts.select(
            fingerprint_similarity(hasher.of(F.col("a")), hasher.of(F.col("b")))
        ).collect()
    )


@pytest.mark.parametrize("size", [8, 40, 1200])
def test_similarity_estimates_probability_of_two_shared_kmers_in_same_order(
    spark, size
):
    texts = [[f"t{text}w{word}" for word in range(size)] for text in range(100)]
    num_shared, half = 3 * size // 4, size // 2
    replaced = [
        (words, words[:num_shared] + [word + "x" for word in words[num_shared:]])
        for words in texts
    ]
    union_size = 2 * size - num_shared
    assert mean_similarity(spark, replaced) == pytest.approx(
        num_shared * (num_shared - 1) / (union_size * (union_size - 1)), abs=0.04
    )
    swapped = [(words, words[half:] + words[:half]) for words in texts]
    assert mean_similarity(spark, swapped) == pytest.approx(
        (half - 1) / (size - 1), abs=0.04
    )
    assert mean_similarity(spark, [(words, words[::-1]) for words in texts]) < 0.01


def test_repeated_kmers_affect_similarity(spark):
    pairs = [([f"w{text}"] * 100, [f"w{text}"] * 200) for text in range(100)]
    assert mean_similarity(spark, pairs) == pytest.approx(0.25, abs=0.04)


def test_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    prefix = random_text(rng, 30_000)
    assert (
        mean_similarity(
            spark,
            [([prefix, random_text(rng, 9_000)], [prefix, random_text(rng, 9_000)])],
            OrderMinHash(),
        )
        < 0.7
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    hex_fingerprints = fingerprint_documents(
        table(spark, make_edge_case_rows())
    ).select(fingerprint_to_hex(F.col("fingerprint")))
    actual = [row[0] for row in hex_fingerprints.collect()]
    assert {len(fingerprint) for fingerprint in actual} == {512}
    assert (
        actual[0] == actual[1] == actual[2] != actual[3]
        and actual[8] == actual[9] != actual[10] == actual[11]
    )
    assert fingerprint_documents(table(spark, [])).isEmpty()
