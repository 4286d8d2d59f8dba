"""Tests for the sampler against exact posteriors, and for the model's token counts and normalization."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.language_model import SamplerConfig, score_documents
from tallyhouse.llm.pitman_yor import PitmanYorParams
from tests.llm.support import make_edge_case_rows, table, split_words
from tests.support import assert_same_rows

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=1)


def compute_table_count_posterior(
    customers: int, weight: float, discount: float
) -> np.ndarray:
    """Compute the exact Chinese restaurant process posterior over table counts, adding one customer at a time."""
    pmf = np.zeros(customers + 1, np.longdouble)
    pmf[1] = 1
    for num_seated in range(1, customers):
        pmf = pmf * (
            num_seated - discount * np.arange(customers + 1)
        ) + weight * np.roll(pmf, 1)
        pmf /= pmf.sum()
    return pmf


@pytest.mark.parametrize("customers", [1, 2, 9, 256, 257, 2_000])
@pytest.mark.parametrize("weight", [1e-9, 0.5, 30, 1e5])
def test_sampled_table_counts_match_posterior(customers, weight):
    pmf = compute_table_count_posterior(customers, weight, 0.9)
    table_counts = np.arange(customers + 1)
    mean = float(pmf @ table_counts)
    std = math.sqrt(pmf @ (table_counts - mean) ** 2)
    samples = PitmanYorParams(0.9, 1).draw_tables(
        np.full(8_000, customers), np.full(8_000, weight), np.random.default_rng(1)
    )
    tolerance = 0.02 if customers <= 256 else 0.5
    assert samples.mean() == pytest.approx(mean, abs=tolerance + 0.1 * std)
    assert samples.std() == pytest.approx(std, abs=tolerance + 0.1 * std)


def test_probabilities_sum_to_one_and_model_learns_transitions(spark):
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(12)]

    def generate_markov_text() -> str:
        steps = [rng.choice([1, 1, 1, 1, 5]) for _ in range(40)]
        return " ".join(vocabulary[index % 12] for index in np.cumsum(steps))

    rows = [
        (n, generate_markov_text(), "learn" if n < 150 else "test") for n in range(170)
    ]
    contexts = {1000: "w3", 1001: "unseen"}
    rows += [
        (n, f"{word} {next_word}", "test")
        for n, word in contexts.items()
        for next_word in [*vocabulary, "new", ""]
    ]
    sampler = SamplerConfig(burn_in=1, samples=2)
    scores = score_documents(
        table(spark, rows), F.col("source") == "learn", sampler, parcel_bytes=8_000
    ).collect()
    for doc_id in contexts:
        assert sum(
            10 ** row.token_scores[1] for row in scores if row.doc_id == doc_id
        ) == pytest.approx(1, abs=1e-9)
    held_out = [row for row in scores if 150 <= row.doc_id < 170]
    assert all(row.held_out and row.score > row.base_score + 20 for row in held_out)
    assert np.mean([row.perplexity for row in held_out]) < 2.2


def test_token_counts_and_base_scores_for_edge_case_rows(spark):
    tokenized = [
        (row[0], row[2] == "a", [*split_words(row[1], lower=True), None])
        for row in make_edge_case_rows()
    ]
    train_counts = Counter(
        token for _, is_train, tokens in tokenized if is_train for token in tokens
    )
    denominator = train_counts.total() + len(train_counts) + 1
    expected = [
        (
            doc_id,
            not is_train,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
            base_score,
        )
        for doc_id, is_train, tokens in tokenized
        for base_score in [
            sum(math.log10((train_counts[token] + 1) / denominator) for token in tokens)
        ]
    ]
    scores = score_documents(
        table(spark, make_edge_case_rows()),
        F.col("source") == "a",
        FAST_SAMPLER,
        parcel_bytes=20_000,
    ).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize("rows", [[], [(1, "never learned")]])
def test_empty_training_set_gives_zero_scores(spark, rows):
    assert [
        row.score
        for row in score_documents(
            table(spark, rows), F.lit(False), FAST_SAMPLER
        ).collect()
    ] == [0] * len(rows)
