"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.hyperminhash import ShingleSets, compute_band_keys, estimate_jaccard
from tallyhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    table,
    split_words,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None) -> set:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(rows: list[tuple], percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in shingle_sets
    )


@pytest.mark.parametrize(
    ("percent", "block_documents"), [(85, 1_000), (85, 4), (80, 4)]
)
def test_groups_match_brute_force_for_chains_clusters_and_threshold_pairs(
    spark, percent, block_documents
):
    rng = random.Random(4)
    vocabulary = random_text(rng, 500).split()
    cluster_base = random_text(rng, 120).split()
    chain = [random_text(rng, 100).split()]
    texts = [
        " ".join(apply_random_edits(rng, cluster_base, rng.randint(0, 3), vocabulary))
        for _ in range(60)
    ]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 1, vocabulary))
    unique_words = [f"u{n}" for n in range(24)]
    passage = random_text(rng, 60)
    # Hit the thresholds exactly: 17 of 20 shingles is 85%, and 16 of 20 is 80%.
    texts += map(" ".join, [*chain, unique_words, unique_words[:21], unique_words[4:]])
    texts += [
        f"{passage} {random_text(rng, rng.randint(2, 12))}" for _ in range(40)
    ] + [None, "", "a b", "A\nB", "b a"]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    groups = group_near_duplicates(
        table(spark, rows), percent, block_documents=block_documents
    )
    assert collect_sorted_rows(groups) == brute_force_near_duplicates(rows, percent)


def test_texts_sharing_only_a_template_are_not_compared(spark, monkeypatch):
    def spy_pairs_of_blocks(members):
        candidate_counts.append(members.select("node").distinct().count())
        return pairs_of_blocks(members)

    rng = random.Random(5)
    candidate_counts = []
    pairs_of_blocks = near_duplicates._pairs_of_blocks
    monkeypatch.setattr(near_duplicates, "_pairs_of_blocks", spy_pairs_of_blocks)
    template = random_text(rng, 100)
    texts = [f"{template} {random_text(rng, 12)}" for _ in range(600)]
    rows = list(enumerate(texts + [f"{text} again" for text in texts[:10]]))
    assert collect_sorted_rows(
        group_near_duplicates(table(spark, rows), 85, block_documents=60)
    ) == brute_force_near_duplicates(rows, 85)
    assert candidate_counts[0] < 150


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    documents = table(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(row[:3] for row in deduplicated.collect()) == Counter(
        rows
    ) - Counter([rows[4], rows[9], rows[11]])


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [20, 200, 2_000])
def test_lsh_bands_collide_at_threshold_and_jaccard_estimates_are_unbiased(size):
    def build_sketches(num_words: int, prefix: str = "t") -> np.ndarray:
        texts = [
            " ".join(f"{prefix}{text}w{word}" for word in range(num_words))
            for text in range(300)
        ]
        return ShingleSets.of(pa.array(texts), 1).registers()

    full = build_sketches(size)
    subset = build_sketches(size * 85 // 100)
    unrelated = build_sketches(size, "other")
    assert (
        (compute_band_keys(full, 0.85) == compute_band_keys(subset, 0.85))
        .any(axis=1)
        .all()
    )
    estimates = [
        estimate_jaccard(a, size, b[None], np.array([size * 0.85]))
        for a, b in zip(full, subset)
    ]
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.005)
    unrelated_estimates = [
        estimate_jaccard(sketch, size, unrelated, np.full(300, size)) for sketch in full
    ]
    assert abs(np.mean(unrelated_estimates)) < 2e-5
