"""Tests for source mixing against targets computed by iterative budget redistribution."""

import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tallyhouse.session import settings
from tests.llm.support import make_edge_case_rows, random_text, table, split_words
from tests.support import collect_sorted_rows


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped_weights.values())
        targets = {
            source: scale * weight for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sources_meet_targets_in_stream_prefixes_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["B", "a", "hot", "z", "é", None]
    rows = [
        (n, random_text(rng, rng.randint(0, 20)), rng.choice(sources + ["hot"] * 3))
        for n in range(900)
    ]
    sizes = {
        source: sum(len(split_words(row[1])) for row in rows if row[2] == source)
        for source in sources
    }
    budget = 1.5 * sum(sizes.values())
    targets = redistribute_budget(sizes, dict(zip(sources, [5, 2, 1] * 2)), budget)
    documents = table(spark, rows)
    weights = assign_cyclic_weights(documents, (5, 2, 1))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = mix_sources(documents, weights)
    usage = mix.usage().collect()
    stream = mix.stream().orderBy("position").collect()

    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.source_size for row in usage} == sizes
    occurrences = Counter(row.doc_id for row in stream)
    assert max(occurrences.values()) == 2 and all(
        row.taken == occurrences[row.doc_id] * row.size for row in usage
    )
    assert budget - 20 < sum(row.taken for row in usage) <= budget
    assert [row.position for row in stream] == list(range(len(stream)))
    for prefix in (stream[:400], stream):
        sampled_sizes = {
            source: sum(
                len(split_words(row.text)) for row in prefix if row.source == source
            )
            for source in sources
        }
        fraction = sum(sampled_sizes.values()) / budget
        assert sampled_sizes == pytest.approx(
            {source: fraction * target for source, target in targets.items()}, abs=40
        )
    repartitioned_stream = (
        mix_sources(documents.repartition(5), weights)
        .stream()
        .select("position", "doc_id")
    )
    assert collect_sorted_rows(repartitioned_stream) == [
        (row.position, row.doc_id) for row in stream
    ]


def test_reports_all_edge_case_rows_and_excludes_unweighted_sources(spark):
    documents = table(spark, make_edge_case_rows())
    mix = mix_sources(
        documents,
        spark.createDataFrame(
            [("a", 1.0), (None, 1.0), ("b", 0.0)], ["source", "weight"]
        ),
        9,
    )
    expected = [
        (row[0], 2 * len(split_words(row[1])) * (row[2] in ("a", None)))
        for row in make_edge_case_rows()
    ]
    assert Counter(
        collect_sorted_rows(mix.usage().select("doc_id", "taken"))
    ) == Counter(expected)
    assert mix.documents().columns == documents.columns


def test_empty_corpus_returns_empty_mix(spark):
    documents = table(spark, [])
    assert (
        mix_sources(documents, assign_cyclic_weights(documents, (1,))).usage().isEmpty()
    )
