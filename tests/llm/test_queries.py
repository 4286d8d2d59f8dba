"""Integration tests for the queries and the pipeline on the sample corpus."""

import json
from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from tallyhouse.expected import load_expected_sql
from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.storage.scratch import materialize
from tests.llm.support import (
    assert_agrees_with_sql,
    edit_distance,
    make_edge_case_rows,
    table,
    split_words,
)
from tests.support import collect_sorted_rows, get_sample_folder


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, "near_duplicates"),
        (queries.repeated_passages, "repeated_passages"),
        (queries.language_model_scores, "unigram_scores"),
        (queries.personal_data, "certain_personal_data"),
    ],
)
def test_query_matches_reference_sql(spark, sample_sources, query, statement):
    assert_agrees_with_sql(
        query(spark, sample_sources), sample_sources, load_expected_sql(statement)
    )


def test_duplicate_rows_get_identical_entries_in_near_duplicate_report(spark, tmp_path):
    rows = [
        (1, "same words"),
        (1, "same words"),
        (2, "SAME words"),
        (None, "other words"),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 1, None, True),
    ]
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, str(tmp_path))) == expected
    )


@pytest.fixture(scope="module")
def texts(spark, sample_sources) -> dict[int, str]:
    return dict(
        sorted(
            read_table(spark, sample_sources, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )


def test_source_mix_allocates_full_budget_and_approximates_targets(
    spark, sample_sources, texts
):
    rows = queries.source_mix(spark, sample_sources).collect()
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    targets = {row.source: row.target for row in rows}
    sampled_sizes = {
        source: sum(row.taken for row in rows if row.source == source)
        for source in targets
    }
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sampled_sizes == pytest.approx(targets, abs=max(sizes.values()))


def test_shard_report_covers_every_document(spark, sample_sources, texts):
    rows = queries.shard_assignment(spark, sample_sources).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert all(row.grown_shard in (row.shard, 24) for row in rows)


def test_flags_documents_containing_a_full_benchmark_item(spark, sample_sources, texts):
    items = [
        item.text.lower()
        for item in read_table(spark, sample_sources, "benchmark").collect()
    ]
    expected = {
        doc_id: any(item in text.lower() for item in items)
        for doc_id, text in texts.items()
    }
    flags = queries.benchmark_contamination(spark, sample_sources).select(
        "doc_id", "contaminated"
    )
    assert dict(flags.collect()) == expected and any(expected.values())


def test_removed_lines_match_earlier_lines_and_no_exact_duplicates_remain(
    spark, sample_sources, texts
):
    lines = {
        (doc_id, index): line.strip()
        for doc_id, text in texts.items()
        for index, line in enumerate(text.split("\n"))
    }
    duplicates = {
        (row.doc_id, removal["line"]): (
            (removal["of_doc_id"], removal["of_line"]),
            removal["edits"],
        )
        for row in queries.repeated_lines(spark, sample_sources).collect()
        for removal in json.loads(row.removed)
    }
    for duplicate, (original, edits) in duplicates.items():
        max_edits = max(2, len(lines[original]) // 20, len(lines[duplicate]) // 20)
        assert (
            original < duplicate
            and edit_distance(lines[original], lines[duplicate]) == edits <= max_edits
        )
    assert (
        max(
            Counter(
                line
                for position, line in lines.items()
                if line and position not in duplicates
            ).values()
        )
        == 1
    )


def test_toxicity_is_predicted_for_held_out_labels(spark):
    folder = get_sample_folder("sf0.01")
    rows = (
        queries.toxicity_scores(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )


def test_pipeline_filters_deduplicates_mixes_and_shards_documents(spark):
    folder = get_sample_folder("sf0.01")
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {row.doc_id: row.text for row in rows}
    labels = read_table(spark, folder, "labels").collect()
    retained = [
        [label.doc_id in texts for label in labels if label.toxic == toxic]
        for toxic in (0, 1)
    ]
    assert sum(retained[0]) > 0.7 * len(retained[0]) and sum(retained[1]) < 0.3 * len(
        retained[1]
    )
    assert len(set(texts.values())) == len(texts)
    items = read_table(spark, folder, "benchmark").collect()
    assert not any(item.text in text for item in items for text in texts.values())
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (n, slot) for n in range(24) for slot in range(sizes[n])
    ]


@pytest.mark.parametrize(
    ("rows", "counts"), [(make_edge_case_rows(), [14, 11, 11]), ([], [0, 0, 0])]
)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, sample_sources, rows, counts
):
    documents = table(spark, rows)
    results = [documents]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_sources)))
    assert [result.count() for result in results[1:4]] == counts
    assert all(result.columns == documents.columns for result in results[:-1])
    assert results[-1].count() == results[-2].count() and results[-1].columns[-2:] == [
        "shard",
        "slot",
    ]
