"""Tests that compare sketch-based queries and fuzzy name matching against exact results."""

import pytest

from tallyhouse.analytics import queries as analytics
from tallyhouse.analytics.sketches import find_frequent_products
from tallyhouse.expected import load_expected_sql
from tallyhouse.matching.queries import similar_product_names
from tests.support import run_in_duckdb, get_sample_folder


@pytest.fixture(params=["sample", "awkward_sources", "empty_sources"])
def folder(request) -> str:
    return (
        get_sample_folder("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def run_exact_query(folder: str, query_name: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with the named reference query available as the CTE ``given``."""
    return run_in_duckdb(
        folder, f"WITH given AS ({load_expected_sql(query_name)}) {sql}"
    )[1]


def assert_best_sellers(
    estimates: list, exact_counts: dict[int, int], total_lines: int
) -> None:
    reported_ids = {row.productid for row in estimates}
    assert {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.002 * total_lines
    } <= reported_ids
    for product_id, estimate, reported_total in estimates:
        assert (
            reported_total == total_lines
            and exact_counts[product_id] >= 0.0015 * total_lines
        )
        assert abs(estimate - exact_counts[product_id]) <= 0.0005 * total_lines


def test_approx_best_sellers_are_within_error_bounds(spark, folder):
    sql = "SELECT productid, count(*) FROM given WHERE productid NOTNULL GROUP BY productid"
    counts = dict(run_exact_query(folder, "stacked_lines", sql))
    assert_best_sellers(
        analytics.approx_best_sellers(spark, folder).collect(),
        counts,
        sum(counts.values()),
    )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 700 = 1 THEN -2 WHEN id % 4 = 2 THEN -3 ELSE id END AS productid"
    )
    assert_best_sellers(
        find_frequent_products(lines_df, 0.002, 0.0005).collect(),
        {-1: 2_000, -2: 1_429, -3: 250_000},
        1_000_000,
    )


def test_name_matching_has_exact_scores_and_high_recall(spark, folder):
    def load_trigram_sets(sql: str) -> dict[int, set[str]]:
        rows = run_in_duckdb(folder, sql)[1]
        names = {
            key: "".join(
                c for c in (name or "").lower() if c.isalpha() or c.isdecimal()
            )
            for key, name in rows
        }
        return {
            key: {name[i : i + 3] for i in range(len(name) - 2)}
            for key, name in names.items()
            if len(name) > 2
        }

    main_trigrams_by_id = load_trigram_sets(
        "SELECT productid, productname FROM main_products"
    )
    expected = {
        (branch_id, product_id, similarity, branch_id == product_id)
        for branch_id, branch_trigrams in load_trigram_sets(
            "SELECT id, product_name FROM branch_products"
        ).items()
        for product_id, main_trigrams in main_trigrams_by_id.items()
        if (
            similarity := len(branch_trigrams & main_trigrams)
            / len(branch_trigrams | main_trigrams)
        )
        >= 0.7
    }
    actual = [tuple(row) for row in similar_product_names(spark, folder).collect()]
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= int(0.97 * len(expected))
