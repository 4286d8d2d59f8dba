"""Tests for source unions, deduplication and column handling."""

import random

import pandas as pd
import pytest

from tallyhouse.operators.columns import ensure_columns, find_first_column
from tallyhouse.operators.consolidate import (
    SOURCE_RANK,
    consolidate,
    compute_consolidation_counts,
    union_with_source_rank,
)
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.consolidation import extract_customer_notes
from tests.support import in_fixed_order, collect_sorted_rows


def test_union_aligns_columns_by_name_and_uses_primary_types(spark):
    primary_df = spark.createDataFrame([("AAAAA", 1)], "key string, a int")
    secondary_df = spark.createDataFrame(
        [("x", 17)], "`zip/postal. code` string, key bigint"
    )
    union_df = union_with_source_rank(primary_df, secondary_df).drop(SOURCE_RANK)
    assert union_df.columns == ["key", "a", "zip/postal. code"]
    assert collect_sorted_rows(union_df) == [("17", None, "x"), ("AAAAA", 1, None)]


@pytest.mark.parametrize("hot", [None, HotKeys.none("a"), HotKeys("a", (1, None))])
def test_consolidation_matches_pandas_regardless_of_partitioning(spark, hot):
    choice = random.Random(3).choice
    source_rows = [
        [tuple(choice([0, 1, 2, None]) for _ in range(4)) for _ in range(40)]
        for _ in range(2)
    ]
    source_pdfs = [
        pd.DataFrame(rows, columns=list("abcd"), dtype="Int64").sort_values(["c", "d"])
        for rows in source_rows
    ]
    expected_pdf = (
        pd.concat(source_pdfs)
        .drop_duplicates(["a", "b"])
        .astype(object)
        .replace({pd.NA: None})
    )
    primary_df, secondary_df = (
        spark.createDataFrame(rows, "a int, b int, c int, d int").repartition(5)
        for rows in source_rows
    )
    assert collect_sorted_rows(
        consolidate(primary_df, secondary_df, ["a", "b"], hot=hot)
    ) == in_fixed_order(expected_pdf.to_numpy())


def test_rows_missing_key_column_deduplicate_to_one_row(spark):
    primary_df = spark.createDataFrame([("A",), ("B",)], "customerid string")
    secondary_df = spark.createDataFrame([(3,), (1,), (2,)], "id bigint")
    assert collect_sorted_rows(
        consolidate(primary_df, secondary_df, ["customerid"])
    ) == [("A", None), ("B", None), (None, 1)]


def test_primary_is_deduplicated_only_when_secondary_is_present(spark):
    primary_df = spark.createDataFrame([(1, "x"), (1, "x")], "key int, value string")
    assert consolidate(primary_df, None, ["key"]).count() == 2
    assert consolidate(primary_df, primary_df.limit(0), ["key"]).count() == 1
    assert collect_sorted_rows(
        compute_consolidation_counts(primary_df, None, ["key"])
    ) == [(2, 0, 2, 0)]
    assert collect_sorted_rows(
        compute_consolidation_counts(primary_df, primary_df.limit(0), ["key"])
    ) == [(2, 0, 1, 1)]


def test_only_missing_columns_are_added(spark):
    result_df = ensure_columns(
        spark.createDataFrame([("kept",)], "Notes string"), "notes string, rating int"
    )
    assert result_df.dtypes == [("Notes", "string"), ("rating", "int")]
    assert collect_sorted_rows(result_df) == [("kept", None)]


def test_customer_notes_use_first_available_key_column_or_omit_key(spark):
    rows = [(1, "a", "x"), (2, "b", ""), (3, "c", None)]
    customers_df = spark.createDataFrame(
        rows, "id int, customer_id string, notes string"
    )
    assert (
        find_first_column(customers_df, ["customerid", "customer_id", "id"])
        == "customer_id"
    )
    assert collect_sorted_rows(extract_customer_notes(customers_df)) == [
        ("a", "x"),
        ("b", ""),
    ]
    assert collect_sorted_rows(
        extract_customer_notes(customers_df.select("notes"))
    ) == [("",), ("x",)]
    assert extract_customer_notes(customers_df.drop("notes")) is None
