"""Model tests covering holdout quality, data leakage, reproducibility and edge cases."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.expected import load_expected_sql
from tallyhouse.models import categories, churn, customer_links, forecast, queries
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_in_duckdb,
    get_sample_folder,
)

ALTERNATE_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def sample() -> str:
    return get_sample_folder("sf0.01")


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    is_positive = np.array(labels)
    u_statistic = (
        pd.Series(scores).rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / is_positive.sum() / (~is_positive).sum()


def split_purchases_at_cutoff(folder: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the products each customer bought before the cutoff and those bought on or after it."""
    sql = f"""SELECT CustomerID, ProductID, OrderDateKey >= 20240701 FROM ({load_expected_sql("fact_sales_current")})
              WHERE OrderQuantity > 0 AND CustomerID NOTNULL AND ProductID NOTNULL AND OrderDateKey NOTNULL"""
    splits = defaultdict(set), defaultdict(set)
    for customer_id, product_id, is_holdout in run_in_duckdb(folder, sql)[1]:
        splits[is_holdout][customer_id].add(product_id)
    return splits


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (queries.customer_segments, "segment BETWEEN 0 AND 4"),
    ],
)
def test_edge_case_inputs_produce_valid_scores(spark, awkward_sources, job, condition):
    assert set(
        collect_sorted_rows(job(spark, awkward_sources).selectExpr(condition))
    ) == {(True,)}


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def true_sales(year: int, month: int) -> float:
        return 100 * month * 1.2 ** (year - 2021 + month / 12)

    rows = [
        ("Tea", date(year, month, 1), true_sales(year, month))
        for year in (2021, 2022)
        for month in range(1, 13)
    ]
    rows += [("Tea", date(2023, 1, 1), 1e9), ("New", date(2023, 1, 1), 5.0)]
    monthly_df = spark.createDataFrame(
        rows, "category string, month_start date, sales double"
    )
    assert_same_rows(
        forecast.forecast_sales(monthly_df, date(2023, 1, 1), 2)
        .drop("baseline_sales")
        .collect(),
        [
            ("Tea", date(2023, 1, 1), true_sales(2023, 1), 1e9),
            ("Tea", date(2023, 2, 1), true_sales(2023, 2), 0.0),
        ],
    )


def test_churn_training_excludes_orders_on_or_after_cutoff(spark):
    cutoff = date(2024, 7, 1)
    rows = [
        ("gone", date(2024, 1, 2)),
        ("gone", cutoff),
        ("kept", date(2024, 1, 2)),
        ("kept", date(2024, 6, 30)),
    ]
    orders_df = spark.createDataFrame(rows, "customerid string, orderdate date")
    snapshots_df = churn.build_snapshots(orders_df, churn.latest_training_date(cutoff))
    assert collect_sorted_rows(
        snapshots_df.select("customerid", "all_orders", "churned")
    ) == [("gone", 1, True), ("kept", 1, False)]


def test_assigns_distinct_segments_when_fewer_customers_than_segments(spark, shop):
    assert sorted(
        row.segment for row in queries.customer_segments(spark, shop).collect()
    ) == [0, 1]


def test_phone_shared_by_all_customers_does_not_generate_all_pairs(spark):
    fields = dict.fromkeys(customer_links.FIELDS, F.lit("shared")) | {
        "name": F.md5(F.col("id").cast("string"))
    }
    profiles_df = spark.range(200).withColumns(fields)
    main_df = profiles_df.withColumnRenamed("id", "customerid")
    branch_df = profiles_df.withColumnRenamed("id", "branch_id")
    assert collect_sorted_rows(
        customer_links.generate_candidate_pairs(main_df, branch_df)
    ) == [(key, key) for key in range(200)]


def test_category_model_does_not_truncate_large_vocabulary(spark, tmp_path):
    products_df = spark.range(70_000).selectExpr(
        "id ProductKey", "'w' || id ProductName", "string(id % 4) CategoryName"
    )
    predictions_df = categories.predict(
        categories.train(products_df, str(tmp_path)), products_df
    )
    assert predictions_df.where("predicted_category = known_category").count() == 70_000


def test_forecast_uses_full_history_and_extrapolates_steep_growth(spark):
    def forecast_next_month(sales: list[float]) -> float:
        rows = [
            ("Tea", date(2015 + month // 12, month % 12 + 1, 1), value)
            for month, value in enumerate(sales)
        ]
        monthly_df = spark.createDataFrame(
            rows, "category string, month_start date, sales double"
        )
        return (
            forecast.forecast_sales(monthly_df, date(2015 + len(sales) // 12, 1, 1), 1)
            .first()
            .forecast_sales
        )

    assert forecast_next_month([5.0] * 96) == pytest.approx(5)
    assert forecast_next_month([50.0] + [5.0] * 95) != pytest.approx(5)
    assert forecast_next_month(
        [3 ** (month / 12) for month in range(24)]
    ) == pytest.approx(9)
