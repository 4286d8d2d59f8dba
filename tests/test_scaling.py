"""Test query plan properties that matter at scale: shuffle count, column pruning and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics import queries as analytics
from tallyhouse.analytics.logistics import allocate_freight
from tallyhouse.operators.skew import HotKeys, matching, adaptive_skew_join
from tallyhouse.plans import queries as plans
from tallyhouse.plans.star import Star
from tallyhouse.reports import queries as reports
from tallyhouse.session import settings
from tallyhouse.sources.catalog import ParquetCatalog
from tests.support import get_final_plan, collect_sorted_rows

# Make Spark plan a few thousand rows as if they were a table too large to broadcast.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half the rows share one key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "query", [plans.fact_sales, plans.fact_sales_current, analytics.freight_allocation]
)
def test_lines_and_headers_are_each_shuffled_once(spark, sample_sources, query):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert extract_shuffle_keys(get_final_plan(query(spark, sample_sources))) == [
            "orderid",
            "orderid",
        ]


def test_distinct_order_count_reuses_fact_partitioning(spark, sample_sources):
    with settings(spark, LARGE_SCALE_SETTINGS):
        keys = extract_shuffle_keys(
            get_final_plan(reports.shipping_status(spark, sample_sources))
        )
    assert sum("orderid" in key.lower() for key in keys) == 2


def test_report_prunes_unused_columns(spark, sample_sources):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_final_plan(reports.sales_by_country(spark, sample_sources)),
    )
    columns = {
        re.sub(r"#\d+L?", "", column) for scan in scans for column in scan.split(",")
    }
    assert columns == {
        "orderid",
        "productid",
        "unitprice",
        "quantity",
        "discount",
        "enteredat",
        "customerid",
        "country",
    }


def test_hot_key_detection_uses_row_count_and_partition_size_thresholds(lopsided):
    assert HotKeys.find("key", lopsided, min_rows=10_000).values == (0,)
    assert not HotKeys.find("key", lopsided, min_rows=100_000)
    assert HotKeys.find(
        "key", lopsided.selectExpr("key % 100 AS key"), min_rows=100
    ).values == (0,)


def test_skewed_order_is_split_across_partitions(spark, shop, lopsided):
    sources = dict(ParquetCatalog(spark, shop))
    lines_df = lopsided.selectExpr("key AS orderid", "value AS productid")
    sources["main_order_details"] = sources["main_order_details"].unionByName(
        lines_df, allowMissingColumns=True
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        sizes = (
            Star(sources, hot_rows=10_000)
            .fact.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in sizes) < 3_000


def test_order_with_high_join_fanout_is_split_across_partitions(spark, shop):
    sources = dict(ParquetCatalog(spark, shop))
    lines_df = spark.range(3_000).selectExpr("77L AS orderid", "id AS productid")
    for name, extra_df in {
        "main_order_details": lines_df,
        "branch_orders": lines_df.select("orderid"),
    }.items():
        sources[name] = sources[name].unionByName(extra_df, allowMissingColumns=True)
    with settings(
        spark,
        {
            name: value
            for name, value in LARGE_SCALE_SETTINGS.items()
            if "Broadcast" in name
        },
    ):
        sizes = [
            size
            for _, size in Star(sources)
            .fact.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) == 9_000_005 and max(sizes) < 900_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_keys_of_different_types(spark, how):
    left = spark.range(20).selectExpr("int(id) AS key")
    right = spark.range(10, 30).selectExpr("id AS key", "id")
    assert (
        collect_sorted_rows(adaptive_skew_join(left, right, ["key"], how))
        == collect_sorted_rows(left.join(right, "key", how))
        != []
    )


def test_country_report_plan_has_no_expand_node(spark, sample_sources):
    assert "Expand" not in get_final_plan(
        reports.sales_by_country(spark, sample_sources)
    )


def test_skew_join_to_own_aggregate_splits_skewed_partitions(spark, lopsided):
    totals_df = lopsided.groupBy("key").count()
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" not in get_final_plan(
            lopsided.join(totals_df, "key").groupBy("key").max()
        )
        assert "skew=true" in get_final_plan(
            adaptive_skew_join(lopsided, totals_df, ["key"]).groupBy("key").max()
        )


def test_filtering_by_keys_splits_skewed_partitions(spark, lopsided):
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_final_plan(
            matching(lopsided, lopsided.select("key").distinct()).groupBy("key").max()
        )
