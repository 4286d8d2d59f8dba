"""Tests for the shuffle and storage behavior of jobs, based on the query plans of their writes."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.analytics.queries import sales_cube
from tallyhouse.jobs import incremental
from tallyhouse.models import customer_links
from tallyhouse.operators import skew
from tallyhouse.plans.star import Star
from tallyhouse.session import settings
from tallyhouse.sources.catalog import ParquetCatalog
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import save
from tallyhouse.streaming.feeds import read_feed
from tallyhouse.streaming.job import await_termination
from tallyhouse.streaming.lines import FactUpsertJob
from tests.support import line, collect_sorted_rows, write_sources, write_table


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Capture the input columns of each shuffle in Parquet writes, with automatic broadcast joins disabled."""

    def parquet_spy(writer, *args, **kwargs):
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", names))
            for names in re.findall(r"\) Exchange\s+Input (.*)", plan)
        )
        original_parquet(writer, *args, **kwargs)

    shuffle_columns = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    threshold_keys = [
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ]
    with settings(spark, dict.fromkeys(threshold_keys, "-1")):
        yield shuffle_columns


def test_stream_shuffles_order_lines_but_not_fact_rows(spark, shop, tmp_path, shuffled):
    job = FactUpsertJob(spark, str(tmp_path / "job"))
    tables = ["main_order_details", "branch_order_details"]
    order_dfs = ParquetCatalog(spark, shop, ["main_orders", "branch_orders"]).values()
    for batch_id, rows in enumerate(
        [[line(-1, 10, 5), line(2, 10, 6)], [line(2, 10, 4), line(3, 10, 7)]]
    ):
        for table in tables:
            write_table(tmp_path / table / f"{batch_id}.parquet", table, rows)
        await_termination(
            job.start(
                *(read_feed(spark, str(tmp_path / table), table) for table in tables),
                *order_dfs,
            )
        )
    assert collect_sorted_rows(job.fact().select("OrderID", "SalesAmount")) == [
        (-1, 5),
        (2, 4),
        (3, 7),
    ]
    assert not any("SalesAmount" in columns for columns in shuffled)
    assert sum("unitprice" in columns for columns in shuffled) == 2


def test_merge_compares_only_existing_orders(spark, tmp_path, monkeypatch):
    def dated_spy(stored_df, rebuilt_df, batch_id):
        compared_keys.append(
            collect_sorted_rows(rebuilt_df.select("OrderID", "ProductID"))
        )
        return original_dated(stored_df, rebuilt_df, batch_id)

    def merge(batch_id, *rows):
        return fact.merge(
            batch_id,
            ParquetCatalog(
                spark, write_sources(tmp_path / str(batch_id), main_order_details=rows)
            ),
        )

    compared_keys = []
    original_dated = incremental._dated
    fact = incremental.IncrementalFact(spark, str(tmp_path / "fact"))
    monkeypatch.setattr(incremental, "_dated", dated_spy)
    assert merge(1, line(1, 10), line(2, 10)) == 2
    assert merge(2, line(2, 11), line(3, 10), line(None, 10)) == 3
    assert compared_keys == [[], [(2, 10), (2, 11)]] and fact.read().count() == 5


def test_saved_tables_and_intermediate_results_use_zstd_compression(spark):
    files = (
        save(spark.range(5), "Numbers").inputFiles()
        + materialize(spark.range(5)).inputFiles()
    )
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_both_matching_passes_reuse_main_customer_signatures(spark, monkeypatch):
    def signatures_spy(profiles_df, key):
        captured_keys.append(key)
        return original_signatures(profiles_df, key)

    captured_keys = []
    original_signatures = customer_links._signatures
    fields = customer_links.FIELDS
    monkeypatch.setattr(customer_links, "_signatures", signatures_spy)
    main_df = spark.range(3).selectExpr(
        "string(id) AS customerid", *(f"md5(id || '{name}') {name}" for name in fields)
    )
    branch_df = main_df.filter("customerid = '1'").selectExpr(
        "7L AS branch_id", *fields
    )
    assert collect_sorted_rows(
        customer_links.match_customers(
            None, materialize(main_df), materialize(branch_df)
        )
    ) == [(7, "1", 1.0)]
    assert captured_keys.count("customerid") == 1


@pytest.mark.parametrize("rows_per_core", [6_000, 12_000])
def test_partition_size_stays_bounded_as_input_grows(
    spark, shop, monkeypatch, rows_per_core
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2_000)
    sources = dict(ParquetCatalog(spark, shop))
    lines_df = spark.range(rows_per_core * spark.sparkContext.defaultParallelism).toDF(
        "orderid"
    )
    sources["main_order_details"] = sources["main_order_details"].unionByName(
        lines_df, allowMissingColumns=True
    )
    partition_sizes = (
        Star(sources).fact.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(size for _, size in partition_sizes) < 3_000
