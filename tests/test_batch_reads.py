"""Tests that fact upserts minimize scans of the batch and stored tables while still handling edge cases."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.jobs.incremental import IncrementalFact
from tallyhouse.operators import lookup
from tallyhouse.operators.skew import HOT_KEY_MIN_ROWS, matching
from tallyhouse.plans.batch import BatchOrders
from tallyhouse.session import settings
from tallyhouse.sources.catalog import ParquetCatalog
from tallyhouse.sources.schemas import ORDER_TABLES
from tallyhouse.storage.order_ranges import OrderRanges
from tallyhouse.streaming.feeds import read_feed
from tallyhouse.streaming.job import await_termination
from tallyhouse.streaming.lines import FactUpsertJob
from tests.support import (
    get_final_plan,
    make_header,
    line,
    collect_sorted_rows,
    write_sources,
    write_table,
)


@pytest.fixture
def scans(spark, monkeypatch):
    """Capture the description of each Parquet scan in the query plans of Parquet writes."""

    def parquet_spy(writer, *args, **kwargs):
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        captured_scans.extend(re.findall(r"\) Scan parquet.*\n((?:.+\n)+)", plan))
        original_parquet(writer, *args, **kwargs)

    captured_scans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_scans


def count_full_scans(scans: list[str], table: str) -> int:
    """Count the scans of a table that have no pushed-down order ID range filter."""
    return sum(
        table in scan and "greaterthanorequal(orderid" not in scan.lower()
        for scan in scans
    )


def make_order_batch(spark, folder, **tables) -> dict:
    """Build a batch of the four order tables, empty unless rows are given."""
    return dict(ParquetCatalog(spark, write_sources(folder, **tables), ORDER_TABLES))


def stream(
    spark,
    job: FactUpsertJob,
    folder,
    source_folder: str,
    batch_id: int,
    main_rows=(),
    branch_rows=(),
) -> int:
    """Write a file to each order line feed, run the job and return the number of rows read from the feeds."""
    feeds = {"main_order_details": main_rows, "branch_order_details": branch_rows}
    for table, rows in feeds.items():
        write_table(folder / table / f"{batch_id}.parquet", table, rows)
    order_dfs = ParquetCatalog(
        spark, source_folder, ["main_orders", "branch_orders"]
    ).values()
    queries = job.start(
        *(read_feed(spark, str(folder / table), table) for table in feeds), *order_dfs
    )
    await_termination(queries)
    return sum(progress.numInputRows for progress in queries[0].recentProgress)


def test_merge_reads_batch_once_and_fully_scans_stored_partitions_once(
    spark, tmp_path, scans
):
    def count_row() -> bool:
        rows_read.add(1)
        return True

    fact = IncrementalFact(spark, str(tmp_path / "fact"))
    rows_read = spark.sparkContext.accumulator(0)
    headers = [make_header(order) for order in (1, 2, 3)]
    lines = [line(1, 10), line(2, 10), line(2, 11), line(3, 10)]
    fact.merge(
        1,
        make_order_batch(
            spark, tmp_path / "1", main_orders=headers[:2], main_order_details=lines[:2]
        ),
    )
    scans.clear()
    second_batch = make_order_batch(
        spark, tmp_path / "2", main_orders=headers[1:], main_order_details=lines[2:]
    )
    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    assert (
        fact.merge(
            2, {name: df.filter(count_row_udf()) for name, df in second_batch.items()}
        )
        == 2
    )
    assert rows_read.value == 4
    assert (
        count_full_scans(scans, "FactSales_Merged")
        == count_full_scans(scans, "OrderHeaders")
        == 1
    )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_merge_handles_null_keys_duplicates_and_empty_batches(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    def merge(batch_id: int, **tables) -> int:
        return fact.merge(
            batch_id, make_order_batch(spark, tmp_path / str(batch_id), **tables)
        )

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    fact = IncrementalFact(
        spark, str(tmp_path / "fact"), OrderRanges(ids_per_part=10, parts=2)
    )
    initial_lines = [
        line(None, 10, 7),
        line(None, None, 7),
        line(-3, None, 7),
        line(1, 10, 7),
        line(21, 10, 7),
    ]
    assert merge(1) == 0
    assert (
        merge(
            2,
            branch_order_details=initial_lines * 2,
            branch_orders=[make_header(1, customerid=5), make_header(None)] * 2,
        )
        == 5
    )
    assert merge(3) == 0
    assert merge(4, branch_order_details=[line(None, 10, 6), line(None, None, 8)]) == 1
    assert (
        merge(
            5,
            main_orders=[make_header(1, customerid="A"), make_header(2)],
            main_order_details=[line(-3, None, 7)],
        )
        == 1
    )
    columns = [
        "OrderID",
        "ProductID",
        "CustomerID",
        "SalesAmount",
        "first_batch",
        "last_changed_batch",
    ]
    assert collect_sorted_rows(fact.read().select(columns)) == [
        (-3, None, None, 7, 2, 2),
        (1, 10, "A", 7, 2, 5),
        (21, 10, None, 7, 2, 2),
        (None, 10, None, 6, 2, 4),
        (None, None, None, 7, 2, 2),
    ]


def test_stream_reads_batch_twice_and_fully_scans_stored_partitions_once(
    spark, shop, tmp_path, scans
):
    job = FactUpsertJob(spark, str(tmp_path / "job"))
    stream(spark, job, tmp_path, shop, 1, [line(1, 10), line(2, 10)])
    scans.clear()
    assert (
        stream(spark, job, tmp_path, shop, 2, [line(2, 11), line(3, 10)], [line(3, 11)])
        == 2 * 3
    )
    assert count_full_scans(scans, "FactSales_Streamed") == 1
    assert job.fact().count() == 5


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_stream_handles_null_keys_duplicates_and_empty_files(
    spark, shop, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    job = FactUpsertJob(
        spark, str(tmp_path / "job"), ranges=OrderRanges(ids_per_part=10, parts=2)
    )
    initial_lines = [
        line(None, 10, 7),
        line(None, None, 7),
        line(-3, None, 7),
        line(1, 10, 7),
        line(21, 10, 7),
    ]
    batches = [
        ([], []),
        ([], initial_lines * 2),
        ([], []),
        ([], [line(None, 10, 6), line(None, None, 8)]),
        ([line(-3, None, None), line(1, 10, 9)], []),
    ]
    for batch_id, (main_rows, branch_rows) in enumerate(batches):
        stream(spark, job, tmp_path, shop, batch_id, main_rows, branch_rows)
    assert collect_sorted_rows(
        job.fact().select("OrderID", "ProductID", "CustomerID", "SalesAmount")
    ) == [
        (-3, None, None, None),
        (1, 10, "AAAAA", 9),
        (21, 10, None, 7),
        (None, 10, None, 6),
        (None, None, None, 7),
    ]


@pytest.mark.parametrize("order", [7, None])
def test_detects_hot_order_key_in_batch_or_additional_input(spark, order):
    uniform_df = spark.range(2 * HOT_KEY_MIN_ROWS).toDF("orderid")
    skewed_df = uniform_df.select(F.lit(order).cast("bigint").alias("orderid"))
    uniform_batch = BatchOrders(OrderRanges(), uniform_df)
    assert (
        not uniform_batch.hot(uniform_df)
        and uniform_batch.hot(uniform_df).rows == 2 * HOT_KEY_MIN_ROWS
    )
    hot_keys = uniform_batch.hot(uniform_df, skewed_df)
    assert hot_keys.values == (order,) and hot_keys.rows > 3 * HOT_KEY_MIN_ROWS
    assert BatchOrders(OrderRanges(), skewed_df).hot(skewed_df, uniform_df).values == (
        order,
    )


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_matching_keys_are_broadcast_only_when_small_and_skip_join_when_empty(
    spark, monkeypatch, kind
):
    def get_anti_join_plan(key_filter: str) -> str:
        return get_final_plan(
            matching(df, lookup.find_matching_keys(df, df.filter(key_filter)), "anti")
        )

    df = spark.range(10).selectExpr(f"{kind}(id) AS id")
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
    threshold_keys = [
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    ]
    with settings(spark, dict.fromkeys(threshold_keys, "-1")):
        assert "BroadcastHashJoin" in get_anti_join_plan("id < 5")
        assert "SortMergeJoin" in get_anti_join_plan("id < 7")
        assert "Join" not in get_anti_join_plan("id < 0")
