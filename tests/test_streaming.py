"""Test the streaming jobs with handwritten input, replaying the last micro-batch to check idempotency."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest

from tallyhouse.sources.catalog import ParquetCatalog
from tallyhouse.storage.order_ranges import OrderRanges
from tallyhouse.streaming.feeds import close_feed, read_feed
from tallyhouse.streaming.job import await_termination
from tallyhouse.streaming.lines import FactUpsertJob, LineHeaderJoinJob, MonthlySales
from tallyhouse.streaming.orders import OverdueAlerts, ShippingStatus, WeeklyOrders
from tests.support import (
    make_header,
    line,
    collect_sorted_rows,
    unreadable,
    write_table,
)


class StreamHarness:
    """Write a job's input feeds and run it, simulating a crash between the sink write and the checkpoint commit."""

    def __init__(self, spark, folder: Path, job_cls, tables, *static_dfs, **options):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.static = static_dfs
        self.options = options
        self.job = job_cls(
            spark,
            str(folder / "job"),
            state_partitions=2,
            ranges=OrderRanges(ids_per_part=10),
        )
        self._numbers = count()
        for table in tables:
            (folder / table).mkdir()

    def deliver(self, *rows_per_table):
        for table, rows in zip(self.tables, rows_per_table):
            write_table(
                self.folder / table / f"{next(self._numbers)}.parquet", table, rows
            )
        self.run()
        for commits_dir in self.folder.glob("job/progress/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self.run()

    def run(self):
        feeds = [
            read_feed(self.spark, str(self.folder / table), table)
            for table in self.tables
        ]
        await_termination(self.job.start(*feeds, *self.static, **self.options))


def test_upsert_replaces_line_only_with_higher_priority_record(spark, shop, tmp_path):
    order_dfs = ParquetCatalog(spark, shop, ["main_orders", "branch_orders"]).values()
    harness = StreamHarness(
        spark,
        tmp_path,
        FactUpsertJob,
        ["main_order_details", "branch_order_details"],
        *order_dfs,
    )
    harness.deliver([line(1, 11, 5)], [line(1, 10, 99), line(None, 10, 7)])
    harness.deliver(
        [line(1, 10, 20, enteredat="2021-01-01"), line(1, 11, 6)],
        [line(None, 10, 8), line(1, 11, 1)],
    )
    assert collect_sorted_rows(
        harness.job.fact().select("OrderID", "ProductID", "CustomerID", "SalesAmount")
    ) == [
        (1, 10, "AAAAA", 20),
        (1, 11, "AAAAA", 5),
        (None, 10, None, 7),
    ]


def test_monthly_totals_deduplicate_redelivered_lines_and_count_distinct_orders(
    spark, shop, tmp_path
):
    harness = StreamHarness(
        spark,
        tmp_path,
        MonthlySales,
        ["main_order_details"],
        ParquetCatalog(spark, shop)["main_orders"],
    )
    harness.deliver([line(1, 10, 5), line(2, 10, None, None), line(9, 10)])
    assert collect_sorted_rows(harness.job.totals()) == [
        ("2020-01", 1, 1, 1, 5),
        ("2020-02", 1, 1, None, None),
    ]
    harness.deliver(
        [
            line(1, 10, 5),
            line(2, 10, None, None),
            line(1, 10, 6, enteredat="2019-01-01"),
        ]
    )
    assert collect_sorted_rows(harness.job.totals()) == [
        ("2020-01", 2, 1, 2, 11),
        ("2020-02", 1, 1, None, None),
    ]


def test_join_matches_within_time_bounds_and_flushes_lines_on_close(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, LineHeaderJoinJob, ["main_order_details", "main_orders"]
    )
    # The join window spans a daylight saving transition in the session time zone.
    harness.deliver(
        [
            line(1, 1, enteredat="2024-03-04 11:59:59.999999"),
            line(1, 2, enteredat="2024-03-04 12:00"),
        ],
        [make_header(7, enteredat="2024-03-04")],
    )
    harness.deliver(
        [
            *[line(1, 3, enteredat="2024-03-12 12:00")] * 2,
            line(1, 4, enteredat="2024-03-12 12:00:00.000001"),
        ],
        [make_header(1, "2024-03-05", enteredat="2024-03-05 12:00", customerid="A")],
    )
    for table in harness.tables:
        close_feed(spark, str(tmp_path / table), table)
    harness.deliver()
    assert collect_sorted_rows(
        harness.job.paired_lines().select(
            "productid", "matched", "customerid", "order_date_key"
        )
    ) == [
        (1, False, None, None),
        (2, True, "A", 20240305),
        (3, True, "A", 20240305),
        (3, True, "A", 20240305),
        (4, False, None, None),
    ]


def test_join_keeps_old_and_late_lines_across_multiple_files(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, LineHeaderJoinJob, ["main_order_details", "main_orders"]
    )
    for product, entered_at in [
        (1, "2024-06-02"),
        (2, "2024-01-01"),
        (3, "1900-01-01"),
        (4, "1901-01-01"),
    ]:
        path = tmp_path / "main_order_details" / f"first-{product}.parquet"
        write_table(
            path,
            "main_order_details",
            [line(min(product, 3), product, enteredat=entered_at)],
        )
    times = ["2024-06-02", "2024-01-01", "1900-01-01"]
    harness.deliver(
        [],
        [
            make_header(order, enteredat=entered_at)
            for order, entered_at in enumerate(times, start=1)
        ],
    )
    # The watermark is now 2024-06-01 00:00.
    times = [
        "2024-01-01",
        "2024-01-01",
        "2024-06-01",
        "2024-06-01 00:00:00.000001",
        "9999-12-31",
    ]
    harness.deliver(
        [
            line(1, product, enteredat=entered_at)
            for product, entered_at in zip([5, 5, 6, 7, 8], times)
        ]
    )
    for table in harness.tables:
        close_feed(spark, str(tmp_path / table), table)
    harness.run()
    expected = [
        (product, product in (1, 2, 3, 7)) for product in (1, 2, 3, 4, 5, 5, 6, 7, 8)
    ]
    assert (
        collect_sorted_rows(harness.job.paired_lines().select("productid", "matched"))
        == expected
    )


@pytest.mark.parametrize(
    ("job", "tables", "static"),
    [
        (
            FactUpsertJob,
            ["main_order_details", "branch_order_details"],
            ["main_orders", "branch_orders"],
        ),
        (MonthlySales, ["main_order_details"], ["main_orders"]),
        (ShippingStatus, ["branch_orders"], []),
        (OverdueAlerts, ["branch_orders"], []),
    ],
)
def test_batch_reads_only_affected_partitions(
    spark, shop, tmp_path, job, tables, static
):
    def run_batch(name: str, *orders: int) -> None:
        rows = [
            line(order, 1) if "details" in tables[0] else make_header(order)
            for order in orders
        ]
        write_table(tmp_path / tables[0] / f"{name}.parquet", tables[0], rows)
        harness.run()

    harness = StreamHarness(
        spark, tmp_path, job, tables, *ParquetCatalog(spark, shop, static).values()
    )
    run_batch("many", 1, 11, 21)
    with unreadable(tmp_path.glob("job/*/*/part=[02]/*.parquet")):
        run_batch("one", 12)
    assert sorted(part.name for part in tmp_path.glob("job/*/*/part=?")) == [
        "part=0",
        "part=1",
        "part=1",
        "part=2",
    ]


def test_join_state_retains_only_rows_that_can_still_match(spark, tmp_path, caplog):
    harness = StreamHarness(
        spark, tmp_path, LineHeaderJoinJob, ["main_order_details", "main_orders"]
    )
    days = {month: f"2024-{month:02d}-01" for month in range(1, 13)}
    lines = [
        line(order, 1, enteredat=day) for order, day in (days | {13: days[12]}).items()
    ]
    harness.deliver(
        lines, [make_header(order, enteredat=day) for order, day in days.items()]
    )
    assert not list(tmp_path.glob("job/progress/pairs/state"))
    assert collect_sorted_rows(
        harness.job._waiting().read().select("orderid", "is_header")
    ) == [(12, True), (13, False)]
    harness.deliver(
        [],
        [make_header(13, enteredat="2024-12-02"), make_header(14, enteredat=days[1])],
    )
    assert sorted(
        collect_sorted_rows(harness.job.paired_lines().select("orderid", "matched"))
    ) == [(n, True) for n in range(1, 14)]
    assert "1 headers came too late" in caplog.text


def test_query_failure_stops_other_queries(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    write_table(tmp_path / "feed" / "0.parquet", "main_orders", [make_header(1)])
    feed_df = read_feed(spark, str(tmp_path / "feed"), "main_orders")
    healthy_queries = WeeklyOrders(
        spark, str(tmp_path / "job"), every="1 second", state_partitions=1
    ).start(feed_df)
    failing_query = feed_df.writeStream.foreachBatch(fail_batch).start(
        checkpointLocation=str(tmp_path / "failing")
    )
    with pytest.raises(Exception, match="disk full"):
        await_termination([*healthy_queries, failing_query], poll_seconds=1)
    assert not any(query.isActive for query in healthy_queries)


def test_updated_order_is_removed_from_previous_shipping_group(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ShippingStatus, ["branch_orders"])
    harness.deliver(
        [
            make_header(1, enteredat="2024-01-02", shipvia=1, freight=5),
            make_header(2, shipvia=1),
        ]
    )
    assert collect_sorted_rows(harness.job.counts()) == [(1, "Non Livré", 2, 5)]
    shipped = make_header(
        1, enteredat="2024-01-03", shippeddate="2024-01-03", freight=6
    )
    harness.deliver(
        [shipped, shipped, make_header(2, enteredat="2019-01-01", shipvia=9, freight=9)]
    )
    assert collect_sorted_rows(harness.job.counts()) == [
        (1, "Non Livré", 1, None),
        (None, "Livré", 1, 6),
    ]
    harness.deliver([make_header(1, enteredat="2024-01-04", shipvia=1, freight=0)])
    assert collect_sorted_rows(harness.job.counts()) == [(1, "Non Livré", 2, 0)]


def test_late_order_for_closed_week_is_written_to_side_output_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, WeeklyOrders, ["main_orders"])
    harness.deliver(
        [
            make_header(1, "2024-01-07 23:00", "2024-01-14 23:59:59.999999", freight=4),
            make_header(3),
        ]
    )
    harness.deliver([make_header(2, "2024-01-01", "2024-01-15", freight=9)])
    assert collect_sorted_rows(harness.job.weeks()) == [(date(2024, 1, 1), 1, 1, 4)]
    assert collect_sorted_rows(harness.job.late_orders().select("orderid")) == [(2,)]


def test_alert_is_emitted_once_when_event_time_passes_deadline(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, OverdueAlerts, ["branch_orders"])
    start = "2024-03-01"
    deadline = "2024-03-15"
    after_deadline = "2024-03-15 00:00:00.000001"
    harness.deliver(
        [
            *(make_header(order, enteredat=start, shipvia=1) for order in (1, 2, 3)),
            make_header(2, enteredat=deadline, shipvia=None),
            make_header(3, enteredat="2024-03-02", shippeddate=start),
            make_header(3, enteredat="2024-03-03"),
        ]
    )
    assert harness.job.alerts().count() == 0
    harness.deliver(
        [
            make_header(1, enteredat=deadline, shippeddate=deadline),
            make_header(4, enteredat=after_deadline),
        ]
    )
    expected = [(2, datetime(2024, 3, 1), datetime(2024, 3, 15), None)]
    assert collect_sorted_rows(harness.job.alerts()) == expected
    harness.deliver(
        [
            make_header(2, enteredat=start, shipvia=1),
            make_header(2, enteredat="2024-03-20", shippeddate=deadline),
        ]
    )
    assert collect_sorted_rows(harness.job.alerts()) == expected
