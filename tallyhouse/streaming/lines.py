"""Streaming jobs that process order lines."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import (
    local_to_instant,
    to_date_key,
    wall_clock,
    year_month,
)
from tallyhouse.functions.measures import SALES_TYPE, net_amount
from tallyhouse.operators.columns import conform_to_schema, cast_decimals_to_double
from tallyhouse.operators.consolidate import SOURCE_RANK, union_with_source_rank
from tallyhouse.operators.lookup import find_matching_keys
from tallyhouse.operators.skew import matching
from tallyhouse.plans.batch import BatchOrders
from tallyhouse.plans.consolidation import current_headers
from tallyhouse.plans.fact import fact_to_order_lines, build_fact_sales
from tallyhouse.plans.schemas import FACT, FACT_SCHEMA
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import PartitionedTable, VersionedTable
from tallyhouse.streaming.feeds import END_OF_FEED, drop_end_of_feed_marker
from tallyhouse.streaming.job import StreamJob

log = logging.getLogger(__name__)

# The initial watermark is the Unix epoch, and the final watermark lags behind the end-of-feed marker.
_EVENT_TIME_BOUNDS = (datetime(1971, 1, 1), END_OF_FEED - timedelta(days=36_500))


class FactUpsertJob(StreamJob):
    """Loads the fact table from both sources' line streams, keeping the top-ranked line per order and product.

    Each micro-batch upserts into the partitions that contain its orders. A higher-ranked line replaces the stored
    one whenever it arrives, so lines never need to be buffered in state or dropped as late.
    """

    _ORIGIN = (SOURCE_RANK, "enteredat")

    def start(
        self,
        main_lines: DataFrame,
        branch_lines: DataFrame,
        main_orders: DataFrame,
        branch_orders: DataFrame,
    ) -> list[StreamingQuery]:
        """Start the upsert query. The order tables are static; each batch looks up its orders' current headers."""
        headers = union_with_source_rank(main_orders, branch_orders)

        def upsert_batch(batch_lines: DataFrame, batch_id: int) -> None:
            table = self._table()
            if table.has_batch(batch_id):
                return
            batch_orders = BatchOrders(self._ranges, batch_lines)
            partitions = table.parts_of(batch_orders.ids)
            partition_rows = table.read_parts(partitions)
            rows_in_range = batch_orders.within_range(partition_rows)
            existing_keys = find_matching_keys(rows_in_range, batch_orders.ids)
            existing_lines = fact_to_order_lines(
                matching(rows_in_range, existing_keys), self._ORIGIN
            )
            candidate_lines = existing_lines.unionByName(
                batch_lines, allowMissingColumns=True
            )
            batch_headers = headers.filter(batch_orders.covering)
            hot_keys = batch_orders.hot(batch_lines, existing_lines, batch_headers)
            upserts = build_fact_sales(
                candidate_lines,
                current_headers(batch_headers, hot_keys),
                hot_keys,
                keep=self._ORIGIN,
                group=self._ranges.slice(),
            )
            table.replace(
                upserts.unionByName(matching(partition_rows, existing_keys, "anti")),
                partitions,
                batch_id,
                rebalance=False,
            )

        lines = drop_end_of_feed_marker(
            union_with_source_rank(main_lines, branch_lines)
        )
        return [self._start(lines.writeStream.foreachBatch(upsert_batch), "fact")]

    def fact(self) -> DataFrame:
        """Return the current snapshot of the fact table."""
        return self._table().read().drop(SOURCE_RANK, "enteredat")

    def _table(self) -> PartitionedTable:
        schema = f"{FACT_SCHEMA}, {SOURCE_RANK} int, enteredat timestamp_ntz"
        return PartitionedTable(
            self._spark, self._folder, f"{FACT}_Streamed", schema, self._ranges.part()
        )


class MonthlySales(StreamJob):
    """Maintains line count, order count, quantity and sales per order month, deduplicating redelivered lines.

    Late lines are always counted, so the deduplication state retains every line. New lines are aggregated per
    order before the join with headers, which reduces even the largest order to one row.
    """

    _TOTALS = f"year_month string, line_count bigint, order_count bigint, quantity bigint, sales {SALES_TYPE}"

    def start(self, lines: DataFrame, headers: DataFrame) -> list[StreamingQuery]:
        """Start the aggregation query. ``headers`` is a static table with one header per order."""
        order_months = headers.select(
            "orderid",
            year_month(F.year("orderdate"), F.month("orderdate")).alias("year_month"),
        )

        def update_totals(batch_lines: DataFrame, batch_id: int) -> None:
            totals_table = self._table()
            counted_orders_table = self._counted_orders()
            aggregated = batch_lines.groupBy("orderid").agg(
                F.count("*"), F.sum("quantity"), F.sum(net_amount())
            )
            order_totals = materialize(
                aggregated.toDF("orderid", "line_count", "quantity", "sales")
            )
            partitions = counted_orders_table.parts_of(order_totals)
            counted_orders = counted_orders_table.read_parts(partitions)
            # Commit the totals first, so a replay either skips them or finds its orders not yet marked as counted.
            if not totals_table.has_batch(batch_id):
                deltas = (
                    order_months.filter(self._ranges.covering(order_totals))
                    .dropna()
                    .join(order_totals, "orderid")
                )
                deltas = deltas.join(
                    counted_orders.withColumn("order_count", F.lit(0)),
                    "orderid",
                    "left",
                )
                combined = totals_table.read().union(
                    conform_to_schema(deltas.fillna({"order_count": 1}), self._TOTALS)
                )
                totals_table.replace(
                    combined.groupBy("year_month").sum().toDF(*combined.columns),
                    batch_id,
                )
            if not counted_orders_table.has_batch(batch_id):
                counted_orders_table.replace(
                    counted_orders.union(order_totals.select("orderid")).distinct(),
                    partitions,
                    batch_id,
                )

        return [
            self._start(
                drop_end_of_feed_marker(lines)
                .dropDuplicates()
                .writeStream.foreachBatch(update_totals),
                "totals",
            )
        ]

    def totals(self) -> DataFrame:
        """Return the monthly totals as of the last committed batch."""
        return cast_decimals_to_double(self._table().read())

    def _table(self) -> VersionedTable:
        return VersionedTable(self._spark, self._folder, "MonthlySales", self._TOTALS)

    def _counted_orders(self) -> PartitionedTable:
        return PartitionedTable(
            self._spark,
            self._folder,
            "CountedOrders",
            "orderid bigint",
            self._ranges.part(),
        )


class LineHeaderJoinJob(StreamJob):
    """Left-joins each line to its order header when their entry times fall within a given interval.

    Every line is written exactly once: as soon as it matches a header, or as unmatched once a header can no longer
    arrive in time. Call ``close_feed`` on both feeds after the last rows to flush the remaining lines.

    Each micro-batch is joined as a whole, together with the rows buffered from earlier batches. Only rows that may
    still match are buffered, whereas a stream-stream join would write every row to the state store and later evict it.
    """

    SCHEMA = """orderid bigint, productid bigint, enteredat timestamp_ntz, amount decimal(37,8),
        matched boolean, customerid string, order_date_key int"""

    _WAITING = """is_header boolean, orderid bigint, productid bigint, enteredat timestamp_ntz, event_time timestamp,
        amount decimal(37,8), customerid string, order_date_key int"""

    def start(
        self,
        lines: DataFrame,
        headers: DataFrame,
        hours_before: int = 24,
        hours_after: int = 7 * 24,
        watermark_delay: str = "1 day",
    ) -> list[StreamingQuery]:
        """Start the join, matching lines entered from ``hours_before`` before their header to ``hours_after`` after.

        ``watermark_delay`` is how far out of order a feed's rows may arrive. Lines behind the watermark are written
        as unmatched, and headers behind it are dropped with a warning.
        """
        lines = lines.select(
            "orderid", "productid", "enteredat", net_amount().alias("amount")
        )
        headers = headers.select(
            "orderid",
            "enteredat",
            "customerid",
            to_date_key("orderdate").alias("order_date_key"),
        )
        events = union_with_source_rank(lines, headers).withColumns(
            {"is_header": F.col(SOURCE_RANK) == 1, "event_time": _event_time()}
        )
        join_condition = F.expr(f"""orderid = header_id
                AND enteredat >= header_enteredat - INTERVAL {hours_before:d} HOURS
                AND enteredat <= header_enteredat + INTERVAL {hours_after:d} HOURS""")
        # The join compares wall-clock times. Instants only control buffer eviction, and get a two-hour
        # margin because interval arithmetic on instants follows the session time zone's daylight saving.
        expiry_time = F.expr(
            f"event_time + if(is_header, {hours_after + 2:d}, {hours_before + 2:d}) * INTERVAL 1 HOUR"
        )

        def join_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._waiting().has_batch(batch_id):
                self._pair(
                    batch_df, batch_id, join_condition, expiry_time, watermark_delay
                )

        return [
            self._start(
                conform_to_schema(events, self._WAITING).writeStream.foreachBatch(
                    join_batch
                ),
                "pairs",
            )
        ]

    def paired_lines(self) -> DataFrame:
        """Return the matched and unmatched lines written so far."""
        return self._table().read()

    def _pair(
        self,
        batch_df: DataFrame,
        batch_id: int,
        join_condition: Column,
        expiry_time: Column,
        watermark_delay: str,
    ) -> None:
        output_table = self._table()
        buffer_table = self._waiting()
        max_event_times = {
            feed: int(buffer_table.version().notes.get(feed, 0))
            for feed in ("lines", "headers")
        }
        is_late = F.col("event_time") <= _compute_watermark(
            max_event_times, watermark_delay
        )
        feed_stats = batch_df.groupBy("is_header").agg(
            F.max(F.unix_millis("event_time")), F.count_if(is_late)
        )
        for is_header, batch_max_time, late_count in feed_stats.collect():
            feed = "headers" if is_header else "lines"
            max_event_times[feed] = max(max_event_times[feed], batch_max_time)
            if late_count:
                log.warning(
                    "%d %s came too late to be paired; consider allowing more disorder",
                    late_count,
                    feed,
                )

        events = (
            buffer_table.read()
            .withColumn("is_late", F.lit(False))
            .union(drop_end_of_feed_marker(batch_df).withColumn("is_late", is_late))
        )
        events = events.withColumn(
            "may_wait",
            ~F.col("is_late")
            & (expiry_time >= _compute_watermark(max_event_times, watermark_delay)),
        )
        lines = events.filter("NOT is_header")
        headers = events.filter("is_header AND NOT is_late")
        header_lookup = headers.selectExpr(
            "orderid AS header_id",
            "enteredat AS header_enteredat",
            "customerid",
            "order_date_key",
        )
        # Both sides are shuffled for this join only, so adaptive query execution can split a skewed order.
        joined = lines.drop("customerid", "order_date_key").join(
            header_lookup, join_condition & ~F.col("is_late"), "left"
        )
        joined = joined.withColumn("matched", F.isnotnull("header_id"))
        # Commit the output first, so a replay sees the same buffered rows as the first attempt.
        if not output_table.has_batch(batch_id):
            output_table.append(joined.filter("matched OR NOT may_wait"), batch_id)
        pending = joined.filter("may_wait AND NOT matched").unionByName(
            headers.filter("may_wait"), allowMissingColumns=True
        )
        buffer_table.replace(
            pending,
            batch=batch_id,
            **{feed: str(max_time) for feed, max_time in max_event_times.items()},
        )

    def _table(self) -> VersionedTable:
        return VersionedTable(self._spark, self._folder, "PairedLines", self.SCHEMA)

    def _waiting(self) -> PartitionedTable:
        return PartitionedTable(
            self._spark,
            self._folder,
            "WaitingRows",
            self._WAITING,
            F.expr("int(is_header)"),
        )


def _compute_watermark(
    max_event_times: Mapping[str, int], watermark_delay: str
) -> Column:
    """Return the global watermark, given each feed's maximum event time in epoch milliseconds."""
    return F.timestamp_millis(F.lit(min(max_event_times.values()))) - F.lit(
        watermark_delay
    ).cast("interval")


def _event_time() -> Column:
    """Convert ``enteredat`` to an instant, clamping all but the end-of-feed marker to the watermark's range."""
    entered_at, (lower_bound, upper_bound) = F.col("enteredat"), map(
        wall_clock, _EVENT_TIME_BOUNDS
    )
    clamped = F.least(F.greatest(entered_at, lower_bound), upper_bound)
    return local_to_instant(
        F.when(entered_at == wall_clock(END_OF_FEED), entered_at).otherwise(clamped)
    )
