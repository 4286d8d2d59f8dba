"""Streaming jobs that process order headers."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import wall_clock
from tallyhouse.functions.measures import shipping_status
from tallyhouse.operators.columns import conform_to_schema, union_all
from tallyhouse.operators.consolidate import deduplicate_by_key
from tallyhouse.operators.skew import matching, adaptive_skew_join
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import PartitionedTable, VersionedTable
from tallyhouse.streaming.feeds import drop_end_of_feed_marker
from tallyhouse.streaming.job import StreamJob


class ShippingStatus(StreamJob):
    """Maintains shipped and unshipped order counts per shipper from header updates that may arrive out of order.

    An order's state is its latest header by entry time. Each micro-batch retracts its orders from their previous
    groups and adds them to their new ones, reading only the partitions that contain those orders.
    """

    _STATE = "orderid bigint, enteredat timestamp_ntz, shipvia bigint, shipping_status string, freight decimal(19,4)"
    _COUNTS = "shipvia bigint, shipping_status string, order_count bigint, freight decimal(29,4), charged bigint"

    def start(self, headers: DataFrame) -> list[StreamingQuery]:
        """Start the aggregation query."""
        updates = conform_to_schema(
            drop_end_of_feed_marker(headers).withColumn(
                "shipping_status", shipping_status("shippeddate")
            ),
            self._STATE,
        )
        return [self._start(updates.writeStream.foreachBatch(self._apply), "counts")]

    def counts(self) -> DataFrame:
        """Return the order counts and freight totals as of the last committed batch."""
        return self._counts().read().drop("charged")

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        state_table = self._orders()
        counts_table = self._counts()
        if state_table.has_batch(batch_id):
            return
        partitions = state_table.parts_of(updates)
        order_ids = updates.select("orderid").distinct()
        partition_rows = state_table.read_parts(partitions)
        old_states = matching(partition_rows, order_ids)
        new_states = deduplicate_by_key(
            old_states.unionByName(updates), ["orderid"], [F.desc("enteredat")]
        )
        # Commit the counts first, so a replay either skips them or finds the old states still in place.
        if not counts_table.has_batch(batch_id):
            combined = union_all(
                [
                    counts_table.read(),
                    self._signed(old_states, -1),
                    self._signed(new_states, 1),
                ]
            )
            totals = combined.groupBy("shipvia", "shipping_status").agg(
                F.expr("sum(order_count) AS order_count"),
                F.expr("if(sum(charged) > 0, sum(freight), NULL) AS freight"),
                F.expr("sum(charged) AS charged"),
            )
            counts_table.replace(
                conform_to_schema(totals.filter("order_count > 0"), self._COUNTS),
                batch_id,
            )
        state_table.replace(
            matching(partition_rows, order_ids, "anti").unionByName(new_states),
            partitions,
            batch_id,
        )

    @staticmethod
    def _signed(states: DataFrame, sign: int) -> DataFrame:
        return states.selectExpr(
            "shipvia",
            "shipping_status",
            f"{sign} AS order_count",
            f"{sign} * freight AS freight",
            f"if(freight IS NULL, 0, {sign}) AS charged",
        )

    def _orders(self) -> PartitionedTable:
        return PartitionedTable(
            self._spark, self._folder, "OrderStates", self._STATE, self._ranges.part()
        )

    def _counts(self) -> VersionedTable:
        return VersionedTable(self._spark, self._folder, "ShippingStatus", self._COUNTS)


class WeeklyOrders(StreamJob):
    """Counts orders by the week of their order date, and writes those entered after it closed to a separate sink.

    Lateness depends only on the row, not on the batch it arrives in, so there is no watermark to drop late rows.
    """

    SCHEMA = "week_start date, on_time_orders bigint, late_orders bigint, on_time_freight decimal(29,4)"

    def start(
        self, headers: DataFrame, closes_after_days: int = 14
    ) -> list[StreamingQuery]:
        """Start both queries. A week closes at midnight, ``closes_after_days`` days after its Monday."""
        flagged_orders = (
            drop_end_of_feed_marker(headers)
            .dropna(subset=["orderdate"])
            .withColumn(
                "week_start", F.expr("date_sub(date(orderdate), weekday(orderdate))")
            )
            .withColumn(
                "is_late", F.datediff("enteredat", "week_start") >= closes_after_days
            )
        )
        weekly_totals = flagged_orders.groupBy("week_start").agg(
            F.expr("count_if(NOT is_late) AS on_time_orders"),
            F.expr("count_if(is_late) AS late_orders"),
            F.expr("sum(if(is_late, NULL, freight)) AS on_time_freight"),
        )
        late_orders = flagged_orders.filter("is_late").drop("is_late")
        return [
            self._start(
                weekly_totals.writeStream.outputMode("complete").foreachBatch(
                    self._table().replace
                ),
                "weeks",
            ),
            self._start(
                late_orders.writeStream.format("parquet").option(
                    "path", f"{self._folder}/LateOrders"
                ),
                "late",
            ),
        ]

    def weeks(self) -> DataFrame:
        """Return the weekly totals as of the last committed batch."""
        return self._table().read()

    def late_orders(self) -> DataFrame:
        """Return the headers that were entered after their week had closed."""
        return self._spark.read.parquet(f"{self._folder}/LateOrders")

    def _table(self) -> VersionedTable:
        return VersionedTable(self._spark, self._folder, "WeeklyOrders", self.SCHEMA)


class OverdueAlerts(StreamJob):
    """Emits one alert for each order that is not reported as shipped by its deadline.

    Headers are expected in entry-time order. The event-time clock is the maximum entry time seen across all
    orders, with microsecond precision, and an alert is emitted as soon as it passes an order's deadline.

    Orders are tracked in a state table partitioned by deadline date, and are evicted once the deadline passes. After
    that only their first-seen record is kept, partitioned by order ID range, so a later header cannot restart tracking.
    """

    SCHEMA = "orderid bigint, first_seen timestamp_ntz, deadline timestamp_ntz, shipvia bigint"
    _WATCHED = f"{SCHEMA}, enteredat timestamp_ntz, shipped boolean"

    def start(self, headers: DataFrame, days: int = 14) -> list[StreamingQuery]:
        """Start the alerting query. An order's deadline is ``days`` days after it was first seen."""
        writer = drop_end_of_feed_marker(headers).writeStream.foreachBatch(
            lambda batch_df, batch_id: self._apply(batch_df, days, batch_id)
        )
        return [self._start(writer, "alerts")]

    def alerts(self) -> DataFrame:
        """Return all alerts emitted so far, each with the order's shipper as of its deadline."""
        return self._alerts().read()

    def _apply(self, batch_df: DataFrame, days: int, batch_id: int) -> None:
        """Process a micro-batch. The state and clock are committed last, so a replay starts from the same state."""
        state_table = self._watched()
        alerts_table = self._alerts()
        batch_max_time = batch_df.select(F.max("enteredat")).first()[0]
        if batch_max_time is None or state_table.has_batch(batch_id):
            return
        previous_clock = datetime.fromisoformat(
            state_table.version().notes.get("clock", datetime.min.isoformat())
        )
        clock = max(previous_clock, batch_max_time)
        # Evaluate a late-arriving new order immediately, even if the clock has already passed its deadline.
        is_open = (F.col("first_batch") == batch_id) | (
            F.col("deadline") >= wall_clock(previous_clock)
        )
        updates = materialize(
            conform_to_schema(
                self._sightings(batch_df, days, batch_id).filter(is_open), self._WATCHED
            )
        )
        current_epoch_day = (clock.date() - date(1970, 1, 1)).days
        partitions = state_table.parts_of(updates) | {
            day for day in state_table.parts() if day <= current_epoch_day
        }
        combined = state_table.read_parts(partitions).unionByName(updates)
        states = deduplicate_by_key(
            combined, ["orderid"], [F.desc("shipped"), F.desc("enteredat")]
        )
        is_past_deadline = F.col("deadline") < wall_clock(clock)
        if not alerts_table.has_batch(batch_id):
            alerts_table.append(
                states.filter(is_past_deadline & ~F.col("shipped")), batch_id
            )
        state_table.replace(
            states.filter(~is_past_deadline),
            partitions,
            batch_id,
            clock=clock.isoformat(),
        )

    def _sightings(self, batch_df: DataFrame, days: int, batch_id: int) -> DataFrame:
        """Record the first-seen time of new orders, and return the headers entered on or before their deadline."""
        schema = "orderid bigint, first_seen timestamp_ntz, first_batch bigint"
        seen_table = PartitionedTable(
            self._spark, self._folder, "SeenOrders", schema, self._ranges.part()
        )
        partitions = seen_table.parts_of(batch_df)
        if not seen_table.has_batch(batch_id):
            incoming = batch_df.selectExpr(
                "orderid", "enteredat AS first_seen", f"{batch_id:d} AS first_batch"
            )
            first_seen = deduplicate_by_key(
                seen_table.read_parts(partitions).unionByName(incoming),
                ["orderid"],
                ["first_batch", "first_seen"],
            )
            seen_table.replace(first_seen, partitions, batch_id)
        headers_with_deadline = adaptive_skew_join(
            seen_table.read_parts(partitions), batch_df, ["orderid"]
        ).selectExpr(
            "*",
            f"first_seen + INTERVAL {days:d} DAYS AS deadline",
            "shippeddate IS NOT NULL AS shipped",
        )
        return headers_with_deadline.filter("enteredat <= deadline")

    def _watched(self) -> PartitionedTable:
        """Return the state table: the latest header per order not yet past its deadline, preferring shipped ones."""
        deadline_day = F.unix_date(F.to_date("deadline"))
        return PartitionedTable(
            self._spark, self._folder, "WatchedOrders", self._WATCHED, deadline_day
        )

    def _alerts(self) -> VersionedTable:
        return VersionedTable(self._spark, self._folder, "OverdueAlerts", self.SCHEMA)
