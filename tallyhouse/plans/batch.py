"""Batch statistics that an upsert needs before it reads the target tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HOT_KEY_MIN_ROWS, HotKeys
from tallyhouse.storage.order_ranges import OrderRanges
from tallyhouse.storage.scratch import materialize


class BatchOrders:
    """Order IDs and line counts for a batch, computed in a single pass over its lines and headers.

    ``ids`` holds the distinct ``orderid`` values, including null. ``covering`` is their predicate from ``ranges``.
    """

    def __init__(
        self, ranges: OrderRanges, lines: DataFrame, headers: DataFrame | None = None
    ) -> None:
        order_rows = lines.select("orderid", F.lit(1).alias("lines"))
        if headers is not None:
            order_rows = order_rows.union(headers.select("orderid", F.lit(0)))
        observation = Observation()
        line_counts = order_rows.groupBy("orderid").agg(F.sum("lines").alias("lines"))
        line_counts = line_counts.observe(
            observation, F.sum("lines").alias("all"), F.max("lines").alias("most")
        )
        self.ids = materialize(line_counts.select("orderid"))
        self.covering = ranges.covering(self.ids)
        self._all_lines = observation.get["all"] or 0
        self._most_lines = observation.get["most"] or 0

    def within_range(self, df: DataFrame) -> DataFrame:
        """Filter to rows that may belong to these orders, using a predicate that allows file and page skipping."""
        return df.filter(self.covering | F.isnull("orderid"))

    def hot(self, lines: DataFrame, *other_dfs: DataFrame) -> HotKeys:
        """Find the hot order IDs across this batch's ``lines`` and ``other_dfs``.

        The lines are rescanned only if an order in the batch reaches the hot key threshold.
        """
        if self._most_lines >= HOT_KEY_MIN_ROWS:
            return HotKeys.find("orderid", lines, *other_dfs)
        hot_keys = (
            HotKeys.find("orderid", *other_dfs)
            if other_dfs
            else HotKeys.none("orderid")
        )
        return replace(hot_keys, rows=hot_keys.rows + self._all_lines)
