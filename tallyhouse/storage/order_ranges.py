"""Range partitioning by order ID, so that a batch touches only a small fraction of a large table.

Order IDs are assigned sequentially, so a batch touches the latest range and a few older ones.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_FILTER_RANGES = 32
_SLICES_PER_PARTITION = 16


@dataclass(frozen=True)
class OrderRanges:
    """Maps each range of ``ids_per_part`` IDs to a partition. Partition numbers wrap around after ``parts`` ranges.

    These settings must not change after a table is created.
    """

    ids_per_part: int = 2**20
    parts: int = 4096

    def part(self) -> Column:
        """Return the partition number for a row's ``orderid``, or null if the ID is null."""
        return F.expr(f"int(pmod(orderid div {self.ids_per_part:d}, {self.parts:d}))")

    def slice(self) -> Column:
        """Return a row's subpartition number. Repartitioning by it limits the number of files per partition."""
        ids_per_slice = -(-self.ids_per_part // _SLICES_PER_PARTITION)
        slice_index = F.expr(
            f"int(pmod(orderid, {self.ids_per_part:d}) div {ids_per_slice:d})"
        )
        return F.coalesce(self.part() * _SLICES_PER_PARTITION + slice_index, F.lit(0))

    def covering(self, orders_df: DataFrame) -> Column:
        """Build a range predicate that covers all non-null order IDs in ``orders_df`` and enables file skipping."""
        bounds_df = (
            orders_df.dropna(subset=["orderid"])
            .groupBy(self.part())
            .agg(F.min("orderid"), F.max("orderid"))
        )
        ranges: list[tuple[int, int]] = []
        for low, high in sorted(row[1:] for row in bounds_df.collect()):
            if ranges and low <= ranges[-1][1]:
                low = ranges[-1][0]
                high = max(high, ranges.pop()[1])
            ranges.append((low, high))
        if not ranges:
            return F.lit(False)
        # Exclude only the widest gaps to keep the predicate small.
        gaps = sorted(
            ((left[1], right[0]) for left, right in pairwise(ranges)),
            key=lambda gap: gap[0] - gap[1],
        )
        order_id = F.col("orderid")
        gap_filters = (
            (order_id <= start) | (order_id >= end)
            for start, end in gaps[: _MAX_FILTER_RANGES - 1]
        )
        return reduce(and_, gap_filters, order_id.between(ranges[0][0], ranges[-1][1]))
