"""Incrementally merge source batches into the one-header-per-order fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import conform_to_schema, struct_of
from tallyhouse.operators.consolidate import SOURCE_RANK
from tallyhouse.operators.lookup import find_matching_keys
from tallyhouse.operators.skew import HotKeys, matching
from tallyhouse.plans.batch import BatchOrders
from tallyhouse.plans.consolidation import (
    LINE_KEY,
    LINE_PRECEDENCE,
    current_headers,
    union_shared_table,
)
from tallyhouse.plans.fact import fact_to_order_lines, build_fact_sales
from tallyhouse.plans.schemas import FACT, FACT_KEY, FACT_SCHEMA
from tallyhouse.sources.catalog import Catalog
from tallyhouse.storage.order_ranges import OrderRanges
from tallyhouse.storage.scratch import materialize_all, materialize_and_count
from tallyhouse.storage.tables import PartitionedTable

_HEADER_SCHEMA = f"""
    orderid bigint, customerid string, employeeid bigint, orderdate timestamp_ntz, shippeddate timestamp_ntz,
    shipvia bigint, freight decimal(19,4), enteredat timestamp_ntz, {SOURCE_RANK} int"""
_LINE_COLUMNS = (*LINE_KEY, *LINE_PRECEDENCE, SOURCE_RANK)

# Store each line's source and entry time so that precedence can be resolved against later lines.
_LINE_LINEAGE_COLUMNS = ("enteredat", SOURCE_RANK)
_STORED_SCHEMA = f"""{FACT_SCHEMA}, enteredat timestamp_ntz, {SOURCE_RANK} int,
    first_batch int, last_changed_batch int"""


class IncrementalFact:
    """An incrementally maintained fact table that always equals a full rebuild from all batches so far.

    A late main line or header supersedes a branch one, a newer branch header supersedes an older one, and a
    late header backfills its orphaned lines. The fact and its headers are partitioned by order id ``ranges``.
    Only the orders in a batch are rebuilt, and only their partitions are read and overwritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, ranges: OrderRanges = OrderRanges()
    ) -> None:
        self._ranges = ranges
        self._headers = PartitionedTable(
            spark, root, "OrderHeaders", _HEADER_SCHEMA, ranges.part()
        )
        self._fact = PartitionedTable(
            spark, root, f"{FACT}_Merged", _STORED_SCHEMA, ranges.part()
        )

    def read(self) -> DataFrame:
        """Return the fact table, including the batches that inserted and last changed each row."""
        return self._fact.read().drop(*_LINE_LINEAGE_COLUMNS)

    def merge(self, batch: int, sources: Catalog) -> int:
        """Merge new headers and lines, and return the number of fact rows inserted or updated.

        Batch numbers must increase. Already committed batches are skipped. The fact table is updated in a
        single commit at the end, so a failed merge is safe to retry.
        """
        if self._fact.has_batch(batch):
            return 0
        new_headers, new_lines = union_shared_table(
            sources, "Orders"
        ), union_shared_table(sources, "OrderDetails")
        new_headers = conform_to_schema(new_headers, _HEADER_SCHEMA)
        # A batch may be filtered from much larger tables, so materialize it for reuse below. Skip this on the
        # initial load, which has no existing rows to compare against and reads full rows only once.
        if self._fact.parts():
            required_columns = [
                name for name in new_lines.columns if name.lower() in _LINE_COLUMNS
            ]
            new_headers, new_lines = materialize_all(
                new_headers, new_lines.select(required_columns)
            )
        orders = BatchOrders(self._ranges, new_lines, new_headers)
        if not self._headers.has_batch(batch):
            self._merge_headers(batch, new_headers, orders)
        partitions = self._fact.parts_of(orders.ids)
        target = self._fact.read_parts(partitions)
        headers = self._headers.read_parts(partitions).filter(orders.covering)
        candidates = orders.within_range(target)
        matched_ids = find_matching_keys(candidates, orders.ids)

        stored, stored_count = materialize_and_count(matching(candidates, matched_ids))
        existing = fact_to_order_lines(stored, _LINE_LINEAGE_COLUMNS)
        late = matching(new_lines, matched_ids)
        lines = existing.unionByName(late, allowMissingColumns=True)
        rebuilt = _dated(
            stored,
            self._fact_rows(
                lines, matching(headers, matched_ids), orders.hot(late, existing)
            ),
            batch,
        )

        # Most orders in a batch are new and can be inserted without comparing against stored rows.
        unmatched_lines = matching(new_lines, matched_ids, "anti")
        insert_headers = (
            headers.filter(
                self._ranges.covering(matching(orders.ids, matched_ids, "anti"))
            )
            if stored_count
            else headers
        )
        inserted = self._fact_rows(
            unmatched_lines, insert_headers, orders.hot(unmatched_lines)
        )
        inserted = inserted.withColumns(
            dict.fromkeys(["first_batch", "last_changed_batch"], F.lit(batch))
        )
        unaffected_rows = matching(target, matched_ids, "anti")
        merged = (
            self._fact.rebalanced(rebuilt)
            .unionByName(inserted)
            .unionByName(unaffected_rows)
        )

        metrics = Observation()
        changed_count = F.count_if(F.col("last_changed_batch") == batch)
        self._fact.replace(
            merged.observe(metrics, changed_count.alias("changed")),
            partitions,
            batch,
            rebalance=False,
        )
        return metrics.get["changed"]

    def _merge_headers(
        self, batch: int, new_headers: DataFrame, orders: BatchOrders
    ) -> None:
        partitions = self._headers.parts_of(new_headers)
        target = self._headers.read_parts(partitions)
        candidates = orders.within_range(target)
        matched_ids = find_matching_keys(candidates, new_headers.select("orderid"))
        current = self._headers.rebalanced(
            current_headers(matching(candidates, matched_ids).unionByName(new_headers))
        )
        self._headers.replace(
            current.unionByName(matching(target, matched_ids, "anti")),
            partitions,
            batch,
            rebalance=False,
        )

    def _fact_rows(
        self, lines: DataFrame, headers: DataFrame, hot: HotKeys
    ) -> DataFrame:
        return build_fact_sales(
            lines, headers, hot, keep=_LINE_LINEAGE_COLUMNS, group=self._ranges.slice()
        )


def _dated(stored: DataFrame, rebuilt: DataFrame, batch: int) -> DataFrame:
    """Add the ``first_batch`` and ``last_changed_batch`` audit columns to the rebuilt rows."""

    def null_safe_equals(columns: Sequence[str]) -> str:
        return " AND ".join(f"new.{column} <=> old.{column}" for column in columns)

    is_unchanged = f"old.first_batch IS NOT NULL AND {null_safe_equals(struct_of(FACT_SCHEMA).names)}"
    return (
        rebuilt.alias("new")
        .join(stored.alias("old"), F.expr(null_safe_equals(FACT_KEY)), "left")
        .selectExpr(
            "new.*",
            f"coalesce(old.first_batch, {batch:d}) AS first_batch",
            f"if({is_unchanged}, old.last_changed_batch, {batch:d}) AS last_changed_batch",
        )
    )
