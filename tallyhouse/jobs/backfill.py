"""Backfill a fact table by rewriting only the monthly partitions changed by late-arriving rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_from_key
from tallyhouse.operators.columns import is_one_of, union_all
from tallyhouse.operators.skew import matching
from tallyhouse.plans.schemas import FACT, FACT_SCHEMA
from tallyhouse.plans.star import Star
from tallyhouse.sources.catalog import Catalog, filter_by_entry_time
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import PartitionedTable


class MonthlyFact:
    """FactSales partitioned by order month. Rows without an order date go in the None partition."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = PartitionedTable(
            spark, root, f"{FACT}_Monthly", FACT_SCHEMA, month_from_key("OrderDateKey")
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the fact table that is unaffected by later backfills."""
        return self._table.read()

    def load(self, fact: DataFrame) -> int:
        """Overwrite all monthly partitions."""
        return self._table.replace(fact)

    def backfill(self, sources: Catalog, since: datetime) -> list[int | None]:
        """Apply source rows entered at or after ``since`` and return the rewritten months as yyyyMM.

        Only the affected orders are rebuilt. A partition is rewritten if their rows in it differ in any
        value or in duplicate count. Files in all other partitions are left untouched.
        """
        late_tables = filter_by_entry_time(sources, start=since).values()
        order_ids = materialize(
            union_all(table.select("orderid") for table in late_tables).distinct()
        )
        rebuilt = materialize(Star(sources).fact_of(order_ids))
        months = _find_changed_months(matching(self.read(), order_ids), rebuilt)
        if months:
            unaffected_rows = matching(
                self._table.read_parts(months), order_ids, "anti"
            )
            replacement_rows = rebuilt.filter(
                is_one_of(month_from_key("OrderDateKey"), months)
            )
            self._table.replace(unaffected_rows.unionByName(replacement_rows), months)
        return months


def compare_months(
    before: DataFrame, after: DataFrame, rewritten_months: list[int | None]
) -> DataFrame:
    """Compare row counts and sales per order month between two fact snapshots, flagging rewritten months."""
    snapshots = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    monthly_totals = snapshots.groupBy(
        month_from_key("OrderDateKey").alias("order_month")
    ).agg(
        F.expr("count_if(NOT is_after) AS rows_before"),
        F.expr("count_if(is_after) AS rows_after"),
        F.expr("sum(SalesAmount) FILTER (WHERE NOT is_after) AS sales_before"),
        F.expr("sum(SalesAmount) FILTER (WHERE is_after) AS sales_after"),
    )
    return monthly_totals.withColumn(
        "rewritten", is_one_of(F.col("order_month"), rewritten_months)
    )


def _find_changed_months(old: DataFrame, new: DataFrame) -> list[int | None]:
    """Return the months whose fact rows differ as multisets. Collects at most one row per month."""
    signed = old.withColumn("sign", F.lit(-1)).unionByName(
        new.withColumn("sign", F.lit(1))
    )
    changed_rows = (
        signed.groupBy(*new.columns)
        .agg(F.sum("sign").alias("balance"))
        .filter("balance != 0")
    )
    return [
        row[0]
        for row in changed_rows.select(month_from_key("OrderDateKey"))
        .distinct()
        .collect()
    ]
