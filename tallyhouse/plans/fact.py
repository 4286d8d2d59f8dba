"""The sales fact table, built by joining order lines to their headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_date_key
from tallyhouse.functions.measures import net_amount
from tallyhouse.operators.skew import HotKeys, grid_join
from tallyhouse.plans.consolidation import LINE_KEY, deduplicate_lines


def join_lines_with_headers(
    lines: DataFrame,
    headers: DataFrame,
    hot_keys: HotKeys,
    deduplicate: bool = True,
    group: Column | None = None,
) -> DataFrame:
    """Optionally deduplicate unioned lines by order and product, then left-join them to their headers.

    Lines without a header are kept. If an order has several headers, its lines appear once per header.

    Non-skewed orders are shuffled once by order ID, and that partitioning is reused for deduplication, the
    join and any later per-order step. Orders in ``hot_keys``, whose join output (lines x headers) is very
    large, are instead deduplicated by order and product and then grid-joined across all tasks.

    If given, ``group`` is used as the shuffle key. It must be a non-null integer derived from the order ID.
    """
    non_hot_lines, hot_lines = hot_keys.split(lines)
    non_hot_headers, hot_headers = hot_keys.split(headers)
    if group is None:
        joined = _join_by_order(non_hot_lines, non_hot_headers, hot_keys, deduplicate)
    else:
        joined = _join_by_group(
            non_hot_lines, non_hot_headers, hot_keys, deduplicate, group
        )
    if not hot_keys:
        return joined
    if deduplicate:
        hot_lines = deduplicate_lines(hot_lines)
    # There are at most MAX_HOT_KEYS hot orders, so their IDs are safe to broadcast.
    unmatched_lines = hot_lines.join(
        F.broadcast(hot_headers.select("orderid").distinct()), "orderid", "anti"
    )
    matched_lines = grid_join(hot_lines, hot_headers, "orderid")
    return joined.unionByName(matched_lines).unionByName(
        unmatched_lines, allowMissingColumns=True
    )


def build_fact_sales(
    lines: DataFrame,
    headers: DataFrame,
    hot_keys: HotKeys,
    deduplicate: bool = True,
    keep: Sequence[str] = (),
    group: Column | None = None,
) -> DataFrame:
    """Build the sales fact table from unioned lines and headers, appending the columns in ``keep``.

    ``Freight`` is an order-level measure repeated on every line, so never sum it over the fact table.
    Date keys are computed rather than looked up, because the date dimension is built from the same headers
    and contains all of their dates.
    """
    projected_headers = headers.select(
        "orderid",
        "customerid",
        "employeeid",
        "shipvia",
        "freight",
        to_date_key("orderdate").alias("OrderDateKey"),
        to_date_key("shippeddate").alias("ShippedDateKey"),
        *(name for name in keep if name not in lines.columns),
    )
    joined = join_lines_with_headers(
        lines, projected_headers, hot_keys, deduplicate, group
    )
    return joined.withColumn("SalesAmount", net_amount()).selectExpr(
        "orderid AS OrderID",
        "customerid AS CustomerID",
        "employeeid AS EmployeeID",
        "shipvia AS ShipperID",
        "productid AS ProductID",
        "OrderDateKey",
        "ShippedDateKey",
        "quantity AS OrderQuantity",
        "unitprice AS SaleUnitPrice",
        "discount AS Discount",
        "SalesAmount",
        "freight AS Freight",
        *keep,
    )


def fact_to_order_lines(fact: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert fact rows back to order lines, appending the columns in ``keep``."""
    return fact.selectExpr(
        "OrderID AS orderid",
        "ProductID AS productid",
        "SaleUnitPrice AS unitprice",
        "OrderQuantity AS quantity",
        "Discount AS discount",
        *keep,
    )


def look_up_date_keys(
    df: DataFrame, dim_date: DataFrame, date_roles: Mapping[str, str]
) -> DataFrame:
    """Add a key from ``dim_date`` for each entry in ``date_roles``, which maps key columns to date columns.

    The time of day is ignored. A key is null if the date is null or missing from the dimension.
    """
    for key_column, date_column in date_roles.items():
        # Safe to broadcast: one narrow row per calendar day, regardless of order volume.
        date_lookup = F.broadcast(
            dim_date.select(
                F.col("Date").alias("_day"), F.col("DateKey").alias(key_column)
            )
        )
        df = (
            df.withColumn("_day", F.to_date(date_column))
            .join(date_lookup, "_day", "left")
            .drop("_day")
        )
    return df


def _join_by_order(
    lines: DataFrame, headers: DataFrame, hot_keys: HotKeys, deduplicate: bool
) -> DataFrame:
    if hot_keys.needs_many_tasks(lines):
        lines = hot_keys.together(lines)
        headers = hot_keys.together(headers)
    if deduplicate:
        lines = deduplicate_lines(lines, HotKeys.none("orderid", hot_keys.rows))
    return lines.join(headers, "orderid", "left")


def _join_by_group(
    lines: DataFrame,
    headers: DataFrame,
    hot_keys: HotKeys,
    deduplicate: bool,
    group: Column,
) -> DataFrame:
    num_partitions = hot_keys.tasks(lines)
    lines, headers = (
        df.withColumn("_group", group).repartitionById(num_partitions, "_group")
        for df in (lines, headers)
    )
    if deduplicate:
        lines = deduplicate_lines(lines, key=["_group", *LINE_KEY])
    return lines.join(headers, ["_group", "orderid"], "left").drop("_group")
