"""Shipping and freight analytics. ``orders`` has one header per order; dates are compared at day granularity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import ratio
from tallyhouse.operators.skew import HotKeys


def compute_shipper_performance(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Compute order counts, late orders, shipping times and freight per shipper and order year.

    Shipments dated before their order are excluded from shipping times. The median and 90th percentile are
    exact and are computed from a histogram of whole days, which avoids sorting each shipper's orders.
    """
    days_to_ship = F.datediff("shippeddate", "orderdate")
    histogram = (
        orders.dropna(subset=["orderdate"])
        .groupBy(
            "shipvia",
            F.year("orderdate").alias("order_year"),
            F.when(days_to_ship >= 0, days_to_ship).alias("days"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count("shippeddate").alias("shipped"),
            F.count_if(F.datediff("shippeddate", "requireddate") > 0).alias("late"),
            F.sum("freight").alias("freight"),
        )
    )
    window = Window.partitionBy("shipvia", "order_year")
    valid_count = F.when(F.isnotnull("days"), F.col("orders"))
    cumulative = histogram.withColumns(
        {
            "within": F.sum(valid_count).over(window.orderBy("days")),
            "all_timed": F.sum(valid_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.expr(f"min(days) FILTER (WHERE within * 100 >= all_timed * {percent})")

    shipper_names = shippers.selectExpr(
        "shipperid AS shipvia", "companyname AS shipper_name"
    )
    return (
        cumulative.join(shipper_names, "shipvia", "left")
        .groupBy("shipvia", "order_year", "shipper_name")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("shipped").alias("shipped_orders"),
            F.sum("late").alias("late_orders"),
            ratio(F.sum(F.col("days") * F.col("orders")), F.sum(valid_count)).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.sum("freight").cast("decimal(29,4)").alias("freight"),
        )
    )


def compute_open_order_backlog(orders: DataFrame) -> DataFrame:
    """Count placed, shipped, open and overdue orders for each day from the first order date to the last.

    Each order emits up to three events instead of one row per open day. The backlog is a running sum of the
    daily event totals, so the unpartitioned windows process at most one row per calendar day.
    """
    order_dates = orders.selectExpr(
        "date(orderdate) AS placed_on",
        "date(shippeddate) AS shipped_on",
        "if(requireddate IS NULL, NULL, greatest(date_add(date(requireddate), 1), placed_on)) AS overdue_from",
    ).filter("placed_on IS NOT NULL AND (shipped_on < placed_on) IS NOT TRUE")
    overdue_condition = (
        "overdue_from IS NOT NULL AND (shipped_on <= overdue_from) IS NOT TRUE"
    )
    events = order_dates.selectExpr(f"""stack(3,
                placed_on, 1, 0, 0,
                if({overdue_condition}, overdue_from, NULL), 0, 0, 1,
                shipped_on, 0, 1, if({overdue_condition}, -1, 0)
            ) AS (day, placed, shipped, overdue)""")
    daily_totals = (
        events.dropna()
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in events.columns[1:]))
    )
    day_window = Window.orderBy("day")
    backlog = daily_totals.withColumns(
        {
            "open_orders": F.sum(F.col("placed") - F.col("shipped")).over(day_window),
            "overdue_orders": F.sum("overdue").over(day_window),
            "next_event": F.lead("day").over(day_window),
            "last_day": F.max(F.when(F.col("placed") > 0, F.col("day"))).over(
                Window.partitionBy()
            ),
        }
    )
    gap_filled = backlog.filter("day <= last_day").selectExpr(
        "*",
        "explode(sequence(0, datediff(least(date_sub(next_event, 1), last_day), day))) AS quiet_days",
    )
    return gap_filled.selectExpr(
        "date_add(day, quiet_days) AS calendar_day",
        "if(quiet_days = 0, placed, 0) AS placed_orders",
        "if(quiet_days = 0, shipped, 0) AS shipped_orders",
        "open_orders",
        "overdue_orders",
    )


def allocate_freight(fact: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Allocate each order's freight to its lines pro rata by positive sales amount, or evenly if none is positive.

    ``fact`` has one header per order. Non-skewed orders use a window that reuses the fact table's partitioning.
    Orders in ``hot_keys`` are aggregated and joined back, so their lines stay distributed across partitions.
    """
    lines = fact.dropna(subset=["Freight"]).selectExpr(
        "OrderID AS orderid",
        "ProductID AS productid",
        "Freight AS order_freight",
        "greatest(SalesAmount, 0) AS weight",
    )
    aggs = {"order_weight": F.sum("weight"), "order_lines": F.count("*")}
    cold_lines, hot_lines = hot_keys.split(lines)
    weighted = cold_lines.withColumns(
        {name: agg.over(Window.partitionBy("orderid")) for name, agg in aggs.items()}
    )
    if hot_keys:
        hot_totals = hot_lines.groupBy("orderid").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        # Safe to broadcast: one row per hot order, capped at MAX_HOT_KEYS.
        weighted = weighted.unionByName(
            hot_lines.join(F.broadcast(hot_totals), "orderid")
        )
    share = F.coalesce(
        ratio(F.col("weight"), F.col("order_weight")), 1 / F.col("order_lines")
    )
    allocated_freight = (F.col("order_freight").cast("double") * share).alias(
        "allocated_freight"
    )
    return weighted.select("orderid", "productid", "order_freight", allocated_freight)
