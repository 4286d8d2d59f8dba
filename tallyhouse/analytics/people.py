"""Customer and sales team analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.operators.hierarchy import roll_up


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month.

    ``orders`` has one header per order. Orders are pre-aggregated by customer and month, so even a high-volume
    customer contributes only one row per month to the window.
    """
    monthly_activity = (
        orders.dropna(subset=["customerid", "orderdate"])
        .groupBy("customerid", month_start("orderdate").alias("month"))
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    counts = monthly_activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("order_count")
    )
    # Every customer is active in month 0, so the maximum active count is the cohort size.
    cohorts = counts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def team_sales(fact: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each employee's own sales and team sales, including all direct and indirect reports."""
    sales = fact.groupBy(F.col("EmployeeID").alias("employeeid")).agg(
        F.sum("SalesAmount").alias("sales")
    )
    nodes = employees.join(sales, "employeeid", "left").selectExpr(
        "employeeid AS node",
        "reportsto AS parent",
        "CAST(coalesce(sales, 0) AS decimal(37,8)) AS value",
    )
    return roll_up(nodes).selectExpr(
        "node AS employeeid",
        "size AS team_size",
        "int(depth) AS team_depth",
        "double(value) AS own_sales",
        "double(total) AS team_sales",
    )
