"""Reconciliation checks across the sources, the fact table and the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    SALES_TYPE,
    subtract_exact,
    multiply_exact,
    net_amount,
    zero_if_null,
)
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.consolidate import SOURCE_RANK, deduplicate_by_key
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.plans.consolidation import LINE_KEY, LINE_PRECEDENCE, deduplicate_lines
from tallyhouse.plans.schemas import FACT
from tallyhouse.plans.star import StarTables
from tallyhouse.reports.sales import REPORTS

# Maps each grouped report to its sales column.
SALES_COLUMNS = {
    "monthly_sales_trend": "MonthlySales",
    "employee_performance": "TotalSales",
    "category_volume": "TotalSales",
    "sales_by_country": "TotalSales",
    "shipping_status": "TotalSales",
    "product_performance": "TotalSales",
}

_COMPARED_COLUMNS = ("unitprice", "quantity", "discount")


def reconcile_reports(star: StarTables) -> DataFrame:
    """Compare each grouped report's exact sales total with the fact table's control total.

    Any difference is sales dropped by the report's inner join. Pass a materialized fact table, as every report reads it.
    """
    reports = {
        name: (REPORTS[name](star).rows, sales_column)
        for name, sales_column in SALES_COLUMNS.items()
    }
    totals = union_all(
        df.selectExpr(
            f"'{name}' AS report",
            "count(1) AS report_rows",
            f"coalesce(sum({sales_column}), 0) AS report_sales",
        )
        for name, (df, sales_column) in {
            **reports,
            FACT: (star[FACT], "SalesAmount"),
        }.items()
    )
    is_control = F.col("report") == FACT
    control_total = F.max(F.when(is_control, F.col("report_sales"))).over(
        Window.partitionBy()
    )
    return (
        totals.withColumn("control_sales", control_total)
        .filter(~is_control)
        .withColumn(
            "difference", subtract_exact(F.col("control_sales"), F.col("report_sales"))
        )
        .withColumn("reconciled", F.col("difference") == 0)
    )


def reconcile_source_lines(main_lines: DataFrame, branch_lines: DataFrame) -> DataFrame:
    """Compare, line by line, the orders that have lines in both sources.

    ``status`` is ``equal``, ``different``, ``main_only`` or ``branch_only``. Lines with a null in any key column
    are ignored. Shared orders are identified first, so only their lines are deduplicated and compared.
    """
    main_lines = main_lines.dropna(subset=LINE_KEY)
    branch_lines = branch_lines.dropna(subset=LINE_KEY)

    def prepare_lines(name: str, lines: DataFrame, other_lines: DataFrame) -> DataFrame:
        shared_order_lines = adaptive_skew_join(
            lines, other_lines.select("orderid").distinct(), ["orderid"], "semi"
        )
        return deduplicate_by_key(shared_order_lines, LINE_KEY, LINE_PRECEDENCE).select(
            *LINE_KEY, F.struct(*_COMPARED_COLUMNS).alias(name)
        )

    main = prepare_lines("main", main_lines, branch_lines)
    branch = prepare_lines("branch", branch_lines, main_lines)
    return main.join(branch, list(LINE_KEY), "full").selectExpr(
        *LINE_KEY,
        """CASE WHEN branch IS NULL THEN 'main_only' WHEN main IS NULL THEN 'branch_only'
                WHEN main <=> branch THEN 'equal' ELSE 'different' END AS status""",
        *(
            f"{name}.{column} AS {name}_{column}"
            for column in _COMPARED_COLUMNS
            for name in ("main", "branch")
        ),
    )


def compute_duplicate_header_impact(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute the overstated sales for each order whose duplicate headers fan out its lines in FactSales."""
    duplicated_orders = (
        headers.groupBy("orderid")
        .agg(
            F.count_if(F.col(SOURCE_RANK) == 0).alias("main_headers"),
            F.count_if(F.col(SOURCE_RANK) == 1).alias("branch_headers"),
        )
        .filter("main_headers + branch_headers > 1")
    )
    order_totals = (
        deduplicate_lines(adaptive_skew_join(lines, duplicated_orders, ["orderid"]))
        .groupBy(*duplicated_orders.columns)
        .agg(
            F.count("*").alias("line_count"),
            zero_if_null(F.sum(net_amount())).cast(SALES_TYPE).alias("order_sales"),
        )
    )
    extra_header_count = F.expr("main_headers + branch_headers - 1")
    return order_totals.withColumn(
        "overstated_sales", multiply_exact(F.col("order_sales"), extra_header_count)
    )
