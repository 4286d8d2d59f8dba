"""Build the report pack: all standard reports, their chart data and summary metrics."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import union_all
from tallyhouse.plans.schemas import FACT
from tallyhouse.reports.sales import REPORTS, Report, monthly_sales_summary
from tallyhouse.session import run_in_parallel
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

REPORTED_TABLES = ("DimDate", "DimCustomers", "DimProducts", "DimEmployees", FACT)


@dataclass(frozen=True)
class Chart:
    """A chart definition: source report, label column, one series per measure and an optional ``top`` row limit."""

    report: str
    label: str
    series: tuple[str, ...]
    top: int | None = None


CHARTS = {
    "monthly_sales_trend": Chart("monthly_sales_trend", "YearMonth", ("MonthlySales",)),
    "employee_performance": Chart(
        "employee_performance", "EmployeeName", ("TotalSales",)
    ),
    "category_volume": Chart("category_volume", "CategoryName", ("TotalQuantity",)),
    "category_comparison": Chart(
        "category_volume", "CategoryName", ("TotalQuantity", "TotalSales")
    ),
    "top_countries": Chart("sales_by_country", "Country", ("TotalSales",), top=10),
    "shipping_status": Chart("shipping_status", "ShippingStatus", ("OrderCount",)),
    "top_products": Chart(
        "product_performance", "ProductName", ("TotalSales",), top=10
    ),
}

# Maps each top-N output to its source report and row limit.
TOP_N_REPORTS = {
    "top_employees": ("employee_performance", 3),
    "top_categories": ("category_volume", 3),
    "top_countries": ("sales_by_country", 5),
    "top_products": ("product_performance", 5),
}


@dataclass(frozen=True)
class ReportPack:
    """DataFrames read back from a written report pack. Each mapping mirrors the subdirectory of the same name."""

    reports: Mapping[str, DataFrame]
    charts: Mapping[str, DataFrame]
    highlights: Mapping[str, DataFrame]

    def chart_points(self) -> DataFrame:
        """Union the data points of all charts into one DataFrame."""
        return union_all(
            df.select(F.lit(name).alias("chart"), "*")
            for name, df in self.charts.items()
        )


def write_report_pack(
    spark: SparkSession, warehouse: Warehouse, output_dir: str
) -> ReportPack:
    """Run all reports on a loaded warehouse and write the pack as Parquet, overwriting any existing output.

    Tables are opened once, before any writes, so the job fails fast on a missing table and all metrics reflect
    the same load. The fact table is scanned once per report; charts and highlights reuse those results.
    """
    star = {name: warehouse.read(name) for name in REPORTED_TABLES}

    def compute_report(name: str) -> Report:
        report = REPORTS[name](star)
        return replace(report, rows=materialize(report.rows))

    reports = dict(zip(REPORTS, run_in_parallel(spark, compute_report, REPORTS)))

    def write(section: str, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = f"{output_dir}/{section}/{name}"
        df.write.parquet(path, mode="overwrite")
        return name, spark.read.schema(df.schema).parquet(path)

    def write_chart(name: str) -> tuple[str, DataFrame]:
        return write(
            "charts",
            name,
            build_chart_points(CHARTS[name], reports[CHARTS[name].report]),
        )

    highlights = {
        "monthly_sales_summary": monthly_sales_summary(reports["monthly_sales_trend"]),
        **{
            name: reports[report_name].top(count)
            for name, (report_name, count) in TOP_N_REPORTS.items()
        },
    }
    return ReportPack(
        reports=dict(
            run_in_parallel(
                spark,
                lambda name: write("reports", name, reports[name].table()),
                reports,
            )
        ),
        charts=dict(run_in_parallel(spark, write_chart, CHARTS)),
        highlights=dict(
            run_in_parallel(
                spark,
                lambda name: write("highlights", name, highlights[name]),
                highlights,
            )
        ),
    )


def build_chart_points(chart: Chart, report: Report) -> DataFrame:
    """Unpivot a report to one row per data point: ``series``, ``position`` (rank), ``label`` and ``value``."""
    ranked_df = report.ranked() if chart.top is None else report.top(chart.top)
    return ranked_df.unpivot(
        ["Rank", chart.label], list(chart.series), "series", "value"
    ).selectExpr(
        "series",
        "int(Rank) AS position",
        f"{chart.label} AS label",
        "double(value) AS value",
    )
