"""Queries that run the standard reports on a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.plans.star import open_star, open_star_for_joins
from tallyhouse.reports import adhoc, pack, sales
from tallyhouse.storage.scratch import new_scratch_path


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and order counts per order month, in chronological order."""
    return sales.monthly_sales_trend(open_star_for_joins(spark, source_dir)).table()


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales trend's period, total, monthly average, and best and worst months."""
    return sales.monthly_sales_summary(
        sales.monthly_sales_trend(open_star_for_joins(spark, source_dir))
    )


def employee_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, order count and average line amount per employee, by sales descending."""
    return sales.employee_performance(open_star_for_joins(spark, source_dir)).table()


def category_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quantity, sales, order and product counts, and quantity share per category, by quantity descending."""
    return sales.category_volume(open_star_for_joins(spark, source_dir)).table()


def category_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's quantity and sales in long format."""
    return sales.category_comparison(
        sales.category_volume(open_star_for_joins(spark, source_dir))
    )


def fact_verification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control totals over the whole fact."""
    return sales.fact_verification(open_star_for_joins(spark, source_dir)).table()


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, order and buyer counts, and average line amount per customer country, by sales descending."""
    return sales.sales_by_country(open_star_for_joins(spark, source_dir)).table()


def shipping_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count, sales, order count and share of lines for shipped and unshipped sales."""
    return sales.shipping_status(open_star_for_joins(spark, source_dir)).table()


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quantity, sales, order count and average price per product name and category, by sales descending."""
    return sales.product_performance(open_star_for_joins(spark, source_dir)).table()


def top_employees(spark: SparkSession, source_dir: str, count: int = 3) -> DataFrame:
    """Return the top ``count`` employees by sales."""
    return sales.employee_performance(open_star_for_joins(spark, source_dir)).top(count)


def top_categories(spark: SparkSession, source_dir: str, count: int = 3) -> DataFrame:
    """Return the top ``count`` categories by quantity sold. Percentages are relative to all categories."""
    return sales.category_volume(open_star_for_joins(spark, source_dir)).top(count)


def top_countries(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` customer countries by sales."""
    return sales.sales_by_country(open_star_for_joins(spark, source_dir)).top(count)


def top_products(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by sales."""
    return sales.product_performance(open_star_for_joins(spark, source_dir)).top(count)


def warehouse_sql(
    spark: SparkSession,
    source_dir: str,
    statement: str = adhoc.QUARTERLY_SALES_PER_SHIPPER,
) -> DataFrame:
    """Run a SQL statement against the star schema. Defaults to shipped sales per quarter and shipper."""
    return adhoc.run_sql(spark, open_star(spark, source_dir), statement)
