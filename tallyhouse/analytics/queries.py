"""Analytics queries over a directory of Parquet extracts.

Queries that save a table write it under ``output_dir``, which defaults to a new directory in shared scratch space.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    logistics,
    people,
    products,
    sales_change,
    sketches,
    trends,
)
from tallyhouse.operators.history import build_version_history
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.star import open_star_for_joins
from tallyhouse.sources.catalog import ParquetCatalog
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import save

TRACKED_HEADER_COLUMNS = ("orderdate", "shippeddate", "shipvia", "freight")


def sales_cube(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the sales cube by year, category and country, including all subtotals."""
    star = open_star_for_joins(spark, source_dir)
    cube = trends.build_sales_cube(
        star.current_fact, star["DimProducts"], star["DimCustomers"]
    )
    return save(cube, "SalesCube", output_dir)


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly sales per category with month-over-month and year-over-year growth and year-to-date totals."""
    star = open_star_for_joins(spark, source_dir)
    return trends.compute_sales_growth(
        trends.aggregate_monthly_category_sales(star.current_fact, star["DimProducts"])
    )


def category_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear trend to each category's monthly sales."""
    star = open_star_for_joins(spark, source_dir)
    return trends.fit_sales_trends(
        trends.aggregate_monthly_category_sales(star.current_fact, star["DimProducts"])
    )


def sales_price_volume_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each category's year-over-year sales change into volume, mix, price and assortment effects."""
    star = open_star_for_joins(spark, source_dir)
    return sales_change.compute_price_volume_mix(star.current_fact, star["DimProducts"])


def top_products_per_country(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Return the top-selling products per customer country and year."""
    star = open_star_for_joins(spark, source_dir)
    return products.get_top_products_per_country(
        star.current_fact, star["DimCustomers"], count
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by sales and classify them as A, B or C by cumulative share."""
    return products.assign_abc_classes(open_star_for_joins(spark, source_dir).lines)


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the revenue lost to discounts per category and discount rate."""
    star = open_star_for_joins(spark, source_dir)
    return products.compute_discount_impact(star.lines, star["DimProducts"])


def supplier_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales per supplier, joining through products because the fact table has no supplier key."""
    star = open_star_for_joins(spark, source_dir)
    return products.aggregate_supplier_sales(
        star.lines, star.sources["main_products"], star.sources["main_suppliers"]
    )


def stock_reorder_report(
    spark: SparkSession, source_dir: str, days: int = 90
) -> DataFrame:
    """Compare each product's stock with its recent demand and flag products that need reordering."""
    star = open_star_for_joins(spark, source_dir)
    demand = materialize(
        star.current_fact.select("ProductID", "OrderDateKey", "OrderQuantity")
    )
    return products.build_stock_reorder_report(
        demand, star.sources["main_products"], days
    )


def basket_association_rules(
    spark: SparkSession, source_dir: str, min_baskets: int = 10
) -> DataFrame:
    """Mine association rules for cross-selling from sets of two or three products ordered together."""
    return products.mine_association_rules(
        open_star_for_joins(spark, source_dir).raw_lines, min_baskets
    )


def shipper_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute shipping times, late orders and freight per shipper and year."""
    star = open_star_for_joins(spark, source_dir)
    return logistics.compute_shipper_performance(
        star.current_headers, star.sources["main_shippers"]
    )


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily counts of open and overdue orders."""
    return logistics.compute_open_order_backlog(
        open_star_for_joins(spark, source_dir).current_headers
    )


def freight_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's freight to its lines so that it can be aggregated by product."""
    star = open_star_for_joins(spark, source_dir)
    return logistics.allocate_freight(star.current_fact, star.hot_orders)


def order_version_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the SCD Type 2 history of the branch's re-sent order headers."""
    headers = ParquetCatalog(spark, source_dir)["branch_orders"]
    history = build_version_history(
        headers, HotKeys.find("orderid", headers), "enteredat", TRACKED_HEADER_COLUMNS
    )
    return save(history, "OrderHistory", output_dir)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    return people.compute_cohort_retention(
        open_star_for_joins(spark, source_dir).current_headers
    )


def employee_hierarchy_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up employee sales through the reporting hierarchy."""
    star = open_star_for_joins(spark, source_dir)
    return people.team_sales(star.current_fact, star.sources["main_employees"])


def approx_distinct_rollup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly HyperLogLog sketches and use them to estimate distinct order and customer counts."""
    monthly_sketches = sketches.build_monthly_sketches(
        open_star_for_joins(spark, source_dir).fact
    )
    return sketches.estimate_distinct_counts(
        save(monthly_sketches, "MonthlySummaries", output_dir)
    )


def approx_order_value_quantiles(
    spark: SparkSession,
    source_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of total order value per customer country."""
    star = open_star_for_joins(spark, source_dir)
    return sketches.estimate_order_value_quantiles(
        star.current_fact, star["DimCustomers"], percentiles
    )


def approx_best_sellers(
    spark: SparkSession,
    source_dir: str,
    min_share: float = 0.002,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Estimate the most frequent products in the raw order lines, with memory use independent of catalog size."""
    return sketches.find_frequent_products(
        open_star_for_joins(spark, source_dir).raw_lines, min_share, tolerance
    )
