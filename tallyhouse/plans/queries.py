"""Queries that build the consolidated tables and the star schema from a directory of Parquet extracts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.consolidate import SOURCE_RANK
from tallyhouse.plans import consolidation, dimensions, fact
from tallyhouse.plans.star import open_star
from tallyhouse.sources.catalog import ParquetCatalog, filter_by_entry_time

# Default cutoff for queries that split rows by entry time.
DEFAULT_CUTOFF = datetime(2024, 7, 1)


def union_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the order headers from both sources by column name."""
    return consolidation.consolidate_shared_table(
        ParquetCatalog(spark, source_dir), "Orders"
    )


def consolidate_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consolidate customers from both sources into one wide table, keeping one whole row per customer ID."""
    return consolidation.consolidate_shared_table(
        ParquetCatalog(spark, source_dir), "Customers"
    )


def consolidate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order lines from both sources, deduplicated by order and product."""
    return consolidation.consolidate_shared_table(
        ParquetCatalog(spark, source_dir), "OrderDetails"
    )


def consolidation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that consolidation keeps and removes in each shared table."""
    return consolidation.audit_consolidation(ParquetCatalog(spark, source_dir))


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's authoritative header, with its source and the order's header count."""
    return consolidation.get_current_orders(open_star(spark, source_dir).headers)


def customer_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the branch's customer notes."""
    return consolidation.extract_customer_notes(
        ParquetCatalog(spark, source_dir)["branch_customers"]
    )


def distinct_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct order, required and shipped dates."""
    return dimensions.get_distinct_dates(open_star(spark, source_dir).headers)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension."""
    return open_star(spark, source_dir)["DimDate"]


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension from both sources, matching columns by name."""
    return open_star(spark, source_dir)["DimCustomers"]


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension from both sources, matching columns by name."""
    return open_star(spark, source_dir)["DimProducts"]


def dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the employee dimension."""
    return open_star(spark, source_dir)["DimEmployees"]


def dim_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the shipper dimension."""
    return open_star(spark, source_dir)["DimShippers"]


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the supplier dimension from both sources, matching columns by name."""
    return open_star(spark, source_dir)["DimSuppliers"]


def dim_customers_from_main(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension from the main source only, filling its missing notes column with nulls."""
    return dimensions.build_dim_customers(
        ParquetCatalog(spark, source_dir)["main_customers"]
    )


def dim_customers_mapped(
    spark: SparkSession,
    source_dir: str,
    mapping: Mapping[str, str] = dimensions.BRANCH_COLUMNS["DimCustomers"],
) -> DataFrame:
    """Build the customer dimension, using a column mapping to include branch customers."""
    sources = ParquetCatalog(spark, source_dir)
    return dimensions.add_branch_members(
        dimensions.build_dim_customers(sources["main_customers"]),
        dimensions.map_to_dimension(
            "DimCustomers", sources["branch_customers"], mapping
        ),
    )


def dim_products_mapped(
    spark: SparkSession,
    source_dir: str,
    mapping: Mapping[str, str] = dimensions.BRANCH_COLUMNS["DimProducts"],
) -> DataFrame:
    """Build the product dimension, using a column mapping to include branch-only products."""
    sources = ParquetCatalog(spark, source_dir)
    return dimensions.add_branch_members(
        dimensions.build_dim_products(
            sources["main_products"], sources["main_categories"]
        ),
        dimensions.map_to_dimension("DimProducts", sources["branch_products"], mapping),
    )


def product_supplier_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the bridge table with one weighted row per branch product and supplier."""
    sources = ParquetCatalog(spark, source_dir)
    return dimensions.build_product_supplier_bridge(
        sources["branch_products"], sources["branch_suppliers"]
    )


def order_lines_with_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the consolidated lines to every header of their order, returning the columns of both sides."""
    star = open_star(spark, source_dir)
    headers = star.headers.drop(SOURCE_RANK).withColumnRenamed(
        "enteredat", "header_enteredat"
    )
    lines = star.raw_lines.drop("line_status")
    return fact.join_lines_with_headers(lines, headers, star.hot_orders).drop(
        SOURCE_RANK
    )


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact table with one row per consolidated line and matching header."""
    return open_star(spark, source_dir).fact


def fact_sales_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact table with one header per order, so re-sent and double-booked orders count once."""
    return open_star(spark, source_dir).current_fact


def date_key_lookup(
    spark: SparkSession, source_dir: str, loaded_at: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Look up header dates in the main source's date dimension as of ``loaded_at``, and flag missing dates."""
    sources = ParquetCatalog(spark, source_dir, ["main_orders", "branch_orders"])
    dim_date_snapshot = dimensions.build_dim_date(
        filter_by_entry_time(sources, end=loaded_at)["main_orders"]
    )
    date_roles = {"OrderDateKey": "orderdate", "ShippedDateKey": "shippeddate"}
    missing_condition = " OR ".join(
        f"({date} IS NOT NULL AND {key} IS NULL)" for key, date in date_roles.items()
    )
    return fact.look_up_date_keys(
        consolidation.union_shared_table(sources, "Orders"),
        dim_date_snapshot,
        date_roles,
    ).select(
        F.col("orderid").alias("OrderID"),
        consolidation.source_name_column(),
        *date_roles,
        F.expr(missing_condition).alias("missing_day"),
    )
