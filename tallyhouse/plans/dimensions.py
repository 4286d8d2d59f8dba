"""Builders for the six dimension tables and the product-supplier bridge table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_date_key
from tallyhouse.operators.columns import conform_to_schema, ensure_columns, map_columns
from tallyhouse.operators.consolidate import (
    SOURCE_RANK,
    deduplicate_by_key,
    union_with_source_rank,
)
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.plans.consolidation import source_name_column
from tallyhouse.plans.schemas import DIMENSION_SCHEMAS

HEADER_DATES = ("orderdate", "requireddate", "shippeddate")

# Maps each dimension column to its source column.
MAIN_COLUMNS = {
    "DimCustomers": {
        "CustomerKey": "customerid",
        "CustomerCompanyName": "companyname",
        "CustomerContactName": "contactname",
        "CustomerCountry": "country",
        "CustomerCity": "city",
        "CustomerNotes": "notes",
    },
    "DimProducts": {
        "ProductKey": "productid",
        "ProductName": "productname",
        "CategoryName": "categoryname",
        "StandardPrice": "unitprice",
        "UnitsInStock": "unitsinstock",
    },
    "DimEmployees": {
        "EmployeeKey": "employeeid",
        "LastName": "lastname",
        "FirstName": "firstname",
        "Title": "title",
        "City": "city",
        "Country": "country",
    },
    "DimShippers": {"ShipperKey": "shipperid", "ShipperCompanyName": "companyname"},
    "DimSuppliers": {
        "SupplierKey": "supplierid",
        "SupplierCompanyName": "companyname",
        "Country": "country",
    },
}

# The branch source table for each dimension that has one, and its default column mapping as SQL expressions.
# Suppliers have no default mapping because the two systems assign the same IDs to different companies.
BRANCH_TABLES = {
    "DimCustomers": "branch_customers",
    "DimProducts": "branch_products",
    "DimSuppliers": "branch_suppliers",
}
BRANCH_COLUMNS = {
    "DimCustomers": {
        "CustomerKey": "id",
        "CustomerCompanyName": "company",
        "CustomerContactName": "coalesce(first_name || ' ' || last_name, first_name, last_name)",
        "CustomerCountry": "country_region",
        "CustomerCity": "city",
        "CustomerNotes": "notes",
    },
    "DimProducts": {
        "ProductKey": "id",
        "ProductName": "product_name",
        "CategoryName": "category",
        "StandardPrice": "list_price",
    },
}


def get_distinct_dates(headers: DataFrame) -> DataFrame:
    """Return the distinct order, required and shipped dates in a single ``Date`` column."""
    dates = F.array(*(F.to_date(column) for column in HEADER_DATES))
    return headers.select(F.explode(dates).alias("Date")).dropna().distinct()


def build_dim_date(headers: DataFrame) -> DataFrame:
    """Build the date dimension with one row per date in the headers. Calendar gaps are not filled."""
    return get_distinct_dates(headers).select(
        to_date_key("Date").alias("DateKey"),
        "Date",
        F.year("Date").alias("Year"),
        F.quarter("Date").alias("Quarter"),
        F.month("Date").alias("Month"),
        F.dayofmonth("Date").alias("Day"),
        F.date_format("Date", "EEEE").alias("DayName"),
        F.date_format("Date", "MMMM").alias("MonthName"),
    )


def build_dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension. Notes come only from the branch and are null without it."""
    return _build_dimension("DimCustomers", ensure_columns(customers, "notes string"))


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the product dimension, including discontinued products. Unmatched categories are null."""
    products_with_category = products.join(
        categories.select("categoryid", "categoryname"), "categoryid", "left"
    )
    return _build_dimension("DimProducts", products_with_category)


def build_dim_employees(employees: DataFrame) -> DataFrame:
    """Build the employee dimension."""
    return _build_dimension("DimEmployees", employees)


def build_dim_shippers(shippers: DataFrame) -> DataFrame:
    """Build the shipper dimension."""
    return _build_dimension("DimShippers", shippers)


def build_dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Build the supplier dimension."""
    return _build_dimension("DimSuppliers", suppliers)


def map_to_dimension(name: str, df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Map ``df`` to the schema of the named dimension. Unmapped dimension columns are null."""
    schema = DIMENSION_SCHEMAS[name]
    return conform_to_schema(ensure_columns(map_columns(df, mapping), schema), schema)


def add_branch_members(dimension: DataFrame, branch_members: DataFrame) -> DataFrame:
    """Add branch members (from ``map_to_dimension``) whose keys are not in main, and tag each row's ``source``."""
    key, *attributes = dimension.columns
    members = deduplicate_by_key(
        union_with_source_rank(dimension, branch_members),
        [key],
        [SOURCE_RANK, *attributes],
    )
    return members.select(*dimension.columns, source_name_column())


def build_product_supplier_bridge(
    products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Explode the branch's ``;``-separated supplier lists into one row per product and supplier.

    Non-numeric tokens are ignored. ``weight`` allocates a product evenly across its suppliers, so
    measures summed through the bridge are not double-counted.
    """
    id_tokens = F.regexp_extract_all(
        "supplier_ids", F.lit(r"(?:\A|;) *([0-9]{1,18}) *(?=;|\z)"), 1
    )
    supplier_lists = products.select("id", "supplier_ids").distinct()
    product_suppliers = supplier_lists.withColumn(
        "ids", F.array_distinct(id_tokens.cast("array<bigint>"))
    ).select(
        F.col("id").alias("product_id"),
        F.explode("ids").alias("supplier_id"),
        F.size("ids").alias("links"),
    )
    supplier_lookup = suppliers.selectExpr(
        "id AS supplier_id", "company AS supplier_company", "true AS known"
    )
    return adaptive_skew_join(
        product_suppliers, supplier_lookup.distinct(), ["supplier_id"], "left"
    ).selectExpr(
        "product_id",
        "supplier_id",
        "known IS NOT NULL AS known",
        "supplier_company",
        "1 / links AS weight",
    )


def _build_dimension(name: str, df: DataFrame) -> DataFrame:
    return conform_to_schema(
        map_columns(df, MAIN_COLUMNS[name]), DIMENSION_SCHEMAS[name]
    )
