"""Merge matched customer records into one master record per business."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import SALES_TYPE, zero_if_null

# Master record field -> (main source column, branch source column).
FIELD_MAPPING = {
    "company": ("companyname", "company"),
    "city": ("city", "city"),
    "country": ("country", "country_region"),
    "phone": ("phone", "business_phone"),
    "email": ("string(NULL)", "email_address"),
    "notes": ("string(NULL)", "notes"),
}


def build_master_records(
    clusters: DataFrame, main: DataFrame, branch: DataFrame, fact: DataFrame
) -> DataFrame:
    """Build one record per identity cluster, with each field's first non-blank value and total orders and sales.

    Records are prioritised by source (main before branch), then by id. ``fact`` has one header per order, tagged with
    its ``header_source``, so each order belongs to one record and per-record order counts are additive.
    """

    def conform_source(
        customers: DataFrame, record_id_sql: str, source_rank: int
    ) -> DataFrame:
        fields = (
            f"{columns[source_rank]} AS {name}"
            for name, columns in FIELD_MAPPING.items()
        )
        return customers.selectExpr(
            f"{record_id_sql} AS record_id", f"{source_rank} AS rank", *fields
        )

    def first_non_blank(field: str) -> Column:
        return F.min_by(
            field, F.when(F.trim(field) != "", F.struct("rank", "record_id"))
        ).alias(field)

    source_records = conform_source(main, "'main:' || customerid", 0).union(
        conform_source(branch, "'branch:' || id", 1).distinct()
    )
    sales_by_record = fact.groupBy(
        F.expr("header_source || ':' || CustomerID AS record_id")
    ).agg(
        F.count_distinct("OrderID").alias("orders"), F.sum("SalesAmount").alias("sales")
    )
    return (
        source_records.join(clusters, "record_id")
        .join(sales_by_record, "record_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("record_count"),
            *map(first_non_blank, FIELD_MAPPING),
            zero_if_null(F.sum("orders")).alias("order_count"),
            zero_if_null(F.sum("sales")).cast(SALES_TYPE).alias("sales"),
        )
    )
