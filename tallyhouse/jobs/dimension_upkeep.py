"""Dimension table maintenance between full refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import struct_of
from tallyhouse.plans.dimensions import map_to_dimension
from tallyhouse.plans.schemas import DIMENSION_SCHEMAS, FOREIGN_KEYS
from tallyhouse.quality.integrity import profile_foreign_keys
from tallyhouse.session import run_in_parallel
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import FolderWarehouse

# Dimensions that may need inferred members, by foreign key. DimDate is built from the same orders as the fact.
INFERRED_KEYS = {
    key: dimension for key, dimension in FOREIGN_KEYS.items() if dimension != "DimDate"
}


def upsert_prices(warehouse: FolderWarehouse, price_list: DataFrame) -> DataFrame:
    """Upsert a price list with the DimProducts schema into the dimension in a single commit.

    Existing products have only their price updated, and only if the list price is non-null. New products are
    inserted in full. Price list rows that share a key must be exact duplicates. Returns the stored products
    with the ``action`` taken on each and its ``previous_price``.
    """
    before = warehouse.read("DimProducts")
    is_existing = "stored.known IS NOT NULL"
    merged = (
        before.withColumn("known", F.lit(True))
        .alias("stored")
        .join(
            price_list.distinct().alias("listed"),
            F.expr("stored.ProductKey <=> listed.ProductKey"),
            "full",
        )
    )
    columns = {
        name: f"if({is_existing}, stored.{name}, listed.{name})"
        for name in before.columns
    }
    columns["StandardPrice"] = "coalesce(listed.StandardPrice, stored.StandardPrice)"
    warehouse.replace("DimProducts", map_to_dimension("DimProducts", merged, columns))

    previous = before.selectExpr("ProductKey", "StandardPrice", "true AS known").alias(
        "stored"
    )
    after = warehouse.read("DimProducts").alias("now")
    return after.join(
        previous, F.expr("stored.ProductKey <=> now.ProductKey"), "left"
    ).selectExpr(
        "now.*",
        f"""CASE WHEN NOT {is_existing} THEN 'inserted'
                 WHEN now.StandardPrice <=> stored.StandardPrice THEN 'unchanged'
                 ELSE 'updated' END AS action""",
        "stored.StandardPrice AS previous_price",
    )


def insert_inferred_members(warehouse: FolderWarehouse, fact: DataFrame) -> DataFrame:
    """Append a placeholder row for each foreign key missing from its dimension, and return those keys.

    Reports use inner joins, so sales with orphaned keys would otherwise be silently dropped.
    """
    dimensions = {
        dimension: warehouse.read(dimension) for dimension in INFERRED_KEYS.values()
    }
    orphans = profile_foreign_keys(fact, dimensions, INFERRED_KEYS).filter(
        "member_key IS NOT NULL AND NOT known"
    )
    missing_keys = materialize(
        orphans.select("dimension", "member_key", "fact_rows", "first_order_date_key")
    )

    def append_placeholders(dimension: str) -> None:
        key_column = struct_of(DIMENSION_SCHEMAS[dimension]).names[0]
        keys = missing_keys.filter(F.col("dimension") == dimension)
        warehouse.append(
            dimension, map_to_dimension(dimension, keys, {key_column: "member_key"})
        )

    run_in_parallel(warehouse.spark, append_placeholders, dimensions)
    return missing_keys
