"""Referential integrity checks between the fact table and its dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.operators.columns import union_all
from tallyhouse.plans.schemas import FACT, FOREIGN_KEYS
from tallyhouse.plans.star import StarTables


def profile_foreign_keys(
    fact: DataFrame, dimensions: StarTables, foreign_keys: Mapping[str, str]
) -> DataFrame:
    """Return one row per foreign key and value, including null, in a single pass over the fact table.

    The columns are ``foreign_key``, ``dimension``, ``member_key`` (as a string), ``fact_rows``, ``sales``,
    ``first_order_date_key`` and ``known`` (whether the value exists in the dimension). The fact table is
    aggregated to one row per value before the join, so a hot customer or product causes no skew.
    """
    key_role = F.coalesce(
        *(
            F.expr(
                f"if(grouping({key}) = 0, struct('{key}' AS foreign_key, '{dimension}' AS dimension), NULL)"
            )
            for key, dimension in foreign_keys.items()
        )
    )
    key_stats = (
        fact.withColumn("ordered", F.col("OrderDateKey"))
        .groupingSets([[key] for key in foreign_keys], *foreign_keys)
        .agg(
            key_role.alias("role"),
            F.coalesce(*(F.col(key).cast("string") for key in foreign_keys)).alias(
                "member_key"
            ),
            F.count("*").alias("fact_rows"),
            F.sum("SalesAmount").alias("sales"),
            F.min("ordered").alias("first_order_date_key"),
        )
        .select("role.*", "member_key", "fact_rows", "sales", "first_order_date_key")
    )
    dimension_tables = {
        name: dimensions[name] for name in sorted(set(foreign_keys.values()))
    }
    dimension_keys = union_all(
        table.selectExpr(
            f"'{name}' AS dimension",
            f"string({table.columns[0]}) AS member_key",
            "true AS known",
        )
        for name, table in dimension_tables.items()
    )
    return key_stats.join(dimension_keys, ["dimension", "member_key"], "left").fillna(
        {"known": False}
    )


def audit_referential_integrity(star: StarTables) -> DataFrame:
    """Count null, matched and unmatched fact rows per foreign key, with the unmatched key count and sales."""
    unmatched_filter = "FILTER (WHERE member_key IS NOT NULL AND NOT known)"
    metrics = {
        "null_rows": "sum(fact_rows) FILTER (WHERE member_key IS NULL)",
        "matched_rows": "sum(fact_rows) FILTER (WHERE known)",
        "unmatched_rows": f"sum(fact_rows) {unmatched_filter}",
        "unmatched_keys": f"count(1) {unmatched_filter}",
        "unmatched_sales": f"sum(sales) {unmatched_filter}",
    }
    key_stats = profile_foreign_keys(star[FACT], star, FOREIGN_KEYS)
    # Ensure each foreign key still gets a row of zeros when the fact table is empty.
    all_foreign_keys = key_stats.sparkSession.range(1).select(
        F.explode(F.lit(list(FOREIGN_KEYS))).alias("foreign_key")
    )
    return (
        key_stats.unionByName(all_foreign_keys, allowMissingColumns=True)
        .groupBy("foreign_key")
        .agg(
            *(
                zero_if_null(F.expr(expression)).alias(name)
                for name, expression in metrics.items()
            )
        )
    )
