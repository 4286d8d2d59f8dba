"""Validation rules for raw order lines, and quarantining of invalid lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import format_schema, union_all
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.plans.consolidation import source_name_column, union_shared_table
from tallyhouse.sources.catalog import Catalog
from tallyhouse.storage.tables import VersionedTable, route_to_tables, save

# Maps each rule to its violation condition. A null value violates only its "missing" rule.
RULES = {
    "missing_key": "orderid IS NULL OR productid IS NULL",
    "missing_measure": "unitprice IS NULL OR quantity IS NULL OR discount IS NULL",
    "bad_quantity": "quantity <= 0",
    "bad_price": "unitprice < 0",
    "bad_discount": "discount NOT BETWEEN 0 AND 1",
    "unknown_order": "orderid IS NOT NULL AND known_orderid IS NULL",
    "unknown_product": "productid IS NOT NULL AND known_productid IS NULL",
}

# Maps each foreign key on a line to the tables and columns it may reference.
_REFERENCE_KEYS = {
    "orderid": {"main_orders": "orderid", "branch_orders": "orderid"},
    "productid": {"main_products": "productid", "branch_products": "id"},
}
_LINE_COLUMNS = (
    "orderid",
    "productid",
    "unitprice",
    "quantity",
    "discount",
    "enteredat",
)


@dataclass(frozen=True)
class ValidationResult:
    """The stored result of a validation run. Every input line is either accepted or quarantined."""

    accepted: DataFrame
    quarantined: DataFrame
    rule_counts: DataFrame


def flag_invalid_lines(sources: Catalog) -> DataFrame:
    """Return all lines from both sources with ``reasons``: the violated rules, comma-separated, or an empty string."""
    lines = union_shared_table(sources, "OrderDetails")
    for key, references in _REFERENCE_KEYS.items():
        key_dfs = (
            sources[name].selectExpr(f"{column} AS {key}")
            for name, column in references.items()
            if name in sources
        )
        known_keys = (
            union_all(key_dfs).distinct().withColumn(f"known_{key}", F.lit(True))
        )
        lines = adaptive_skew_join(lines, known_keys, [key], "left")
    reasons = F.concat_ws(
        ",", *(F.when(F.expr(condition), rule) for rule, condition in RULES.items())
    )
    return lines.select(source_name_column(), *_LINE_COLUMNS, reasons.alias("reasons"))


def validate_and_write_lines(
    spark: SparkSession, sources: Catalog, output_dir: str
) -> ValidationResult:
    """Write accepted and quarantined lines in one pass, then write violation counts per source and rule."""
    flagged_lines = flag_invalid_lines(sources)
    accepted_table = VersionedTable(
        spark, output_dir, "AcceptedLines", format_schema(flagged_lines.drop("reasons"))
    )
    quarantine_table = VersionedTable(
        spark, output_dir, "QuarantinedLines", format_schema(flagged_lines)
    )
    route_to_tables(
        flagged_lines,
        F.when(F.col("reasons") == "", accepted_table.name).otherwise(
            quarantine_table.name
        ),
        accepted_table,
        quarantine_table,
    )
    quarantined_lines = quarantine_table.read()
    violations = quarantined_lines.select(
        "source", F.explode(F.split("reasons", ",")).alias("rule")
    )
    rule_counts = violations.groupBy("source", "rule").agg(
        F.count("*").alias("line_count")
    )
    return ValidationResult(
        accepted_table.read(),
        quarantined_lines,
        save(rule_counts, "RuleCounts", output_dir),
    )
