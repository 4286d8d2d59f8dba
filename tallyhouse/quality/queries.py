"""Queries that run the data quality checks on a directory of Parquet extracts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.schemas import FACT
from tallyhouse.plans.star import open_star, open_star_for_joins
from tallyhouse.quality import integrity, reconciliation, validation
from tallyhouse.reports.pack import REPORTED_TABLES
from tallyhouse.sources.catalog import ParquetCatalog
from tallyhouse.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


def validate_order_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw lines from both sources, log violation counts per rule, and return the quarantined lines."""
    output_dir = output_dir or new_scratch_path(spark, "validation")
    result = validation.validate_and_write_lines(
        spark, ParquetCatalog(spark, source_dir), output_dir
    )
    for source, rule, line_count in sorted(result.rule_counts.collect()):
        log.info("%s: %d lines break %s", source, line_count, rule)
    return result.quarantined


def referential_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many fact rows and how much revenue have no match in each dimension."""
    return integrity.audit_referential_integrity(open_star_for_joins(spark, source_dir))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each grouped report's sales against the fact table's control total."""
    star = open_star_for_joins(spark, source_dir)
    tables = {name: star[name] for name in REPORTED_TABLES}
    return reconciliation.reconcile_reports(tables | {FACT: materialize(star.fact)})


def source_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the lines of orders that exist in both sources."""
    sources = ParquetCatalog(spark, source_dir)
    return reconciliation.reconcile_source_lines(
        sources["main_order_details"], sources["branch_order_details"]
    )


def duplicate_header_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the orders whose duplicate headers inflate the fact table, with their overstated sales."""
    star = open_star(spark, source_dir)
    return reconciliation.compute_duplicate_header_impact(star.raw_lines, star.headers)
