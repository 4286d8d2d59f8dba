"""Ingest CSV files and quarantine malformed records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import map_columns, quoted, struct_of
from tallyhouse.storage.csv_zone import (
    CSV_OPTIONS,
    SEPARATOR,
    build_parse_expr,
    to_string_schema,
)
from tallyhouse.storage.tables import VersionedTable, route_to_tables

BAD_FIELD_COUNT = "bad_field_count"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class IngestResult:
    """The rows written by an ingestion run.

    A quarantined row contains the raw ``record``, the rejection ``reason``, and any fields that could be parsed.
    """

    loaded: DataFrame
    quarantined: DataFrame


def ingest_csv(
    spark: SparkSession, path: str, schema: str, output_dir: str, name: str
) -> IngestResult:
    """Load records that match the schema into the table ``name`` and the rest into ``<name>_Quarantine``.

    Each line is one record, so an unbalanced quote cannot corrupt adjacent records and large files are read
    in parallel. A header mismatch fails the job, since none of that file's records could be trusted.
    """
    target_schema = struct_of(schema)
    # Lines never contain a carriage return, so using it as the separator reads each record as a single field.
    header = quoted(SEPARATOR.join(target_schema.names))
    records = spark.read.csv(
        path, f"{header} string", sep="\r", quote="", header=True, enforceSchema=False
    )
    fields = F.from_csv(
        "record",
        to_string_schema(target_schema).add("_miscounted", "string").simpleString(),
        {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_miscounted"},
    )
    # Expanding the struct through a generator makes Spark parse each record once, not once per field.
    raw_fields = records.toDF("record").select("record", F.inline(F.array(fields)))
    parse_exprs = {column.name: build_parse_expr(column) for column in target_schema}
    parse_failed = " OR ".join(
        f"({quoted(column)} IS NOT NULL AND {expr} IS NULL)"
        for column, expr in parse_exprs.items()
    )
    reason = f"CASE WHEN _miscounted IS NOT NULL THEN '{BAD_FIELD_COUNT}' WHEN {parse_failed} THEN '{BAD_VALUE}' END"
    parsed = map_columns(
        raw_fields, {**parse_exprs, "record": "record", "reason": reason}
    )

    target = VersionedTable(spark, output_dir, name, schema)
    quarantine = VersionedTable(
        spark,
        output_dir,
        f"{name}_Quarantine",
        f"{schema}, record string, reason string",
    )
    is_rejected = F.isnotnull("reason")
    destination = F.when(is_rejected, quarantine.name).otherwise(target.name)
    route_to_tables(
        parsed.withColumn("record", F.when(is_rejected, F.col("record"))),
        destination,
        target,
        quarantine,
    )
    return IngestResult(target.read(), quarantine.read())
