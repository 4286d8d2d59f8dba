"""Readers for source tables stored in files or databases."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.columns import quoted, struct_of
from tallyhouse.storage.csv_zone import read_csv
from tallyhouse.storage.database import Database
from tallyhouse.storage.scratch import materialize


class Source(Protocol):
    """Interface for reading source tables."""

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read the table with its native schema, falling back to ``schema`` only if it has none."""


@dataclass(frozen=True)
class FileSource:
    """Tables stored as ``<folder>/<table>.<format>``, with optional per-table overrides in ``paths``."""

    folder: str
    format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return self.paths.get(table, f"{self.folder}/{table}.{self.format}")

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read the table's files.

        CSV and JSON have no embedded schema, so they are read with ``schema`` and materialized to shared storage.
        This parses them only once and fails fast on malformed records instead of partway through a load.
        """
        if self.format == "csv":
            return materialize(read_csv(spark, self.path(table), schema))
        if self.format == "json":
            return materialize(
                spark.read.json(self.path(table), schema, mode="FAILFAST")
            )
        return spark.read.load(self.path(table), self.format)


@dataclass(frozen=True)
class DatabaseSource:
    """Tables in a relational database. ``names`` maps catalog names to database table names where they differ."""

    database: Database
    names: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Snapshot the table to shared storage.

        Downstream steps use the snapshot, so the database is read once and every output of a run sees the
        same rows even if the source changes in the meantime.
        """
        return materialize(self.database.read(spark, self.names.get(table, table)))


@dataclass(frozen=True)
class RenamedSource:
    """A source wrapper that renames columns. For each table, ``columns`` maps source names to catalog names."""

    source: Source
    columns: Mapping[str, Mapping[str, str]]

    def read(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Read the table with its source column names, then rename them. Matching normalizes case and spacing."""
        mapping = self.columns.get(table, {})
        source_names = {new: old for old, new in mapping.items()}
        source_fields = [
            (source_names.get(column.name, column.name), column.dataType)
            for column in struct_of(schema)
        ]
        source_schema = ", ".join(
            f"{quoted(name)} {dtype.simpleString()}" for name, dtype in source_fields
        )
        df = self.source.read(spark, table, source_schema)
        catalog_names = {plain_name(old): new for old, new in mapping.items()}
        return df.toDF(
            *(catalog_names.get(plain_name(name), name) for name in df.columns)
        )


def plain_name(column: str) -> str:
    """A source's column name in the catalog's spelling: ``ZIP/Postal Code`` is ``zip_postal_code``."""
    return re.sub(r"\W+", "_", column.replace("-", "").strip()).lower()
