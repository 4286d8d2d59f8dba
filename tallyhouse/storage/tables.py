"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder exposes partial writes to readers and loses the old data if the job fails.
These tables write every change to a new folder and then commit a small version file that lists the folders
to read. Readers see a consistent snapshot, and a failed write never appears in any version.

Each table assumes a single writer at a time. Old versions are never deleted here; see
``find_unreferenced_folders``.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import conform_to_schema, empty_table, format_schema
from tallyhouse.session import settings
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import new_scratch_path

# Tiered compaction: this many appended folders are merged into one, this many of those into a larger one, and so on.
FOLDERS_PER_FOLD = 32

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A task rarely writes to more than a few partitions. Keeping a writer open for each one avoids a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class MissingTableError(LookupError):
    """Raised when reading a table that has no declared schema and has never been written."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot. Version 0 is the state before the first write."""

    number: int = 0
    schema: str | None = None
    folders: Sequence[str] = ()
    last_batch: int = -1
    appends: int = 0
    notes: dict[str, str] = field(default_factory=dict)


class _Table:
    """Base class for a table stored at ``root``/``name``. Given a ``schema``, it reads as empty until written."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, schema: str | None = None
    ) -> None:
        self.name = name
        self._spark = spark
        self._root = Folder(spark, root)
        self._schema = schema

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        latest_file = self._root.last_name(f"{self.name}/_versions/*.json")
        if latest_file is None:
            return TableVersion(schema=self._schema)
        return TableVersion(
            **self._root.read_record(f"{self.name}/_versions/{latest_file}")
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later commits do not affect the returned DataFrame."""
        version = self.version()
        return self._read(version, version.folders)

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch is already committed, so that writers can skip replayed batches."""
        return batch <= self.version().last_batch

    def _read(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise MissingTableError(f"{self._root.path} has no table {self.name}")
        if not folders:
            return empty_table(self._spark, version.schema)
        return self._spark.read.schema(version.schema).parquet(
            *(f"{self._root.path}/{f}" for f in folders)
        )

    def _write(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> tuple[str, int]:
        folder = f"{self.name}/rows-{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        observed_df.write.parquet(
            f"{self._root.path}/{folder}", partitionBy=partition_by, compression="zstd"
        )
        return folder, observation.get["rows"]

    def _commit(self, base: TableVersion, **changes: object) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer has already committed it."""
        record = asdict(base) | {
            name: value for name, value in changes.items() if value is not None
        }
        record["number"] = base.number + 1
        self._root.add_record(
            f"{self.name}/_versions/{base.number + 1:012d}.json", record
        )


class VersionedTable(_Table):
    """A table that supports overwrites and appends. Each write can record the ID of the batch it applies."""

    def replace(self, rows: DataFrame, batch: int | None = None) -> int:
        """Overwrite the table's data and schema, and return the number of rows written."""
        base = self.version()
        folder, row_count = self._write(rows)
        self._commit(
            base,
            schema=format_schema(rows),
            folders=[folder],
            last_batch=batch,
            appends=0,
        )
        return row_count

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Append rows, resolving columns by name, and return the number of rows appended.

        Compaction only merges folders of the same tier, so each row is rewritten a logarithmic number of times.
        """
        base = self.version()
        schema = base.schema or format_schema(rows)
        folders = list(base.folders)
        append_count = base.appends
        folder, row_count = self._write(conform_to_schema(rows, schema))
        if row_count:
            folders.append(folder)
            append_count += 1
            compaction_interval = FOLDERS_PER_FOLD
            while append_count % compaction_interval == 0:
                folders[-FOLDERS_PER_FOLD:] = [
                    self._write(self._read(base, folders[-FOLDERS_PER_FOLD:]))[0]
                ]
                compaction_interval *= FOLDERS_PER_FOLD
        self._commit(
            base, schema=schema, folders=folders, last_batch=batch, appends=append_count
        )
        return row_count

    def adopt(self, source: "VersionedTable", schema: str) -> None:
        """Replace this table with a shallow clone of a table under the same root, resolving columns by name."""
        self._commit(
            self.version(), schema=schema, folders=source.version().folders, appends=0
        )


class PartitionedTable(_Table):
    """A table partitioned by a low-cardinality integer expression, with support for partition overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        partition_expr: Column,
    ) -> None:
        super().__init__(spark, root, name, schema)
        self._part = partition_expr

    def parts_of(self, rows: DataFrame) -> set[int | None]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.select(self._part).distinct().collect()}

    def parts(self) -> set[int | None]:
        """Return the values of the table's non-empty partitions."""
        return set(map(_parse_partition_value, self.version().folders))

    def read_parts(self, parts: Collection[int | None]) -> DataFrame:
        """Read the given partitions without opening files in any others."""
        version = self.version()
        return self._read(
            version,
            [
                folder
                for folder in version.folders
                if _parse_partition_value(folder) in parts
            ],
        )

    def rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files, while still splitting large partitions across tasks."""
        return (
            rows.withColumn("part", self._part).hint("rebalance", "part").drop("part")
        )

    def replace(
        self,
        rows: DataFrame,
        parts: Collection[int | None] | None = None,
        batch: int | None = None,
        rebalance: bool = True,
        **notes: str,
    ) -> int:
        """Overwrite the given partitions (all by default) with ``rows``, storing ``notes`` in the same commit.

        An overwritten partition may end up empty. ``rebalance`` can be disabled for rows that are already
        clustered by partition, such as those read from this table.
        """
        base = self.version()
        retained_folders = (
            []
            if parts is None
            else [
                folder
                for folder in base.folders
                if _parse_partition_value(folder) not in parts
            ]
        )
        rows = conform_to_schema(rows, base.schema)
        partitioned_df = (self.rebalanced(rows) if rebalance else rows).withColumn(
            "part", self._part
        )
        with settings(partitioned_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            folder, row_count = self._write(partitioned_df, partition_by="part")
        new_folders = [
            f"{folder}/{name}" for name in self._root.names(f"{folder}/part=*")
        ]
        self._commit(
            base,
            folders=retained_folders + new_folders,
            last_batch=batch,
            notes=base.notes | notes,
        )
        return row_count


def save(rows: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Overwrite the table ``name`` under ``root`` (a new scratch folder by default) and read it back."""
    spark = rows.sparkSession
    table = VersionedTable(spark, root or new_scratch_path(spark, "output"), name)
    table.replace(rows)
    return table.read()


def route_to_tables(
    rows: DataFrame, destination: Column, *tables: VersionedTable
) -> None:
    """Overwrite several tables under the same root in a single pass over ``rows``.

    ``destination`` evaluates to each row's target table name. Each table keeps the columns of its declared schema.
    """
    folder, _ = tables[0]._write(
        rows.withColumn("part", destination), partition_by="part"
    )
    for table in tables:
        partition_folder = f"{folder}/part={table.name}"
        table._commit(
            table.version(),
            schema=table._schema,
            folders=[partition_folder] if table._root.has(partition_folder) else [],
            appends=0,
        )


def find_unreferenced_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the data folders under ``root`` that are not referenced by the latest version of any table.

    They belong to older versions, failed writes or writes in progress. A retention job can expire them
    once no reader or writer is using them.
    """
    root_folder = Folder(spark, root)
    tables = root_folder.names("*")
    current_folders = (
        name
        for table in tables
        for name in VersionedTable(spark, root, table).version().folders
    )
    referenced_folders = {"/".join(name.split("/")[:2]) for name in current_folders}
    data_folders = (
        f"{table}/{name}"
        for table in tables
        for name in root_folder.names(f"{table}/rows-*")
    )
    return [
        f"{root_folder.path}/{name}"
        for name in data_folders
        if name not in referenced_folders
    ]


def _parse_partition_value(folder: str) -> int | None:
    value = folder.rpartition("/part=")[2]
    return None if value == _NULL_PARTITION else int(value)
