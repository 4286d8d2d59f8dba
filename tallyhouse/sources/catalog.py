"""The source catalog: all tables from both order systems, keyed by name."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NullType

from tallyhouse.functions.dates import wall_clock
from tallyhouse.operators.columns import struct_of
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.readers import FileSource, Source, plain_name
from tallyhouse.sources.schemas import (
    BRANCH_SCHEMAS,
    CONTACT_KINDS,
    CONTACTS,
    MAIN_SCHEMAS,
    ORDER_TABLES,
    SOURCE_SCHEMAS,
)

log = logging.getLogger(__name__)

Catalog = Mapping[str, DataFrame]

CATALOG_TABLES = (
    *(name for name in SOURCE_SCHEMAS if name != CONTACTS),
    *CONTACT_KINDS,
)

# Maps each declared type to the source types that can be widened to it losslessly.
_NARROWER_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "timestamp_ntz": {"date"},
}


class SourceError(RuntimeError):
    """Raised when a source table cannot be read or does not match its declared schema."""


@dataclass(frozen=True)
class ExtractionResult:
    """The extracted tables, plus the error message if the branch source failed and was skipped."""

    tables: Catalog
    branch_error: str | None = None


def extract(
    spark: SparkSession,
    main: Source,
    branch: Source | None = None,
    schemas: Mapping[str, str] = SOURCE_SCHEMAS,
) -> ExtractionResult:
    """Read the tables listed in ``schemas`` and validate each against its declared schema.

    A missing or invalid main table raises ``SourceError``. The branch source is optional and all-or-nothing:
    if one of its tables fails, all are skipped, as a partial extract would leave order lines without headers.
    A column declared as ``void`` may have any type, and undeclared columns are passed through.
    """

    def read_tables(
        source: Source, source_tables: Collection[str]
    ) -> dict[str, DataFrame]:
        names = [name for name in schemas if name in source_tables]
        dfs = run_in_parallel(
            spark,
            lambda name: _read_and_validate(spark, source, name, schemas[name]),
            names,
        )
        return dict(zip(names, dfs))

    main_tables = read_tables(main, MAIN_SCHEMAS)
    if branch is None:
        return ExtractionResult(main_tables)
    try:
        branch_tables = read_tables(branch, (*BRANCH_SCHEMAS, *CONTACT_KINDS))
    except SourceError as error:
        log.warning("Going on with the main source alone: %s", error)
        return ExtractionResult(main_tables, str(error))
    if CONTACTS in branch_tables:
        contacts_df = branch_tables.pop(CONTACTS)
        branch_tables |= {
            name: _filter_contacts_by_kind(contacts_df, kind)
            for name, kind in CONTACT_KINDS.items()
        }
    return ExtractionResult(main_tables | branch_tables)


class LazyTables(Catalog):
    """A mapping of table names to DataFrames. Plans are built on first access, so unused tables cost nothing."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]]) -> None:
        self._plans = {name: cache(loader) for name, loader in loaders.items()}
        self._locks = {name: Lock() for name in loaders}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._plans[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._plans

    def __iter__(self) -> Iterator[str]:
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)


class ParquetCatalog(LazyTables):
    """A catalog over a directory of Parquet extracts that are known to match their declared schemas.

    Opening a table does not trigger a Spark job. Use ``extract`` for data that has not been validated.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        table_names: Collection[str] = CATALOG_TABLES,
    ) -> None:
        def read_table(name: str) -> DataFrame:
            if name in CONTACT_KINDS:
                return _filter_contacts_by_kind(
                    read_table(CONTACTS), CONTACT_KINDS[name]
                )
            return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
                FileSource(source_dir).path(name)
            )

        super().__init__({name: partial(read_table, name) for name in table_names})


def filter_by_entry_time(
    tables: Catalog, start: datetime | None = None, end: datetime | None = None
) -> Catalog:
    """Filter order headers and lines to ``start <= enteredat < end``. Both bounds are optional."""
    in_range = F.lit(True)
    if start is not None:
        in_range &= F.col("enteredat") >= wall_clock(start)
    if end is not None:
        in_range &= F.col("enteredat") < wall_clock(end)
    return {
        name: tables[name].filter(in_range) for name in ORDER_TABLES if name in tables
    }


def _filter_contacts_by_kind(contacts_df: DataFrame, kind: str) -> DataFrame:
    return contacts_df.filter(F.col("kind") == kind).drop("kind")


def _read_and_validate(
    spark: SparkSession, source: Source, name: str, schema: str
) -> DataFrame:
    try:
        df = source.read(spark, name, schema)
        df = df.toDF(*map(plain_name, df.columns))
    except Exception as error:
        raise SourceError(f"{name} cannot be read: {error}") from error
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {}
    for field in struct_of(schema):
        if field.name not in actual_types:
            raise SourceError(f"{name} lacks the column {field.name}")
        if field.dataType not in (actual_types[field.name], NullType()):
            if not _is_compatible_type(actual_types[field.name], field.dataType):
                actual = actual_types[field.name].simpleString()
                expected = field.dataType.simpleString()
                raise SourceError(f"{name}.{field.name} is {actual}, not {expected}")
            casts[field.name] = F.col(field.name).cast(field.dataType)
    return df.withColumns(casts) if casts else df


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether the source type may be cast to the expected type.

    Floating-point types are accepted for decimals because databases often store rates as floats.
    """
    if not isinstance(expected, DecimalType):
        return actual.simpleString() in _NARROWER_TYPES.get(expected.simpleString(), ())
    if not isinstance(actual, DecimalType):
        return actual.simpleString() in ("float", "double")
    integer_digits = actual.precision - actual.scale
    return (
        actual.scale <= expected.scale
        and integer_digits <= expected.precision - expected.scale
    )
