"""Helpers for building small source tables and for comparing results."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.sources.schemas import SOURCE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
    "decimal(5,4)": pa.decimal128(5, 4),
}
_DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_sample_folder(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write a source table to Parquet. Omitted columns are null; timestamps and decimals may be strings."""
    column_types = dict(
        re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SOURCE_SCHEMAS[table])
    )

    def cast_value(column: str, value: object) -> object:
        if value is not None and column_types[column].startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and column_types[column] == "timestamp_ntz":
            return datetime.fromisoformat(value)
        return value

    records = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_sources(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a full set of source tables, empty unless rows are given, and return the folder."""
    for table in SOURCE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def line(
    orderid,
    productid,
    unitprice=1,
    quantity=1,
    discount=0,
    enteredat="2020-01-01",
    **extra_fields,
) -> dict:
    """Build an order line record for the main or branch source."""
    values = {
        "unitprice": unitprice,
        "quantity": quantity,
        "discount": discount,
        "enteredat": enteredat,
    }
    return {"orderid": orderid, "productid": productid, **values, **extra_fields}


def make_header(
    orderid, orderdate=None, enteredat="2020-01-01", **extra_fields
) -> dict:
    """Build an order header record for the main or branch source."""
    return {
        "orderid": orderid,
        "orderdate": orderdate,
        "enteredat": enteredat,
        **extra_fields,
    }


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that the enclosed block does not read them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_text("corrupted for the test")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as deterministically sorted tuples, nulls last."""
    return in_fixed_order(df.collect())


def in_fixed_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples. Floats are compared last so that rounding errors do not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (1,) if value is None or isinstance(value, float) else (0, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def run_in_duckdb(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL over a folder of source tables and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        duckdb_dtypes = [
            (row[0], row[1].lower())
            for row in connection.execute(f"DESCRIBE {sql}").fetchall()
        ]
        spark_dtypes = [
            (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
        ]
        return spark_dtypes, connection.execute(sql).fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Only floats are compared with a tolerance."""
    normalize = list if ordered else in_fixed_order
    actual = normalize(actual)
    expected = normalize(expected)
    for found, wanted in zip(actual, expected):
        assert tuple(found) == tuple(wanted) or all(
            map(_is_close, found, wanted)
        ), f"{found} is not {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame's schema and rows match the result of running the SQL in DuckDB."""
    expected_dtypes, expected_rows = run_in_duckdb(folder, sql)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows, ordered)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
