"""Column and schema operators that do not require a shuffle."""

from collections.abc import Collection, Iterable, Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@cache
def struct_of(schema: str) -> StructType:
    """Parse a DDL schema string (``name type, name type``). Requires an active SparkSession."""
    return StructType.fromDDL(schema) if schema else StructType()


def quoted(name: str) -> str:
    """Quote and escape a column or table name for use as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_schema(df: DataFrame) -> str:
    """Format the DataFrame's schema as a DDL string (``name type, name type``)."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in df.dtypes)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns by name to match the schema. Raises if a column is missing."""
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in struct_of(schema)
        )
    )


def ensure_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add any schema columns missing from the DataFrame, filled with nulls."""
    existing_columns = {name.lower() for name in df.columns}
    missing_fields = [
        field
        for field in struct_of(schema)
        if field.name.lower() not in existing_columns
    ]
    return df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame the optimizer recognizes as empty, so it can prune joins and unions with it."""
    return ensure_columns(spark.range(0).limit(0).select(), schema)


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project a DataFrame using a mapping from output column name to SQL expression."""
    return df.selectExpr(
        *(f"{expression} AS {quoted(name)}" for name, expression in mapping.items())
    )


def find_first_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """Return the first candidate column name present in the DataFrame, or None."""
    return next((name for name in candidates if name in df.columns), None)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. This loses precision, so apply it after all sorts and comparisons."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("double") for name in decimal_columns}
    )


def is_one_of(column: Column, values: Collection) -> Column:
    """Build a null-safe ``isin`` predicate: None in ``values`` matches null, and the result is never null."""
    is_non_null_match = column.isNotNull() & column.isin(
        [value for value in values if value is not None]
    )
    return is_non_null_match | column.isNull() if None in values else is_non_null_match


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
