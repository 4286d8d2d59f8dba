"""Read and write the CSV dialect used by the raw and clean zones.

Files are UTF-8 and ``;``-delimited, with a header row and quotes escaped by doubling. Null is an empty field,
and an empty string is a pair of quotes.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.operators.columns import to_sql_literal, map_columns, quoted, struct_of

SEPARATOR = ";"
CSV_OPTIONS = {
    "sep": SEPARATOR,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the file size to limit the work per read task.
RECORDS_PER_FILE = 2_000_000

# Spark reads quoted empty strings as null unless a distinct nullValue is set. Use a Unicode noncharacter.
_SENTINEL_CHAR = "\ufdd0"

# Accepted date and timestamp formats. Spark's cast would otherwise accept a bare year as a timestamp.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN + "([ T]00:00:00)?",
    "timestamp_ntz": _DATE_PATTERN
    + "([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6}0*)?)?)?",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write a DataFrame to a CSV directory, overwriting any existing export, and return the row count."""
    observation = Observation()
    formatted_df = map_columns(
        df, {name: _build_format_expr(quoted(name), dtype) for name, dtype in df.dtypes}
    )
    if len(df.columns) == 1:
        # A single null would be written as a blank line, which readers skip. An empty string preserves the row.
        formatted_df = formatted_df.fillna("")
    writer = formatted_df.observe(
        observation, F.count("*").alias("rows")
    ).write.options(**CSV_OPTIONS)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path, "overwrite", header=True
    )
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a declared schema.

    The job that reads the rows fails if the header does not match the schema, a record has the wrong number
    of fields, or a value cannot be parsed as its declared type.
    """
    target_schema = struct_of(schema)
    raw_df = spark.read.options(**CSV_OPTIONS, nullValue=_SENTINEL_CHAR).csv(
        path,
        to_string_schema(target_schema),
        header=True,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return map_columns(
        raw_df, {field.name: _build_strict_parse_expr(field) for field in target_schema}
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def build_parse_expr(field: StructField) -> str:
    """Build a SQL expression that parses the field's string column to its type, yielding null for invalid values.

    Integers may be formatted as floats with a zero fraction (``17.0``), as in exports from dataframe tools.
    They are never cast to double, preserving 64-bit precision. Decimals that would need rounding are invalid.
    """
    expr = quoted(field.name)
    dtype = field.dataType.simpleString()
    if isinstance(field.dataType, IntegralType):
        expr = (
            f"if(contains({expr}, '.'), regexp_replace({expr}, '[.]0*$', ''), {expr})"
        )
    elif isinstance(field.dataType, DecimalType):
        has_exponent = f"contains({expr}, 'e') OR contains({expr}, 'E')"
        loses_precision = (
            f"try_cast({expr} AS double) != double(try_cast({expr} AS {dtype}))"
        )
        excess_digits = f"substr({expr}, nullif(instr({expr}, '.'), 0) + {field.dataType.scale + 1})"
        expr = f"if(if({has_exponent}, {loses_precision}, btrim({excess_digits}, '0 ') != ''), NULL, {expr})"
    elif dtype in _TYPE_PATTERNS:
        expr = f"if({expr} RLIKE '^{_TYPE_PATTERNS[dtype]}$', {expr}, NULL)"
    return f"unhex({expr})" if dtype == "binary" else f"try_cast({expr} AS {dtype})"


def _build_strict_parse_expr(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return column
    error_prefix = to_sql_literal(
        f"{field.name} is not a valid {field.dataType.simpleString()}: "
    )
    return f"if({column} != '', coalesce({build_parse_expr(field)}, raise_error({error_prefix} || {column})), NULL)"


def _build_format_expr(column: str, dtype: str) -> str:
    """Build a SQL expression that formats a column as a string.

    Spark's CSV writer would otherwise truncate timestamps to milliseconds and write small decimals like 0E-8.
    """
    return f"hex({column})" if dtype == "binary" else f"try_cast({column} AS string)"
