"""Column statistics, computed in one scan of a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import quoted


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, 1-based ``position``, ``row_count`` and ``null_count``."""
    return _aggregate_per_column(
        df, lambda column, dtype: f"count(1) - count({column}) AS null_count"
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, ``position``, ``row_count``, ``filled_count`` and ``text_chars``.

    Empty strings do not count as filled. ``text_chars`` totals code points and is null for non-string columns.
    """

    def build_metrics_sql(column: str, dtype: str) -> str:
        if dtype != "string":
            return f"count({column}) AS filled_count, bigint(NULL) AS text_chars"
        return f"count_if({column} != '') AS filled_count, coalesce(sum(length({column})), 0) AS text_chars"

    return _aggregate_per_column(df, build_metrics_sql)


def _aggregate_per_column(
    df: DataFrame, build_metrics_sql: Callable[[str, str], str]
) -> DataFrame:
    """Evaluate the SQL aggregates from ``build_metrics_sql(column, dtype)``, returning one row per column."""
    struct_exprs = ", ".join(
        f"struct({position} AS position, count(1) AS row_count, {build_metrics_sql(quoted(name), dtype)})"
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    metrics = df.selectExpr(f"array({struct_exprs}) AS columns").select(
        F.inline("columns")
    )
    return metrics.select(
        F.element_at(F.lit(df.columns), F.col("position")).alias("column_name"), "*"
    )
