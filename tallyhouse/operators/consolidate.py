"""Merge and deduplicate tables from sources with different schemas and conflicting records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.columns import quoted
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.skew import HotKeys

# Column identifying a row's source after the union: 0 for the primary, 1 for the secondary.
SOURCE_RANK = "source_rank"


def union_with_source_rank(
    primary: DataFrame, secondary: DataFrame | None
) -> DataFrame:
    """Union both sources by column name and tag each row with ``SOURCE_RANK``.

    The primary's columns come first, and shared columns are cast to its types. Missing columns are null.
    """
    tagged_primary = primary.withColumn(SOURCE_RANK, F.lit(0))
    if secondary is None:
        return tagged_primary
    primary_types = {name.lower(): dtype for name, dtype in primary.dtypes}
    casts = {
        name: F.col(quoted(name)).cast(primary_types[name.lower()])
        for name, dtype in secondary.dtypes
        if primary_types.get(name.lower(), dtype) != dtype
    }
    tagged_secondary = secondary.withColumns({**casts, SOURCE_RANK: F.lit(1)})
    return tagged_primary.unionByName(tagged_secondary, allowMissingColumns=True)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null keys are treated as equal.

    Column names in ``order_by`` sort ascending with nulls last. Each task sorts and deduplicates locally
    before the shuffle, so even a hot key shuffles only one row per task.

    That extra sort is wasted when most keys are unique. Pass the ``hot`` values of one key column to limit
    it to their rows. All other rows are shuffled by that column alone and stay partitioned by it.
    """
    sort_columns = [
        F.asc_nulls_last(quoted(column)) if isinstance(column, str) else column
        for column in order_by
    ]
    if hot is None:
        return top_n_per_group(df, keys, sort_columns, 1, "_place").drop("_place")
    regular_df, hot_df = hot.split(df)
    is_duplicate = F.lag(F.lit(True), 1, False).over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*sort_columns)
    )
    deduplicated_df = (
        hot.together(regular_df)
        .withColumn("_repeat", is_duplicate)
        .filter("NOT _repeat")
        .drop("_repeat")
    )
    return (
        deduplicated_df.unionByName(deduplicate_by_key(hot_df, keys, order_by))
        if hot
        else deduplicated_df
    )


def consolidate(
    primary: DataFrame,
    secondary: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[Column | str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Union two sources and deduplicate by key, preferring rows from the primary.

    ``order_by`` breaks ties within a source and defaults to all non-key columns from left to right. If
    ``secondary`` is None, the primary is returned unchanged, including any duplicates. For ``hot``,
    see ``deduplicate_by_key``.
    """
    if secondary is None:
        return primary
    combined_df = union_with_source_rank(primary, secondary)
    if order_by is None:
        order_by = [
            name for name in combined_df.columns if name not in (*keys, SOURCE_RANK)
        ]
    return deduplicate_by_key(combined_df, keys, [SOURCE_RANK, *order_by], hot).drop(
        SOURCE_RANK
    )


def compute_consolidation_counts(
    primary: DataFrame, secondary: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of rows kept and removed by consolidating on ``keys``. Empty ``keys`` keeps all rows."""
    source_counts = union_with_source_rank(primary, secondary).selectExpr(
        *map(quoted, keys),
        f"1 - {SOURCE_RANK} AS primary_rows",
        f"{SOURCE_RANK} AS secondary_rows",
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("primary_rows", "secondary_rows")
    ]
    if keys and secondary is not None:
        source_counts = source_counts.groupBy(*map(quoted, keys)).agg(*sum_exprs)
    totals = source_counts.agg(*sum_exprs, F.count("*").alias("kept_rows"))
    return totals.withColumn(
        "duplicates_removed", F.expr("primary_rows + secondary_rows - kept_rows")
    )
