"""Ranking and running totals that avoid sorting an entire table in a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.columns import quoted
from tallyhouse.storage.scratch import materialize

Order = Sequence[Column | str]


def top(df: DataFrame, order_by: Order, n: int, rank_column: str) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based ``rank_column`` as the first column."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Order,
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For ``n`` below 1000, Spark also applies the limit before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, group_columns)).orderBy(*order_by)
    )
    return df.withColumn(rank_column, row_number).filter(
        f"{quoted(rank_column)} <= {n:d}"
    )


def add_running_totals(
    df: DataFrame, order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add global running totals ordered by ``order_by``, which must not produce ties.

    Each entry in ``amounts`` adds a ``<name>`` column with the cumulative sum through the current row, and a
    ``<name>_overall`` column with the grand total. Amounts must not be null.

    The input is range-partitioned. Each partition is summed locally, then offset by the total of the preceding
    partitions. The partitioned data is materialized because Spark resamples range boundaries on every execution.
    """
    partitioned_df = materialize(
        df.withColumns(dict(amounts))
        .repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    overall_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = partitioned_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = partition_totals.select(
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in amounts
        ),
        *(
            F.sum(name).over(overall_window).alias(f"{name}_overall")
            for name in amounts
        ),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of input size.
    return (
        partitioned_df.join(F.broadcast(offsets), "_range")
        .withColumns(
            {
                name: F.sum(name).over(running_window) + F.col(f"_before_{name}")
                for name in amounts
            }
        )
        .drop("_range", *(f"_before_{name}" for name in amounts))
    )


def add_running_total_per_group(
    df: DataFrame,
    group_column: str,
    order_by: Order,
    output_column: str,
    amount: Column,
) -> DataFrame:
    """Add ``output_column`` with the cumulative sum of ``amount`` within each group, including the current row.

    Like ``add_running_totals``, this distributes a large group across tasks. Null keys form their own group.
    """
    partitioned_df = materialize(
        df.withColumn(output_column, amount)
        .repartitionByRange(group_column, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(group_column)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct("_range", group_column).alias("_piece")
    subtotals = partitioned_df.groupBy("_range", group_column).agg(
        F.sum(output_column).alias(output_column)
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    offsets = subtotals.select(
        join_key, F.sum(output_column).over(preceding_window).alias("_carried")
    ).filter("_carried IS NOT NULL")
    running_window = (
        Window.partitionBy("_range", group_column)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.select("*", join_key)
        .join(F.broadcast(offsets), "_piece", "left")
        .withColumn(
            output_column,
            F.sum(output_column).over(running_window)
            + F.coalesce("_carried", F.lit(0)),
        )
        .drop("_range", "_piece", "_carried")
    )


def add_row_numbers(df: DataFrame, order_by: Order, output_column: str) -> DataFrame:
    """Add a global 1-based row number in the given order."""
    return add_running_totals(df, order_by, {output_column: F.lit(1)}).drop(
        f"{output_column}_overall"
    )
