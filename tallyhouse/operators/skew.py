"""Utilities for detecting hot keys and mitigating data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import is_one_of, quoted, union_all

HOT_KEY_MIN_ROWS = 50_000
MAX_HOT_KEYS = 2_000

# This many rows can be sorted, joined and grouped in a few hundred MB.
ROWS_PER_TASK = 500_000

# Expected sample count for a key at the hot key threshold. A key twice as large is almost certain to be detected.
_SAMPLES_PER_HOT_KEY = 100

# A key with fewer rows than this across both sides produces at most 250,000 join rows, which fits in one task.
_SMALL_JOIN_ROWS = 1_000
_MIN_GRID_CELLS = 32


@dataclass(frozen=True)
class HotKeys:
    """The values of a column that have too many rows for one task.

    Callers route hot rows to a plan that distributes them across tasks, and all other rows to a cheaper
    plan that partitions by key. Both plans produce the same rows, so the list affects only performance,
    never correctness. The same applies to ``rows``, the estimated total row count of the inputs.
    """

    column: str
    values: tuple
    rows: float = field(default=0, compare=False)

    @classmethod
    def none(cls, column: str, rows: float = 0) -> "HotKeys":
        """Create an instance with no hot keys for the column."""
        return cls(column, (), rows)

    @classmethod
    def find(
        cls, column: str, *tables: DataFrame, min_rows: int = HOT_KEY_MIN_ROWS
    ) -> "HotKeys":
        """Detect hot keys, including null, from a sample, in a single job that scans only this column.

        A key is hot if it has at least ``min_rows`` rows and would fill half of an average shuffle partition.
        """
        keys_df = union_all(table.select(column) for table in tables)
        key_counts, total_rows = _estimate_hot_key_counts(
            keys_df, column, min(1.0, _SAMPLES_PER_HOT_KEY / min_rows), min_rows
        )
        num_partitions = get_shuffle_partitions(keys_df)
        return cls(
            column,
            tuple(
                value
                for value, count in key_counts.items()
                if 2 * count * num_partitions >= total_rows
            ),
            total_rows,
        )

    @classmethod
    def of_join(
        cls,
        column: str,
        left: DataFrame,
        right: DataFrame,
        min_rows: int = HOT_KEY_MIN_ROWS,
    ) -> "HotKeys":
        """Detect hot keys like ``find``, but account for join output size (left row count times right row count).

        Sampling identifies candidate keys. There are usually none; any that are found are counted exactly.
        """
        fraction = min(1.0, 10 * _SAMPLES_PER_HOT_KEY / min_rows)
        min_candidate_rows = min(min_rows, _SMALL_JOIN_ROWS)
        keys_df = left.select(column, F.lit(True).alias("is_left")).union(
            right.select(column, F.lit(False))
        )
        candidates, total_rows = _estimate_hot_key_counts(
            keys_df, column, fraction, min_candidate_rows
        )
        if not candidates:
            return cls.none(column, total_rows)
        grouped = keys_df.filter(is_one_of(F.col(column), candidates)).groupBy(column)
        key_counts = grouped.agg(
            F.count_if("is_left"), F.count_if(~F.col("is_left"))
        ).collect()
        threshold = max(min_rows, total_rows / get_shuffle_partitions(keys_df) / 2)
        hot_values = tuple(
            value
            for value, left_count, right_count in key_counts
            if max(left_count * right_count, left_count + right_count) >= threshold
        )
        return cls(column, hot_values, total_rows)

    def __bool__(self) -> bool:
        return bool(self.values)

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a table into (non-hot rows, hot rows) using filters that support predicate pushdown."""
        if not self.values:
            return table, table.limit(0)
        is_hot = is_one_of(F.col(self.column), self.values)
        return table.filter(~is_hot), table.filter(is_hot)

    def needs_many_tasks(self, table: DataFrame) -> bool:
        """Return whether running one task per core would exceed ``ROWS_PER_TASK``."""
        return (
            self.rows
            > ROWS_PER_TASK * table.sparkSession.sparkContext.defaultParallelism
        )

    def tasks(self, table: DataFrame) -> int:
        """Return the target task count: one per ``ROWS_PER_TASK`` rows, and at least one per core."""
        return max(
            math.ceil(self.rows / ROWS_PER_TASK),
            table.sparkSession.sparkContext.defaultParallelism,
        )

    def together(self, regular_df: DataFrame) -> DataFrame:
        """Repartition non-hot rows by the key column, scaling the partition count to keep task size bounded."""
        if self.needs_many_tasks(regular_df):
            return regular_df.repartition(self.tasks(regular_df), self.column)
        return regular_df.repartition(self.column)


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, round-robin or by ``keys``, before a step that multiplies rows.

    Adaptive query execution (AQE) sizes tasks by their input and would otherwise coalesce to too few partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def after_fan_out(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast, since Spark's size estimate ignores the fan-out."""
    return rows.hint("merge")


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that is always eligible for AQE skew join optimization.

    Spark splits a skewed join only if both inputs are shuffled for that join alone and no downstream operator
    relies on its partitioning. That rules out the common join to a per-key aggregate. Adding a hash of the keys
    as an extra join key preserves the matches but gives the join a partitioning that nothing else shares. One bit
    of the hash is enough and, unlike the full hash, adds negligible shuffle overhead.

    Inner joins can be split on both sides; left, semi and anti joins only on the left side.
    """
    # Equal values of different types, such as int and bigint, hash differently. Use a union to find the common type.
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    hash_bit = (
        F.hash(*(F.col(quoted(key.name)).cast(key.dataType) for key in key_schema))
        .bitwiseAND(1)
        .alias("_spread")
    )
    return (
        left.select("*", hash_bit)
        .join(right.select("*", hash_bit), [*keys, "_spread"], how)
        .drop("_spread")
    )


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join hot key rows using fragment-and-replicate, distributing each key's output evenly across tasks.

    AQE only considers input size, but a few thousand rows per side can produce millions. For each key, the tasks
    form a grid proportional to the row counts of the two sides. Each left row is replicated across one grid row and
    each right row across one grid column, so every pair is joined exactly once.
    """
    num_cells = max(get_shuffle_partitions(left), _MIN_GRID_CELLS)
    key_counts = (
        left.groupBy(key)
        .agg(F.count("*").alias("_left"))
        .join(right.groupBy(key).count(), key)
    )
    grid_width = F.expr(
        f"int(least(greatest(sqrt({num_cells} * count / _left), 1), {num_cells}))"
    )
    # There are at most MAX_HOT_KEYS keys, so the grid shapes are safe to broadcast.
    grid_shapes = F.broadcast(
        key_counts.select(
            key,
            grid_width.alias("_columns"),
            (num_cells / grid_width).cast("int").alias("_rows"),
        )
    )

    def replicate_to_cells(rows: DataFrame, cell_ids_expr: str) -> DataFrame:
        # Round-robin partitioning is deterministic and, unlike hashing, also distributes duplicate rows.
        salted_df = (
            rows.repartition(num_cells)
            .withColumn("_turn", F.spark_partition_id())
            .join(grid_shapes, key)
        )
        replicated_df = salted_df.withColumn(
            "_cell", F.explode(F.expr(cell_ids_expr))
        ).drop("_turn", "_columns", "_rows")
        return after_fan_out(replicated_df.repartitionById(num_cells, "_cell"))

    left = replicate_to_cells(
        left, "sequence(_turn % _rows * _columns, (_turn % _rows + 1) * _columns - 1)"
    )
    right = replicate_to_cells(
        right, "sequence(_turn % _columns, _rows * _columns - 1, _columns)"
    )
    return left.join(right, ["_cell", key]).drop("_cell")


def matching(rows: DataFrame, keys_df: DataFrame, how: str = "semi") -> DataFrame:
    """Filter ``rows`` with a null-safe semi join on all columns of ``keys_df``; pass ``"anti"`` for unmatched rows.

    AQE can split hot keys in ``rows`` for the same reason as in ``adaptive_skew_join``.
    """
    join_condition = " AND ".join(
        f"found.{quoted(name)} <=> wanted.{quoted(name)}" for name in keys_df.columns
    )
    return rows.alias("found").join(
        keys_df.alias("wanted"), F.expr(join_condition), how
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_hot_key_counts(
    rows: DataFrame, column: str, fraction: float, min_rows: int
) -> tuple[dict, float]:
    """Estimate the row counts of up to ``MAX_HOT_KEYS`` keys with at least ``min_rows`` rows, and the overall total."""
    sample_df = rows.select(column).sample(fraction, seed=0)
    counts = sample_df.rollup(column).agg(
        F.count("*").alias("hits"), F.grouping(column).alias("is_total")
    )
    candidates = counts.filter(f"hits >= {min_rows * fraction}").orderBy(
        ["is_total", "hits"], ascending=False
    )
    # If any key meets the threshold, so does the grand total row, which sorts first.
    top_counts = candidates.limit(1 + MAX_HOT_KEYS).collect()
    return {row[0]: row.hits / fraction for row in top_counts[1:]}, (
        top_counts[0].hits / fraction if top_counts else 0
    )
