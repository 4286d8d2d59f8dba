"""Column expression helpers for per-row array algorithms that run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    top_bit = F.floor(F.log2(F.size(sorted_values) + 0.5)).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_values, next_count - 1) < value, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.greatest(top_bit, F.lit(0)), F.lit(0)), F.lit(0), advance
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array, doubling the summed range on each pass."""

    def add_shifted(sums: Column, bit: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), bit)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    return let(
        values,
        lambda bound: F.aggregate(
            index_range(F.ceil(F.log2(F.size(bound))).cast("int")), bound, add_shifted
        ),
    )
