"""Lookup joins that avoid shuffling a large table by broadcasting the other side when its measured size allows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import quoted
from tallyhouse.operators.skew import matching, adaptive_skew_join
from tallyhouse.storage.scratch import materialize, materialize_and_count

BROADCAST_BYTES = 64 * 2**20


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table of numeric and string columns.

    Broadcasts tables up to ``BROADCAST_BYTES`` and falls back to ``adaptive_skew_join`` otherwise. The size is
    measured up front because Spark only learns the size of a computed table after shuffling both sides.
    """
    table = materialize(table)
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return adaptive_skew_join(rows, table, keys, how)


def find_matching_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the distinct keys found in both inputs, broadcast if small so that ``matching`` avoids a shuffle."""
    matched_keys, match_count = materialize_and_count(
        matching(rows.select(keys_df.columns).distinct(), keys_df)
    )
    if not match_count:
        # limit(0) marks the result as empty, so the optimizer prunes joins with it and scans that only feed them.
        return matched_keys.limit(0)
    return (
        F.broadcast(matched_keys) if _is_broadcastable(matched_keys) else matched_keys
    )


def _is_broadcastable(table: DataFrame) -> bool:
    string_size_exprs = (
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    row_size_expr = " + ".join([str(8 * (len(table.columns) + 1)), *string_size_exprs])
    return (
        table.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
        <= BROADCAST_BYTES
    )
