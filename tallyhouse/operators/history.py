"""Build a type 2 slowly changing dimension (SCD2) from repeated snapshots of records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.operators.skew import HotKeys


def build_version_history(
    df: DataFrame, hot: HotKeys, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per version of each key, using ``hot.column`` as the key column.

    A row starts a new version if its ``tracked_columns`` differ from the previous row's by ``time_column``.
    Rows with the same key and time must be exact duplicates. The result has the key, a 1-based ``version``,
    the tracked columns, ``valid_from``, ``valid_to`` (exclusive) and ``is_current``.
    """
    key = hot.column
    snapshots = df.select(
        key,
        F.col(time_column).alias("valid_from"),
        F.struct(*tracked_columns).alias("state"),
    )
    regular_df, hot_df = hot.split(snapshots)
    versions = _build_versions_by_window(regular_df, key)
    if hot:
        versions = versions.unionByName(
            _build_versions_by_position(hot_df.distinct(), key)
        )
    return versions.selectExpr(
        key,
        "int(version) AS version",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _build_versions_by_window(snapshots: DataFrame, key: str) -> DataFrame:
    """Build versions with a window, using one shuffle and one sort. Each key is processed by a single task."""
    window = Window.partitionBy(key).orderBy("valid_from")
    changes = snapshots.withColumn("previous", F.lag("state").over(window)).filter(
        "NOT state <=> previous"
    )
    return changes.drop("previous").withColumns(
        {
            "version": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _build_versions_by_position(snapshots: DataFrame, key: str) -> DataFrame:
    """Build versions for keys too large for one task, using global row numbers and self-joins instead of lag/lead."""
    order_by = [key, "valid_from"]
    join_keys = [key, "position"]
    numbered_df = add_row_numbers(snapshots, order_by, "position")
    previous_df = numbered_df.selectExpr(
        key, "position + 1 AS position", "state AS previous"
    )
    changes = (
        numbered_df.join(previous_df, join_keys, "left")
        .filter("NOT state <=> previous")
        .select(*snapshots.columns)
    )
    versions = add_row_numbers(changes, order_by, "position")
    next_versions = versions.selectExpr(
        key, "position - 1 AS position", "valid_from AS valid_to"
    )
    # Safe to broadcast: one row per hot key, bounded by MAX_HOT_KEYS.
    offsets = F.broadcast(
        versions.groupBy(key).agg(F.expr("min(position) - 1 AS earlier"))
    )
    return (
        versions.join(next_versions, join_keys, "left")
        .join(offsets, key)
        .selectExpr(*snapshots.columns, "position - earlier AS version", "valid_to")
    )
