"""Intermediate tables written to the cluster's shared storage, so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_in_parallel, settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's checkpoint directory.

    The directory must be configured unless the session runs in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tallyhouse-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, computing it once and truncating its lineage.

    Unlike a checkpoint, the result has accurate size statistics for join planning and supports column pruning.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_large(rows: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy DataFrame and clean up its shuffle files after the write.

    This bounds a job's shuffle disk usage by its largest step instead of the sum of all steps.
    """
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in parallel."""
    return run_in_parallel(dfs[0].sparkSession, materialize, dfs)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and, in the same pass, count the rows matching ``condition`` (all rows by default)."""
    observation = Observation()
    count = F.count("*") if condition is None else F.count_if(condition)
    return (
        materialize(rows.observe(observation, count.alias("rows"))),
        observation.get["rows"],
    )
