"""Common setup for streaming jobs: output folder, checkpoint location and trigger."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.session import settings
from tallyhouse.storage.order_ranges import OrderRanges

log = logging.getLogger(__name__)

# RocksDB keeps state on local disk instead of the heap. Changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """Base class for streaming jobs that store their output and checkpoints under ``folder`` on shared storage.

    Restarting a job on the same folder resumes it with exactly-once semantics, regardless of where it stopped.
    ``every`` sets a processing-time trigger, such as ``"1 minute"``. Without it, the job processes the available
    data and stops.

    ``state_partitions`` is fixed when the job first starts, and each state partition writes files in every batch.
    It defaults to the session's shuffle partitions; about one per core is usually better. ``ranges`` partitions
    the job's per-order tables and is also fixed at the first start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        every: str | None = None,
        state_partitions: int | None = None,
        ranges: OrderRanges = OrderRanges(),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._ranges = ranges
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )

    def _start(self, writer: DataStreamWriter, checkpoint_name: str) -> StreamingQuery:
        # A query copies the session configuration when it starts.
        with settings(self._spark, _STATE_STORE_SETTINGS | self._settings):
            return writer.trigger(**self._trigger).start(
                checkpointLocation=f"{self._folder}/progress/{checkpoint_name}"
            )


def await_termination(
    queries: Sequence[StreamingQuery], poll_seconds: int = 10
) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest and propagate the exception."""
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(poll_seconds):
                active_queries.append(query)
                continue
            state_operators = (
                operator
                for progress in query.recentProgress
                for operator in progress.stateOperators
            )
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark for operator in state_operators
            ):
                log.warning(
                    "%d rows came too late to be paired; consider allowing more disorder",
                    dropped_count,
                )
    finally:
        for query in active_queries:
            query.stop()
