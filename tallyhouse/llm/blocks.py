"""Shuffle billions of small integers as packed blocks rather than individual rows, as Spark's ALS does with ratings.

Documents are hash-partitioned into shards of bounded size (``Parcels``), and keys are hashed into the same number of
buckets. Data sent from one to another is a single row with a destination ``address`` and compressed arrays, and
Spark groups these rows by address. A shard sends each of its keys once, so a hot key costs at most one row per
shard. Responses come back in request order, so they do not need to repeat the keys.

As the corpus grows, each shard has fewer keys per bucket. Blocks too small to benefit from compression are left
uncompressed and are split and concatenated in bulk, so the worst case is an ordinary shuffle with one row per key.

Every step is a pure, order-independent function of the rows in its group, so Spark can safely retry any lost task.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    from_byte_buffers,
    lengths_to_offsets,
    is_run_start,
    to_byte_buffers,
)
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.skew import get_shuffle_partitions

BLOCK_BYTES = 8 * 2**20

_ROW_BYTES = 64
_PACKED_ROWS = 64
_BLOCK_SCHEMA = (
    "address int, sender int, topic string, rows int, payload binary, amount long"
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "address": "int32",
        "sender": "int32",
        "topic": "string",
        "rows": "int32",
        "payload": "binary",
        "amount": "int64",
    }
)

# Each row holds either arrays for an address or a partial ``amount`` that ``totals`` sums per topic.
Blocks = pa.Table


class BlockGroup:
    """The blocks received at one address, with methods to read them and emit new blocks."""

    def __init__(
        self, address: int, blocks: Blocks = _BLOCK_ARROW_SCHEMA.empty_table()
    ) -> None:
        self.address = address
        self._received = blocks.sort_by("sender")

    def read(self, topic: str, num_columns: int) -> list[np.ndarray]:
        """Return a topic's ``num_columns`` arrays, either as saved by ``keep`` or concatenated across senders."""
        blocks = self._about(topic)
        if blocks["rows"].null_count:
            return _unpack(blocks["payload"][0].as_py())
        rows = blocks["rows"].to_numpy()
        offsets = lengths_to_offsets(rows)
        is_raw = rows < _PACKED_ROWS
        columns = np.empty((num_columns, offsets[-1]), np.int64)
        for i in np.flatnonzero(~is_raw):
            columns[:, offsets[i] : offsets[i + 1]] = _unpack(
                blocks["payload"][i].as_py()
            )
        if is_raw.any():
            raw_values = to_byte_buffers(blocks["payload"].filter(is_raw))[0].view(
                np.int64
            )
            columns[:, np.repeat(is_raw, rows)] = raw_values.reshape(-1, num_columns).T
        return list(columns)

    def keep(self, topic: str, *arrays: np.ndarray) -> Blocks:
        """Pack arrays into a block for a later step at this address. The arrays may differ in length."""
        return self._blocks(topic, [self.address], payload=[_pack(arrays)])

    def keep_all_but(self, *topics: str) -> Blocks:
        """Pass through the received blocks unchanged, excluding the given topics."""
        return self._received.filter(
            pc.invert(pc.is_in(self._received["topic"], pa.array(topics)))
        ).cast(_BLOCK_ARROW_SCHEMA)

    def count(self, topic: str, amount: int) -> Blocks:
        """Emit this address's partial count for a topic."""
        return self._blocks(topic, [self.address], amount=[int(amount)])

    def send(
        self, topic: str, addresses: np.ndarray, *columns: np.ndarray
    ) -> Iterator[Blocks]:
        """Send each row of the columns to its destination address."""
        order = _argsort_addresses(addresses)
        run_starts = np.flatnonzero(is_run_start(addresses[order]))
        rows = np.diff(run_starts, append=len(order))
        return self._cut(
            topic,
            addresses[order[run_starts]],
            rows,
            [column[order] for column in columns],
        )

    def answer(self, topic: str, *columns: np.ndarray) -> Iterator[Blocks]:
        """Send one response row back to the sender of each row of ``read(topic)``."""
        requests = self._about(topic)
        return self._cut(
            topic, requests["sender"].to_numpy(), requests["rows"].to_numpy(), columns
        )

    def answers(
        self, topic: str, addresses: np.ndarray, num_columns: int
    ) -> list[np.ndarray]:
        """Return the responses to ``send(topic, addresses, ...)`` in the original row order."""
        inverse_order = np.empty(len(addresses), np.int64)
        inverse_order[_argsort_addresses(addresses)] = np.arange(len(addresses))
        return [column[inverse_order] for column in self.read(topic, num_columns)]

    def _about(self, topic: str) -> Blocks:
        return self._received.filter(pc.equal(self._received["topic"], topic))

    def _cut(
        self, topic: str, addresses: np.ndarray, rows: np.ndarray, columns: Sequence
    ) -> Iterator[Blocks]:
        """Split the columns into one block per address, assigning the next ``rows[i]`` rows to ``addresses[i]``."""
        offsets = lengths_to_offsets(rows)
        is_raw = rows < _PACKED_ROWS
        packed = [
            _pack(column[offsets[i] : offsets[i + 1]] for column in columns)
            for i in np.flatnonzero(~is_raw)
        ]
        yield self._blocks(
            topic, addresses[~is_raw], rows=rows[~is_raw], payload=packed
        )
        if is_raw.any():
            row_mask = np.repeat(is_raw, rows)
            raw_values = np.column_stack(
                [column[row_mask].astype(np.int64) for column in columns]
            )
            payloads = from_byte_buffers(
                raw_values, lengths_to_offsets(rows[is_raw]) * raw_values[0].nbytes
            )
            yield self._blocks(
                topic, addresses[is_raw], rows=rows[is_raw], payload=payloads
            )

    def _blocks(
        self, topic: str, addresses: Sequence[int], **fields: Sequence
    ) -> Blocks:
        count = len(addresses)
        metadata = {
            "address": addresses,
            "sender": np.full(count, self.address),
            "topic": pa.repeat(topic, count),
        }
        return pa.table(
            dict.fromkeys(_BLOCK_ARROW_SCHEMA.names, pa.nulls(count))
            | metadata
            | fields
        ).cast(_BLOCK_ARROW_SCHEMA)


@dataclass(frozen=True)
class Parcels:
    """Documents hash-partitioned into ``count`` shards. Duplicates collapse into one row with a ``copies`` count."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, documents: DataFrame, parcel_bytes: int = BLOCK_BYTES) -> "Parcels":
        """Assign documents to shards of about ``parcel_bytes``. Requires ``doc_id`` and non-null ``text``."""
        stats_by_id = documents.groupBy("doc_id").agg(
            F.count("*").alias("rows"),
            F.sum(F.octet_length("text").cast("long") + _ROW_BYTES).alias("bytes"),
        )
        max_rows_per_id, total_bytes = stats_by_id.agg(
            F.max("rows"), F.sum("bytes")
        ).first()
        num_shards = max(1, math.ceil((total_bytes or 0) / parcel_bytes))
        if (max_rows_per_id or 0) > 1:
            deduped = documents.groupBy(documents.columns).agg(
                F.count("*").alias("copies")
            )
        else:
            deduped = documents.withColumn("copies", F.lit(1).cast("long"))
        sharded = deduped.withColumn(
            "address",
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards)).cast("int"),
        )
        return cls(sharded, num_shards)

    def send(
        self,
        func: Callable[[pa.Table, BlockGroup], Iterable[Blocks]],
        *blocks: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each shard and the blocks addressed to it, and return the emitted blocks."""
        return self.apply(
            lambda shard, group: _concat_blocks(func(shard, group)),
            _BLOCK_SCHEMA,
            *blocks
        )

    def apply(
        self,
        func: Callable[[pa.Table, BlockGroup], pa.Table],
        schema: str,
        *blocks: DataFrame
    ) -> DataFrame:
        """Like ``send``, but return rows with the given schema. All steps in a query reuse one shuffle of the texts."""

        def apply_grouped(key, shard):
            return func(shard, BlockGroup(key[0].as_py()))

        def apply_cogrouped(key, shard, received):
            return func(shard, BlockGroup(key[0].as_py(), received))

        if not blocks:
            return _group_by_address(self.rows).applyInArrow(apply_grouped, schema)
        return (
            _group_by_address(self.rows)
            .cogroup(_group_by_address(*blocks))
            .applyInArrow(apply_cogrouped, schema)
        )


def expand_duplicates(results: DataFrame) -> DataFrame:
    """Restore duplicates by repeating each result row ``copies`` times."""
    return results.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def map_block_groups(
    func: Callable[[BlockGroup], Iterable[Blocks]], *blocks: DataFrame
) -> DataFrame:
    """Group blocks by address, apply ``func`` to each group, and return the emitted blocks."""
    return finish(lambda group: _concat_blocks(func(group)), _BLOCK_SCHEMA, *blocks)


def finish(
    func: Callable[[BlockGroup], pa.Table], schema: str, *blocks: DataFrame
) -> DataFrame:
    """Group blocks by address, apply ``func`` to each group, and return the resulting rows."""

    def apply_grouped(key, received):
        return func(BlockGroup(key[0].as_py(), received))

    return _group_by_address(*blocks).applyInArrow(apply_grouped, schema)


def map_blocks(
    func: Callable[[BlockGroup], Iterable[Blocks]], blocks: DataFrame
) -> DataFrame:
    """Like ``map_block_groups``, but without a shuffle. Requires one block per address."""

    def map_batches(batches):
        for batch in batches:
            for i, address in enumerate(batch["address"].to_pylist()):
                yield from _concat_blocks(
                    func(BlockGroup(address, pa.table(batch.slice(i, 1))))
                ).to_batches()

    return blocks.mapInArrow(map_batches, _BLOCK_SCHEMA)


def filter_by_topic(blocks: DataFrame, topic: str) -> DataFrame:
    """Return the blocks for the given topic."""
    return blocks.filter(F.col("topic") == topic)


def totals(blocks: DataFrame) -> dict[str, int]:
    """Sum ``amount`` per topic. Topics without any amounts default to 0."""
    return defaultdict(
        int,
        blocks.filter("amount IS NOT NULL").groupBy("topic").sum("amount").collect(),
    )


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to its bucket address."""
    return hashes % np.uint64(num_buckets)


def _group_by_address(*dfs: DataFrame) -> GroupedData:
    """Group by address, assigning addresses to partitions round-robin. Hashing so few keys would cause skew."""
    combined = union_all(dfs)
    return combined.repartitionById(
        get_shuffle_partitions(combined), "address"
    ).groupBy("address")


def _argsort_addresses(addresses: np.ndarray) -> np.ndarray:
    # Downcast first, since NumPy sorts narrow integer types in linear time.
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def _concat_blocks(blocks: Iterable[Blocks]) -> Blocks:
    return pa.concat_tables(
        [_BLOCK_ARROW_SCHEMA.empty_table(), *blocks]
    ).combine_chunks()


def _pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays as a length header plus compressed byte planes, a layout that compresses small integers well."""
    arrays = [
        np.ascontiguousarray(array).astype(np.int64, copy=False) for array in arrays
    ]
    byte_planes = b"".join(
        array.view(np.uint8).reshape(-1, 8).T.copy() for array in arrays
    )
    return np.array(
        [len(arrays), *map(len, arrays)], np.int32
    ).tobytes() + zstandard.compress(byte_planes, 1)


def _read_payload_lengths(payload: bytes) -> np.ndarray:
    return np.frombuffer(
        payload, np.int32, np.frombuffer(payload, np.int32, 1)[0], 4
    ).astype(np.int64)


def _unpack(payload: bytes) -> list[np.ndarray]:
    lengths = _read_payload_lengths(payload)
    byte_planes = np.frombuffer(
        zstandard.decompress(payload[4 + 4 * len(lengths) :]), np.uint8
    )
    segments = np.split(byte_planes, 8 * lengths_to_offsets(lengths)[1:-1])
    return [
        segment.reshape(8, length).T.copy().view(np.int64).ravel()
        for segment, length in zip(segments, lengths)
    ]
