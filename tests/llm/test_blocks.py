"""Tests that block requests and responses round-trip exactly for any block size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyhouse.llm import blocks
from tallyhouse.llm.blocks import BlockGroup, hash_to_bucket


def simulate_shuffle(tables: list[pa.Table], address: int) -> BlockGroup:
    """Return the blocks a shuffle would deliver to one address, out of send order."""
    rows = pa.concat_tables(reversed(tables))
    return BlockGroup(address, rows.filter(pc.equal(rows["address"], address)))


@pytest.mark.parametrize("buckets", [1, 16, 200])
def test_responses_are_routed_back_to_each_sender(buckets):
    rng = np.random.default_rng(buckets)
    keys_by_sender = [
        rng.integers(0, 2**64, size, np.uint64)
        for size in (1_000, 0, 1, 63, 64, 5_000, 3)
    ]
    requests, responses = [], []
    for sender, keys in enumerate(keys_by_sender):
        requests += BlockGroup(sender).send(
            "keys", hash_to_bucket(keys, buckets), keys, np.arange(len(keys))
        )
    for bucket in range(buckets):
        group = simulate_shuffle(requests, bucket)
        keys, positions = group.read("keys", 2)
        responses += group.answer("keys", ~keys, positions, keys < 0)
    for sender, keys in enumerate(keys_by_sender):
        actual = simulate_shuffle(responses, sender).answers(
            "keys", hash_to_bucket(keys, buckets), 3
        )
        assert np.array_equal(
            actual, [~keys.view(np.int64), np.arange(len(keys)), keys >= 2**63]
        )


def test_small_blocks_skip_per_block_serialization(monkeypatch):
    monkeypatch.setattr(blocks, "_pack", None)
    monkeypatch.setattr(blocks, "_unpack", None)
    keys = np.arange(100_000)
    sent = pa.concat_tables(BlockGroup(0).send("keys", keys // 2, keys))
    assert len(sent) == 50_000 and np.array_equal(
        BlockGroup(0, sent).read("keys", 1), [keys]
    )


def test_retained_arrays_can_differ_in_length_and_be_forwarded():
    initial = BlockGroup(3)
    shuffled = simulate_shuffle(
        [
            initial.keep("state", np.arange(5), np.arange(0)),
            initial.keep("spent", np.arange(2)),
        ],
        3,
    )
    forwarded = BlockGroup(3, shuffled.keep_all_but("spent"))
    assert [
        array.tolist()
        for array in forwarded.read("state", 2) + forwarded.read("spent", 1)
    ] == [[0, 1, 2, 3, 4], [], []]
