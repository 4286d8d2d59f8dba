"""Tests for sharding against the published jump consistent hash algorithm."""

import random
from collections import Counter
from itertools import batched
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import (
    assign_shards,
    jump_hash,
    shard_for_key,
    write_shards,
)
from tallyhouse.session import settings
from tests.llm.support import make_edge_case_rows, table


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(2)
    shard_counts = (1, 2, 24, 25, 100_000)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    actual = spark.createDataFrame(keys, "long").select(
        "value", *(jump_hash(F.col("value"), n) for n in shard_counts)
    )
    assert all(
        list(shards) == [jump_consistent_hash(key, n) for n in shard_counts]
        for key, *shards in actual.collect()
    )


def test_adding_a_shard_moves_only_its_share_of_keys(spark):
    rows = (
        spark.range(20_000)
        .select(shard_for_key(F.col("id"), 24), shard_for_key(F.col("id"), 25))
        .collect()
    )
    moved = [after for before, after in rows if before != after]
    assert set(moved) == {24} and 700 < len(moved) < 900


def test_slots_are_contiguous_and_written_in_order(spark, tmp_path):
    rows = (
        make_edge_case_rows() + [(n, "text") for n in range(200)] + [(7, "hot")] * 100
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned = assign_shards(table(spark, rows), 3)
        write_shards(assigned, str(tmp_path / "shards"))
    actual = assigned.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[:2] for row in rows
    )
    assert (
        len({row.shard for row in actual if row.doc_id == 7}) == 1
        and actual[0].row_id == "theirs"
    )
    for shard, size in Counter(row.shard for row in actual).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_duplicates_are_spread_out_and_order_is_independent_of_partitioning(spark):
    duplicated = spark.range(2_000).selectExpr("id % 1000 AS doc_id")
    actual, repartitioned = (
        sorted(assign_shards(df, 1).collect())
        for df in (duplicated, duplicated.repartition(3))
    )
    gaps = [second.slot - first.slot for first, second in batched(actual, 2)]
    # The expected distance between two random slots out of 2,000 is a third of the range.
    assert actual == repartitioned and mean(gaps) == pytest.approx(2_000 / 3, rel=0.1)


def test_empty_input_returns_empty_output(spark):
    assert assign_shards(table(spark, [])).isEmpty()
