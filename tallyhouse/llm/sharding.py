"""Shard a corpus by jump consistent hashing.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key's shard depends only on the
key and the shard count. Growing from n to n + 1 shards moves 1/(n + 1) of the rows, all into the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import materialize_records, unpack_records
from tallyhouse.operators.ranking import add_running_total_per_group

# The multiplier of the algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1

# A key makes about ln(num_shards) jumps. The probability of reaching this cap is below 1e-50 for any 32-bit shard count.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard index for a 64-bit key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    def make_state(
        high: Column, low: Column, shard: Column, next_shard: Column
    ) -> Column:
        return F.struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            next_shard.alias("following"),
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        next_shard = F.floor(
            (state["following"] + 1) * (float(2**31) / (F.shiftright(high, 1) + 1))
        )
        return F.when(
            state["following"] < num_shards,
            make_state(high, low, state["following"], next_shard),
        ).otherwise(state)

    zero = F.lit(0).cast("long")
    initial_state = make_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS))), initial_state, jump
    )["shard"].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an id's type moves no rows."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int = 24, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based position in a random ordering of that shard.

    Rows with equal keys, including null, share a shard. Slots are assigned independently per row, so training does
    not see the epochs of a document back to back. Existing ``shard`` and ``slot`` columns are replaced; all others
    pass through unchanged. Empty input produces empty output. Ties are broken by a row hash. Key occurrences and slots
    are numbered one range partition at a time, so no task has to hold a whole key or shard.
    """
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    records = materialize_records(
        df, shard_for_key(F.col(key), num_shards).alias("shard"), key_hash.alias("key")
    )
    tiebreakers = ["content", "row_id"]
    occurrences = add_running_total_per_group(
        records.drop("record"), "key", tiebreakers, "turn", F.lit(1)
    )
    sort_keys = occurrences.select(
        "shard", F.xxhash64("key", "turn").alias("draw"), *tiebreakers
    )
    ranked = add_running_total_per_group(
        sort_keys, "shard", ["draw", *tiebreakers], "number", F.lit(1)
    )
    return unpack_records(
        records.join(ranked.selectExpr("row_id", "number - 1 AS slot"), "row_id"),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory. Reading files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``value * multiplier + 1`` modulo 2**64 in 32-bit halves, because Spark raises on overflow.

    The multiplier's low half is treated as a negative number, which keeps every product within 63 bits.
    """
    mult_high = (_LCG_MULTIPLIER >> 32) + 1
    mult_low = (_LCG_MULTIPLIER & _LOW_32_MASK) - 2**32
    next_low = low * mult_low + 1
    next_high = (
        F.shiftright(next_low, 32)
        + (high * mult_low).bitwiseAND(_LOW_32_MASK)
        + (low * mult_high).bitwiseAND(_LOW_32_MASK)
    )
    return next_high.bitwiseAND(_LOW_32_MASK), next_low.bitwiseAND(_LOW_32_MASK)
