"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in expressions.

A row's shard depends only on its key and the shard count, with no hash ring or lookup table. Going
from ``n`` to ``n + 1`` shards moves about one row in ``n + 1``, always to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from talkdex.llm.totals import (
    hash_to_fraction,
    assign_range_buckets,
    range_bucket,
    with_total_before,
)
from talkdex.session import task_count

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_BITS_MASK = 0xFFFFFFFF

# A key needs about ln(n) jumps. Even with 2**31 shards, fewer than 1 in 10**50 exceed this limit.
_MAX_JUMPS = 128

# Range buckets with at most this many rows are never worth splitting.
SMALL_SECTION_ROWS = 100_000


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit ``key``, matching other implementations."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        jump_factor = 2.0**31 / (shiftright(state["high"], 1) + 1)
        next_shard = floor((state["shard"] + 1) * jump_factor)
        new_state = _next_state(state["high"], state["low"], next_shard)
        return when(next_shard < n_shards, new_state).otherwise(state)

    initial_state = _next_state(
        shiftrightunsigned(key, 32),
        key.bitwiseAND(_LOW_32_BITS_MASK),
        lit(0).cast("long"),
    )
    iterations = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(iterations, initial_state, jump)["shard"].cast("int")


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), n_shards)


def assign_shards(rows: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Slots are ordered by key hash, which gives each shard a deterministic pseudorandom order, and
    no task holds a whole shard. Rows with equal or null keys share a shard and get consecutive
    slots, ordered by their content; skewed keys are numbered across several tasks. Existing
    ``shard`` and ``slot`` columns are replaced, others are preserved, and empty input stays empty.
    """
    key_hash = xxhash64(key)
    bucketed = rows.drop("shard", "slot").select(
        struct("*").alias("row"),
        coalesce(shard_for_key(key, n_shards), lit(0)).alias("shard"),
        range_bucket(rows.sparkSession, hash_to_fraction(key_hash)),
        key_hash.alias("key_hash"),
    )
    order_by = ["key_hash", xxhash64(col("row").cast("string"))]
    if _has_skewed_range(bucketed):
        bucketed = assign_range_buckets(bucketed, ["shard", *order_by])
    numbered = with_total_before(bucketed, ["shard"], order_by, lit(1))
    return numbered.select("row.*", "shard", col("before").alias("slot"))


def write_shards(
    rows: DataFrame, path: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with consecutive slots in each file."""
    sharded = assign_shards(rows, n_shards, key).repartitionByRange("shard", "slot")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _has_skewed_range(bucketed: DataFrame) -> bool:
    """Check for a skewed hash range, which only duplicate keys cause. Reads only the keys."""
    max_rows, total_rows = (
        bucketed.groupBy("section").count().agg(F.max("count"), F.sum("count")).first()
    )
    rows_per_task = (total_rows or 0) / task_count(bucketed.sparkSession)
    return (max_rows or 0) > max(SMALL_SECTION_ROWS, 2 * rows_per_task)


def _next_state(high: Column, low: Column, shard: Column) -> Column:
    """Advance the generator in 32-bit halves, since Spark longs raise an error on overflow."""
    multiplier_high = (_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = _MULTIPLIER - (multiplier_high << 32)
    low_sum = low * multiplier_low + 1
    high_sum = (
        shiftright(low_sum, 32)
        + (high * multiplier_low).bitwiseAND(_LOW_32_BITS_MASK)
        + low * multiplier_high
    )
    return struct(
        high_sum.bitwiseAND(_LOW_32_BITS_MASK).alias("high"),
        low_sum.bitwiseAND(_LOW_32_BITS_MASK).alias("low"),
        shard.alias("shard"),
    )
