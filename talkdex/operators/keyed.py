"""Per-key DataFrame operations that are robust to data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from talkdex.session import task_count

BROADCAST_LIMIT_BYTES = 64 << 20
_BROADCAST_ROW_OVERHEAD_BYTES = 48
# Maximum size of the broadcast bitmap in 64-bit words. Ten million keys give 7% false positives.
_BITMAP_WORDS = 1 << 21

Transform = Callable[[DataFrame], DataFrame]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with partial aggregation before the shuffle."""
    return _select_row_per_key(
        rows, key, min_by(_non_key_struct(rows, key), struct(*order_by))
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, with partial aggregation before the shuffle."""
    return _select_row_per_key(
        rows, key, max_by(_non_key_struct(rows, key), struct(*order_by))
    )


def _non_key_struct(rows: DataFrame, key: Sequence[str]) -> Column:
    return struct(*(name for name in rows.columns if name not in key))


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], agg_expr: Column
) -> DataFrame:
    return rows.groupBy(*key).agg(agg_expr.alias("picked")).select(*key, "picked.*")


def top_per_key(
    rows: DataFrame, key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with ``rank``. Each task shuffles only its local top k."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def fits_broadcast(rows: DataFrame, row_bytes: Column) -> bool:
    """Run a job to check whether ``rows``, at ``row_bytes`` each, fit the broadcast limit."""
    total_bytes = rows.agg(F.sum(row_bytes + _BROADCAST_ROW_OVERHEAD_BYTES)).first()[0]
    return (total_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Hint a broadcast join if ``rows`` fit the broadcast limit, otherwise a sort-merge join."""
    return rows.hint("broadcast" if fits_broadcast(rows, lit(row_bytes)) else "merge")


def prefilter_by_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter to ``wanted`` keys without shuffling ``table``. Large key sets allow false positives."""
    prefilter, _ = _build_filter_steps(wanted, key)
    return prefilter(table)


def make_key_filter(
    wanted: DataFrame, key: str, project: Transform = lambda rows: rows
) -> Transform:
    """Return a transform that keeps exactly the rows whose key is in ``wanted``.

    No shuffle is needed if the keys can be broadcast. Otherwise only rows that pass the bitmap
    prefilter are shuffled, after ``project`` has reduced them to the required data.
    """
    prefilter, exact_filter = _build_filter_steps(wanted, key)
    return lambda table: exact_filter(project(prefilter(table)))


def keep_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter a wide ``table`` to the keys in ``wanted`` using ``make_key_filter``."""
    return table.transform(make_key_filter(wanted, key))


def anti_join(table: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join a large ``table`` against ``excluded`` on all columns of ``excluded``.

    No shuffle is needed if ``excluded`` can be broadcast. Otherwise only rows that pass a bitmap
    prefilter on ``key`` are shuffled.
    """
    if fits_broadcast(excluded, octet_length(key)):
        return table.join(broadcast(excluded), excluded.columns, "left_anti")
    bitmap, is_set = _build_key_bitmap(excluded, key)
    candidates, unmatched = (
        table.join(bitmap, is_set, how) for how in ("left_semi", "left_anti")
    )
    return candidates.join(
        excluded.hint("merge"), excluded.columns, "left_anti"
    ).unionByName(unmatched)


def _build_filter_steps(wanted: DataFrame, key: str) -> tuple[Transform, Transform]:
    """Return the prefilter and exact filter transforms for the keys in ``wanted``.

    Key sets too large to broadcast are hashed into a fixed-size bitmap, one bit per key.
    """
    keys = wanted.select(key)
    if fits_broadcast(keys, octet_length(key)):
        return (
            lambda table: table.join(broadcast(keys), key, "left_semi"),
            lambda table: table,
        )
    bitmap, is_set = _build_key_bitmap(keys, key)
    return (
        lambda table: table.join(bitmap, is_set, "left_semi"),
        lambda table: table.join(keys.hint("merge"), key, "left_semi"),
    )


def _build_key_bitmap(keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of ``keys`` and a join condition that tests a row's bit."""
    word_index = pmod(xxhash64(key), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash(key), lit(64))
    )
    bitmap = keys.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    is_set = (word_index == col("sieve_word")) & (
        col("sieve_bits").bitwiseAND(bit_mask) != 0
    )
    return broadcast(bitmap), is_set


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: str,
    rows_per_task: int = 250_000,
    bulky: bool = False,
) -> DataFrame:
    """Left-join ``rows`` to ``table``, salting the hot keys in ``rows`` to reduce skew.

    Keys with more than ``rows_per_task`` rows are salted by ``spread_by``, and the matching
    ``table`` rows are replicated once per salt. ``rows`` is evaluated twice, first to count its
    keys. Set ``bulky`` if ``table`` contains large payloads: its on-disk size is a poor estimate
    of its in-memory size, so it must never be broadcast.
    """
    hot_keys = _find_hot_keys(rows, key, rows_per_task)
    join_keys = list(key)
    if hot_keys is not None:
        join_keys.append("salt")
        n_salts = coalesce("salts", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.withColumn("key_hash", xxhash64(*key)).join(
                hot_keys, "key_hash", "left"
            )
            return joined.withColumn("salt", salt).drop("key_hash", "salts")

        rows = add_salt(rows, pmod(F.hash(spread_by), n_salts))
        table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return rows.join(table.hint("merge") if bulky else table, join_keys, "left").drop(
        "salt"
    )


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys.

    The number of keys is capped at the task count to bound the broadcast size. Any less frequent
    key accounts for less than one task's share of the rows.
    """
    n_tasks = task_count(rows.sparkSession)
    counts = rows.groupBy(xxhash64(*key)).count().filter(col("count") > rows_per_task)
    hot_keys = [
        (key_hash, min(n_tasks, count // rows_per_task + 1))
        for key_hash, count in counts.orderBy(desc("count")).take(n_tasks)
    ]
    if not hot_keys:
        return None
    return broadcast(
        rows.sparkSession.createDataFrame(hot_keys, "key_hash BIGINT, salts INT")
    )
