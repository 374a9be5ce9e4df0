"""Compact shuffling of small per-word records, at a few bytes per record.

One Spark row per shingle would shuffle several times the corpus size. Instead, each task packs its
records into one binary row per hash bucket, and Spark groups the packed rows by bucket.

A terabyte-scale corpus has so many buckets that each packed row would hold a single record. In that
case the shuffle has two stages: records first go to an intermediate task for their bucket range,
which repacks them by destination bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from talkdex.llm.arrays import find_runs
from talkdex.llm.batches import Columns, make_batch_builder
from talkdex.session import task_count

PACKED_RECORDS_SCHEMA = "bucket INT, n_records INT, records BINARY"
RECORDS_PER_BUCKET = 2_000_000
PARCELS_PER_SLICE = 4_096


def bucket_count(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count that uses every core and fits each bucket in one task's memory."""
    return max(task_count(spark), n_records // RECORDS_PER_BUCKET + 1)


def pack_records(
    dtype: np.dtype, hashes: np.ndarray, n_buckets: int, **fields: np.ndarray
) -> Columns:
    """Pack records with the given ``fields`` into binary rows, bucketed by hash range."""
    buckets = (hashes >> 32) * n_buckets >> 32
    group_size = _buckets_per_group(n_buckets)
    if group_size == 1:
        return _packed(buckets, dtype, fields)
    intermediate_buckets = (
        buckets - buckets % group_size + TaskContext.get().partitionId() % group_size
    )
    return _packed(
        intermediate_buckets, _with_bucket_field(dtype), fields | {"bucket": buckets}
    )


def map_buckets(
    packed_df: DataFrame,
    n_buckets: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bucket's records, one task per bucket. Record order is undefined."""

    def repack(intermediate_bucket: pa.Table) -> Columns:
        records = _unpack_records(intermediate_bucket, _with_bucket_field(dtype))
        return _packed(records["bucket"], dtype, records)

    if _buckets_per_group(n_buckets) > 1:
        packed_df = _apply_per_bucket(
            packed_df, n_buckets, repack, PACKED_RECORDS_SCHEMA
        )
    return _apply_per_bucket(
        packed_df,
        n_buckets,
        lambda bucket: func(_unpack_records(bucket, dtype)),
        schema,
    )


def _buckets_per_group(n_buckets: int) -> int:
    return -(-n_buckets // PARCELS_PER_SLICE)


def _with_bucket_field(dtype: np.dtype) -> np.dtype:
    return np.dtype([*dtype.descr, ("bucket", "<u4")])


def _apply_per_bucket(
    packed_df: DataFrame,
    n_buckets: int,
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    build_batch = make_batch_builder(schema)

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(bucket))])

    return (
        packed_df.repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def _packed(buckets: np.ndarray, dtype: np.dtype, fields: dict | np.ndarray) -> Columns:
    """Compress each bucket's records, transposed into byte planes for a better compression ratio."""
    order = buckets.astype(np.min_scalar_type(buckets.max(initial=0))).argsort(
        kind="stable"
    )
    records = np.empty(len(order), dtype)
    for name in dtype.names:
        records[name] = fields[name][order]
    raw = records.view(np.uint8).reshape(-1, dtype.itemsize)
    starts, lengths = find_runs(buckets[order])
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(raw[start : start + length].T.tobytes(), asbytes=True)
        for start, length in zip(starts, lengths)
    ]
    return buckets[order[starts]], lengths, payloads


def _unpack_records(packed_rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    lengths = packed_rows["n_records"].to_pylist()
    raw = np.empty((sum(lengths), dtype.itemsize), np.uint8)
    codec, start = pa.Codec("zstd"), 0
    for length, payload in zip(lengths, packed_rows["records"]):
        byte_planes = codec.decompress(payload.as_buffer(), length * dtype.itemsize)
        raw[start : start + length] = (
            np.frombuffer(byte_planes, np.uint8).reshape(-1, length).T
        )
        start += length
    return raw.reshape(-1).view(dtype)
