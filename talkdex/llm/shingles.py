"""Count word shingles across the corpus to find those each document shares with others.

Most shingles occur in only one document and cannot contribute to any intersection. Counting them
once up front prunes most documents, leaving those that share enough to be similar to another.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, log2

from talkdex.llm.arrays import (
    to_list_array,
    find,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    mix64,
)
from talkdex.llm.batches import Columns, map_slices
from talkdex.llm.columns import WORD_PATTERN, doc_id, sanitized_text
from talkdex.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    bucket_count,
    map_buckets,
    pack_records,
)
from talkdex.llm.words import WordSpans
from talkdex.session import checkpoint_to_parquet

# A token is a shingle hash with its frequency level in the high bits, so tokens sort rarest first.
_HASH_BITS = 56
_HASH_MASK = (1 << _HASH_BITS) - 1
_HOT_LEVEL = 64

# Hot shingles (the most frequent within slices) are salted across all buckets to avoid skew.
# This affects only partitioning and ordering, never whether a shingle is processed.
_HOT_SLICE_THRESHOLD = 8
_MAX_HOT_SHINGLES = 1_000_000

# A set's size is encoded as an extra record whose token is the negated size, so it sorts first. The
# variant distinguishes the sets of different texts that have the same id.
_RECORD_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i4"), ("token", "<i8")])


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in order, and the count per text.

    ASCII letters are lower-cased. A text under ``width`` words is one shingle, or none if blank.
    """
    words = WordSpans(pc.ascii_lower(texts))
    rows, _, hashes = words.windows(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    lengths = words.counts[short_rows]
    word_indices = concat_ranges(words.firsts[short_rows], lengths)
    word_hashes = words.hash_bytes(words.starts[word_indices], words.ends[word_indices])
    word_hashes = mix64(word_hashes ^ mix64(concat_ranges(1, lengths)))
    short_hashes = np.add.reduceat(word_hashes, lengths_to_offsets(lengths)[:-1])
    insert_at = rows.searchsorted(short_rows)
    rows = np.insert(rows, insert_at, short_rows)
    hashes = np.insert(hashes, insert_at, short_hashes)
    hashes = hashes.view(np.int64) & _HASH_MASK
    for start, length in zip(*find_runs(rows)):
        hashes[start : start + length].sort()
    distinct, _ = find_runs(rows, hashes)
    return hashes[distinct], np.bincount(rows[distinct], minlength=len(texts))


def count_shingles(
    docs: DataFrame, width: int, min_overlap: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``doc_id`` and ``n_shingles``, and the candidate shingle sets.

    A set is a candidate if the fraction of its shingles that are shared is at least ``min_overlap``.
    It includes its shared ``tokens``, rarest first, and an ``anchor`` that similar sets tend to have
    in common: the first token of the highest frequency level reached by that fraction of the set.
    """
    texts = docs.select(doc_id(), sanitized_text())
    shingle_stats = checkpoint_to_parquet(
        _compute_shingle_stats(texts, width), "shingle-census"
    )
    sizes = shingle_stats.filter(col("shingle").isNull()).select(
        "doc_id", col("n").alias("n_shingles")
    )
    duplicate_ids_expr = F.count("doc_id") > count_distinct("doc_id")
    n_records, has_duplicate_ids = sizes.agg(
        F.sum("n_shingles"), duplicate_ids_expr
    ).first()
    n_buckets = bucket_count(docs.sparkSession, n_records or 0)
    hot_levels = docs.sparkSession.sparkContext.broadcast(
        _collect_hot_levels(shingle_stats)
    )

    def partition_by_shingle(batch: pa.RecordBatch) -> Columns:
        hashes, lengths = shingle_sets(batch["text"], width)
        tokens = np.concatenate(
            [-lengths, find(*hot_levels.value, hashes, 0) << _HASH_BITS | hashes]
        )
        rows = np.concatenate([np.arange(len(batch)), segment_ids(lengths)])
        ids = batch["doc_id"].to_numpy()[rows]
        variants = batch["variant"].to_numpy()[rows]
        bucket_keys = (tokens << 64 - _HASH_BITS).view(np.uint64)
        salted_indices = np.flatnonzero(tokens >> _HASH_BITS)
        bucket_keys[salted_indices] = mix64(
            tokens[salted_indices] ^ ids[salted_indices]
        )
        return pack_records(
            _RECORD_DTYPE,
            bucket_keys,
            n_buckets,
            doc_id=ids,
            variant=variants,
            token=tokens,
        )

    def partition_shared_by_doc(records: np.ndarray) -> Columns:
        order = records["token"].argsort()
        _, lengths = find_runs(records["token"][order])
        counts = np.empty(len(records), np.int64)
        counts[order] = np.repeat(lengths, lengths)
        is_unsalted = records["token"] >> _HASH_BITS == 0
        keep_mask = (counts > 1) | ~is_unsalted
        records = records[keep_mask]
        records["token"] |= (
            _frequency_level(counts[keep_mask]) * is_unsalted[keep_mask] << _HASH_BITS
        )
        fields = {name: records[name] for name in _RECORD_DTYPE.names}
        return pack_records(
            _RECORD_DTYPE, mix64(records["doc_id"]), n_buckets, **fields
        )

    def build_sets(records: np.ndarray) -> Columns:
        records = records[
            np.lexsort([records[name] for name in reversed(_RECORD_DTYPE.names)])
        ]
        records = records[
            find_runs(*(records[name] for name in _RECORD_DTYPE.names))[0]
        ]
        ids, variants, tokens = (records[name] for name in _RECORD_DTYPE.names)
        starts, lengths = find_runs(ids, variants)
        min_shared = -(
            tokens[starts] * min_overlap.numerator // min_overlap.denominator
        )
        starts, lengths, min_shared = (
            array[lengths > min_shared] for array in (starts, lengths, min_shared)
        )
        level_starts, _ = find_runs(tokens >> _HASH_BITS)
        anchors = tokens[
            level_starts[
                level_starts.searchsorted(starts + lengths - min_shared, "right") - 1
            ]
        ]
        shared_tokens = to_list_array(
            tokens[concat_ranges(starts + 1, lengths - 1)], lengths - 1
        )
        return ids[starts], -tokens[starts], anchors, shared_tokens

    valid_texts = texts.filter(
        col("doc_id").isNotNull() & col("text").rlike(WORD_PATTERN)
    )
    valid_texts = valid_texts.withColumn(
        "variant", F.hash("text") if has_duplicate_ids else lit(0)
    )
    shingle_records = map_slices(
        valid_texts, partition_by_shingle, PACKED_RECORDS_SCHEMA
    )
    shared_records = map_buckets(
        shingle_records,
        n_buckets,
        _RECORD_DTYPE,
        partition_shared_by_doc,
        PACKED_RECORDS_SCHEMA,
    )
    schema = "doc_id BIGINT, n_shingles BIGINT, anchor BIGINT, tokens ARRAY<BIGINT>"
    return sizes, checkpoint_to_parquet(
        map_buckets(shared_records, n_buckets, _RECORD_DTYPE, build_sets, schema),
        "shingle-sets",
    )


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return two kinds of rows: per-document set sizes and per-slice counts of frequent shingles."""

    def compute_batch_stats(batch: pa.RecordBatch) -> Columns:
        hashes, sizes = shingle_sets(batch["text"], width)
        hashes.sort()
        starts, counts = find_runs(hashes)
        is_frequent = counts >= _HOT_SLICE_THRESHOLD
        shingles = pa.array(hashes[starts[is_frequent]])
        return (
            pa.concat_arrays([batch["doc_id"], pa.nulls(len(shingles), pa.int64())]),
            pa.concat_arrays([pa.nulls(len(batch), pa.int64()), shingles]),
            np.concatenate([sizes, counts[is_frequent]]),
        )

    return map_slices(
        texts, compute_batch_stats, "doc_id BIGINT, shingle BIGINT, n BIGINT"
    )


def _collect_hot_levels(shingle_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted hashes and frequency levels of up to ``_MAX_HOT_SHINGLES`` hot shingles."""
    totals = (
        shingle_stats.dropna(subset="shingle")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    totals = totals.withColumn("magnitude", floor(log2("n")))
    capacity = _MAX_HOT_SHINGLES
    min_magnitude = math.inf
    for magnitude, count in sorted(
        totals.groupBy("magnitude").count().collect(), reverse=True
    ):
        if (capacity := capacity - count) >= 0:
            min_magnitude = magnitude
    hot_shingles = (
        totals.filter(col("magnitude") >= min_magnitude).toArrow().sort_by("shingle")
    )
    return hot_shingles["shingle"].to_numpy(), _HOT_LEVEL + _frequency_level(
        hot_shingles["n"].to_numpy()
    )


def _frequency_level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(2 * np.log2(counts), _HOT_LEVEL - 1).astype(np.int64)
