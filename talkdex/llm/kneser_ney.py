"""Interpolated modified Kneser-Ney models of byte n-grams (Chen and Goodman, 1998).

Spark counts every n-gram of every text and derives the continuation counts, discounts and
weights; nothing is sampled or pruned. Any number of models, keyed by the long ``model`` column, are
estimated together. They share one lookup table that maps n-gram hashes to discounted probabilities
and context hashes to backoff weights:

    p(byte | context) = discounted(context, byte) + backoff(context) * p(byte | shorter context)

Byte n-grams need no tokenizer, work for any script, and keep the table far smaller than the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
)

from talkdex.llm.arrays import find, find_runs
from talkdex.llm.batches import (
    SLICE_ROWS,
    Columns,
    make_batch_builder,
    map_slices_with_state,
    map_slices,
    iter_slices,
)
from talkdex.llm.words import sliding_uint64_view, flatten_to_bytes
from talkdex.session import checkpoint_to_parquet, task_count

MAX_ORDER = 5
# Each broadcast entry uses 16 bytes in every Python worker.
BROADCAST_ENTRIES = 6_000_000

# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_START_SYMBOL = 0xFF
_UNIFORM_PROBABILITY = 1 / 255
_ROW_BITS = (SLICE_ROWS - 1).bit_length()
_GRAM_BITS = 8 * MAX_ORDER
_MAX_PENDING_COUNTS = 1_000_000
_BLOCK_BYTES = 64 << 20


@dataclass(frozen=True)
class KneserNey:
    """Kneser-Ney language models, stored in ``entries`` as one ``value`` per ``hash``."""

    entries: DataFrame
    order: int

    @classmethod
    def count(cls, texts: DataFrame, order: int) -> KneserNey:
        """Fit one language model per ``model`` key on its ``text``. Neither column may be null."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        counts_by_order = [
            checkpoint_to_parquet(
                _count_ngrams(texts, order).withColumn("n", lit(order)), "ngrams"
            )
        ]
        for n in range(order - 1, 0, -1):
            continuation_counts = (
                counts_by_order[-1]
                .groupBy("model", _suffix(col("gram"), n).alias("gram"))
                .count()
            )
            counts_by_order.append(continuation_counts.withColumn("n", lit(n)))
        counts = checkpoint_to_parquet(
            reduce(DataFrame.unionByName, counts_by_order), "ngrams"
        )
        return cls(
            checkpoint_to_parquet(_build_entries(counts), "language-model"), order
        )

    def score(
        self, texts: DataFrame, broadcast_entries: int = BROADCAST_ENTRIES
    ) -> DataFrame:
        """Compute the negative log2-likelihood (``bits``) of each ``text`` under its ``model``.

        Returns one row per distinct ``key``. Empty texts produce no row.

        Tasks store the lookup table as sorted arrays. It is broadcast if it has at most
        ``broadcast_entries`` entries. Otherwise, texts are hash-partitioned into blocks, and each
        block is joined with the entries it needs. Both strategies give the same scores.
        """
        texts, key_type = (
            texts.select("key", "model", "text"),
            texts.schema["key"].dataType,
        )
        schema = f"key {key_type.simpleString()}, bits DOUBLE"
        can_broadcast = self.entries.count() <= broadcast_entries
        scores = (
            self._by_broadcast(texts, schema)
            if can_broadcast
            else self._by_block(texts, schema)
        )
        return scores.filter("bits > 0").groupBy("key").agg(F.min("bits").alias("bits"))

    def _by_broadcast(self, texts: DataFrame, schema: str) -> DataFrame:
        lookup = texts.sparkSession.sparkContext.broadcast(
            _to_sorted_arrays(self.entries.toArrow())
        )
        order = self.order
        return map_slices(
            texts, lambda batch: _score_batch(batch, lookup.value, order), schema
        )

    def _by_block(self, texts: DataFrame, schema: str) -> DataFrame:
        order = self.order
        build_batch = make_batch_builder(schema)

        def get_required_hashes(batch: pa.RecordBatch) -> Columns:
            hashes = np.unique(
                list(_hashes_by_order(*_extract_ngrams(batch, order)[:2], order))
            )
            return np.full(len(hashes), batch["block"][0].as_py()), hashes

        def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            lookup = _to_sorted_arrays(entries)
            slices = iter_slices(block.to_batches())
            return pa.Table.from_batches(
                [build_batch(_score_batch(batch, lookup, order)) for batch in slices]
            )

        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_blocks = max(task_count(texts.sparkSession), n_bytes // _BLOCK_BYTES + 1)
        blocks = texts.withColumn("block", pmod(F.hash("key"), lit(n_blocks)))
        blocks = blocks.repartitionById(n_blocks, "block")
        required_hashes = map_slices(
            blocks, get_required_hashes, "block INT, hash BIGINT"
        ).distinct()
        entries = required_hashes.join(self.entries, "hash").repartitionById(
            n_blocks, "block"
        )
        return (
            blocks.groupBy("block")
            .cogroup(entries.groupBy("block"))
            .applyInArrow(score_block, schema)
        )


def _to_sorted_arrays(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    entries = entries.sort_by("hash")
    return entries["hash"].to_numpy(), entries["value"].to_numpy()


def _score_batch(
    batch: pa.RecordBatch, lookup: tuple[np.ndarray, np.ndarray], order: int
) -> Columns:
    """Return each row's key and the negative log2-likelihood of its text."""
    models, ngrams, counts, row_indices = _extract_ngrams(batch, order)
    probs = _UNIFORM_PROBABILITY
    for ngram_hashes, context_hashes in _hashes_by_order(models, ngrams, order):
        probs = (
            find(*lookup, ngram_hashes, 0.0)
            + find(*lookup, context_hashes, 1.0) * probs
        )
    return batch["key"], np.bincount(
        row_indices, np.repeat(-np.log2(probs), counts), len(batch)
    )


def _hashes_by_order(
    models: np.ndarray, ngrams: np.ndarray, order: int
) -> Iterator[tuple]:
    """Yield the ``_hash`` values of n-gram suffixes and their contexts, lowest order first."""
    for n in range(1, order + 1):
        suffixes = ngrams & (256**n - 1)
        yield models ^ (_order_tag(n) | suffixes), models ^ (
            _order_tag(-n) | suffixes >> 8
        )


def _extract_ngrams(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, ...]:
    """Return a slice's distinct (model, n-gram) pairs, their counts, and each occurrence's row."""
    data, offsets = flatten_to_bytes(
        batch["text"], before=bytes([_START_SYMBOL]) * (order - 1)
    )
    models, model_indices = np.unique(batch["model"].to_numpy(), return_inverse=True)
    row_tags = model_indices << (_GRAM_BITS + _ROW_BITS) | np.arange(len(batch))
    n_windows = len(data) - order + 1
    keys = (
        sliding_uint64_view(data, ">")[:n_windows] >> np.uint64(64 - 8 * order)
    ).view(np.int64)
    keys <<= _ROW_BITS
    keys |= np.repeat(row_tags, np.diff(offsets))[:n_windows]
    keys = keys[data[order - 1 :] != _START_SYMBOL]
    keys.sort()
    run_starts, counts = find_runs(keys >> _ROW_BITS)
    distinct_keys = keys[run_starts] >> _ROW_BITS
    model_indices = distinct_keys >> _GRAM_BITS & (SLICE_ROWS - 1)
    ngrams = distinct_keys & (256**order - 1)
    return models[model_indices], ngrams, counts, keys & (SLICE_ROWS - 1)


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count occurrences per ``model`` and ``gram``, pre-aggregating in tasks before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["model", "gram"], use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in slices:
            pending.append(
                pa.table(_extract_ngrams(batch, order)[:3], ["model", "gram", "count"])
            )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from (
                    chunk.columns for chunk in merge_counts(pending).to_batches()
                )
                pending = []
        if pending:
            yield from (chunk.columns for chunk in merge_counts(pending).to_batches())

    schema = "model BIGINT, gram BIGINT, count BIGINT"
    partial_counts = map_slices_with_state(
        texts.select("model", "text"), count_partition, schema
    )
    return partial_counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def _build_entries(counts: DataFrame) -> DataFrame:
    """Build the lookup table from the ``count`` per ``model``, ``n`` and ``gram``.

    A context has at most 255 n-grams, which bounds the size of each window partition.
    """
    count = col("count")
    n = col("n")
    context = shiftright("gram", 8)
    discount = col("discounts")[least(count, lit(3)) - 1]
    context_window = Window.partitionBy("model", "n", context)
    context_total = F.sum(count).over(context_window)

    def make_entry(hash_key: Column, mass: Column) -> Column:
        return struct(hash_key.alias("hash"), (mass / context_total).alias("value"))

    weighted = counts.join(
        checkpoint_to_parquet(_estimate_discounts(counts), "discounts"), ["model", "n"]
    ).select(
        make_entry(_hash(n, col("gram")), count - discount).alias("own"),
        make_entry(_hash(-n, context), F.sum(discount).over(context_window)).alias(
            "shared"
        ),
        (col("gram") == F.min("gram").over(context_window)).alias("is_first"),
    )
    entries = when(col("is_first"), array("own", "shared")).otherwise(array("own"))
    return weighted.select(inline(entries))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+, per model and order.

    If the data is too sparse for a valid estimate, the discounts fall back to 0.5, 1 and 1.5.
    """
    count_of_counts = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    base_discount = try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * base_discount * try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    return counts.groupBy("model", "n").agg(
        array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _suffix(ngram: Column, n: int) -> Column:
    return ngram.bitwiseAND(256**n - 1)


def _order_tag(n: int | Column) -> int | Column:
    """Return the high-bit tag for n-grams of order ``n``. Pass ``-n`` to tag their contexts."""
    return n * (1 << _GRAM_BITS)


def _hash(n: int | Column, ngram: Column) -> Column:
    """Build a key that is collision-free within a model and sorts similar n-grams close together."""
    return col("model").bitwiseXOR(ngram.bitwiseOR(_order_tag(n)))
