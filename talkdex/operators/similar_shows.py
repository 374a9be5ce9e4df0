"""Find each show's nearest neighbours by cosine similarity of transcript TF-IDF vectors.

Shows are hash-partitioned into blocks, and each pair of blocks is compared once. A task computes
all similarities for a block pair and emits only each show's top k. Total work is quadratic in the
number of shows, but the size of a block pair stays bounded, however many shows share a topic. Each
block is written once and read by the tasks that need it, so vectors are not copied to disk per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from talkdex.operators.advertising import feed_term_scores
from talkdex.operators.keyed import top_per_key
from talkdex.session import checkpoint_to_parquet

N_NEIGHBOURS = 5

# Round similarities so that ties do not depend on floating-point summation order.
_SIMILARITY_DECIMALS = 12
# Dense multiplication is cheaper for terms shared by over this fraction of the compared feed pairs.
_DENSITY_THRESHOLD = 1 / 512
_TERMS_PER_PRODUCT = 1_024
# A task keeps about this many blocks in memory while streaming the same number from the other side.
_BLOCKS_PER_TASK = 16

# Each term has ``counts`` consecutive entries in ``feeds`` and ``weights``. All are NumPy buffers.
_BLOCK_SCHEMA = (
    "number BIGINT, urls ARRAY<STRING>, terms ARRAY<STRING>, "
    "counts BINARY, feeds BINARY, weights BINARY"
)


def find_similar_shows(
    episodes: DataFrame,
    k: int = N_NEIGHBOURS,
    block_feeds: int = 2_048,
    block_weights: int = 500_000,
) -> DataFrame:
    """Return each feed's top ``k`` neighbours as ``rank``, ``similar_feed_url`` and ``similarity``.

    Only feeds that share a positively weighted term are neighbours, so there may be fewer than
    ``k``. Ties are broken by ascending URL. ``block_feeds`` and ``block_weights`` limit the mean
    block size and do not affect the results.
    """
    scores = feed_term_scores(episodes).filter(col("score") > 0)
    n_feeds, n_weights = scores.agg(count_distinct("feed_url"), count("*")).first()
    min_partitions = 2 * math.sqrt(
        episodes.sparkSession.sparkContext.defaultParallelism
    )
    n_blocks = math.ceil(
        max(n_feeds / block_feeds, n_weights / block_weights, min_partitions)
    )
    n_partitions = math.ceil(max(n_blocks / _BLOCKS_PER_TASK, min_partitions))
    block_pairs = _build_block_pairs(
        _build_blocks(scores, n_blocks).coalesce(n_partitions)
    )

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in zip(batch["low"], batch["high"]):
                yield from _top_k_in_block_pair(
                    _VectorBlock(low), _VectorBlock(high), k
                )

    schema = "feed_url STRING, similar_feed_url STRING, similarity DOUBLE"
    similarities = block_pairs.mapInArrow(find_neighbours, schema)
    neighbours = top_per_key(
        similarities, "feed_url", [desc("similarity"), "similar_feed_url"], k
    )
    return neighbours.select("feed_url", "rank", "similar_feed_url", "similarity")


def _build_blocks(scores: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition feeds into blocks and checkpoint them to Parquet, one row per block."""
    block_id = pmod(xxhash64("feed_url"), lit(n_blocks)).cast("int").alias("block")
    is_shared = (col("reaches") > 1).alias("shared")
    block_scores = scores.select(block_id, "feed_url", "term", "score", is_shared)
    return checkpoint_to_parquet(
        block_scores.repartitionById(n_blocks, "block").mapInArrow(
            _pack_block_vectors, _BLOCK_SCHEMA
        ),
        "unit-vectors",
    )


def _pack_block_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """L2-normalize a block's vectors and pack them by term, keeping only terms shared by feeds."""
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    urls = table["feed_url"].unique().sort()
    feed_indices = pc.index_in(table["feed_url"], urls).to_numpy()
    scores = table["score"].to_numpy()
    weights = scores / np.sqrt(np.bincount(feed_indices, scores**2))[feed_indices]
    shared_rows = np.flatnonzero(table["shared"].to_numpy())
    terms = table["term"].take(shared_rows).combine_chunks().dictionary_encode()
    term_indices = terms.indices.to_numpy()
    rows_by_term = shared_rows[term_indices.argsort(kind="stable")]
    yield pa.record_batch(
        {
            "number": [table["block"][0].as_py()],
            "urls": pa.ListArray.from_arrays([0, len(urls)], urls),
            "terms": pa.ListArray.from_arrays(
                [0, len(terms.dictionary)], terms.dictionary
            ),
            "counts": [np.bincount(term_indices).astype("<i8").tobytes()],
            "feeds": [feed_indices[rows_by_term].astype("<i4").tobytes()],
            "weights": [weights[rows_by_term].astype("<f8").tobytes()],
        }
    )


def _build_block_pairs(blocks: DataFrame) -> DataFrame:
    """Self-join blocks into all (``low``, ``high``) pairs without a shuffle or a broadcast."""
    low, high = (blocks.select(struct("*").alias(side)) for side in ("low", "high"))
    return low.join(
        high.hint("shuffle_replicate_nl"), col("low.number") <= col("high.number")
    )


class _VectorBlock:
    """A block's sparse term-by-feed weight matrix, indexed by position with feeds in URL order."""

    def __init__(self, packed: pa.StructScalar):
        self.number = packed["number"].as_py()
        self.urls = packed["urls"].values
        self.terms = packed["terms"].values
        self.counts = np.frombuffer(packed["counts"].as_py(), "<i8")
        self._feeds = np.frombuffer(packed["feeds"].as_py(), "<i4").astype(np.intp)
        self._weights = np.frombuffer(packed["weights"].as_py(), "<f8")
        self._ends = self.counts.cumsum()

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feed indices and weights for ``terms``, concatenated in the given order."""
        counts = self.counts[terms]
        offsets = (self._ends[terms] - counts.cumsum()).repeat(counts)
        offsets += np.arange(len(offsets))
        return self._feeds.take(offsets), self._weights.take(offsets)

    def matrix(self, terms: np.ndarray) -> np.ndarray:
        """Return a dense weight matrix with one row per requested term and one column per feed."""
        matrix, (feed_indices, weights) = np.zeros(
            (len(terms), len(self.urls))
        ), self.of(terms)
        matrix[np.arange(len(terms)).repeat(self.counts[terms]), feed_indices] = weights
        return matrix


def _top_k_in_block_pair(
    low: _VectorBlock, high: _VectorBlock, k: int
) -> Iterator[pa.RecordBatch]:
    similarities = _cosine_similarities(low, high)
    rounded = np.where(similarities > 0, similarities.round(_SIMILARITY_DECIMALS), -1)
    if low.number == high.number:
        np.fill_diagonal(rounded, -1)
    else:
        yield from _pop_top_k(rounded.T.copy(), high.urls, low.urls, k)
    yield from _pop_top_k(rounded, low.urls, high.urls, k)


def _pop_top_k(
    similarities: np.ndarray, row_urls: pa.Array, column_urls: pa.Array, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` highest similarities in each row, masking them in place with -1.

    Entries of -1 are skipped. Ties are broken by the lowest column index.
    """
    for _ in range(min(k, len(column_urls))):
        best_columns = similarities.argmax(axis=1)
        rows = np.flatnonzero(similarities[np.arange(len(row_urls)), best_columns] >= 0)
        columns = best_columns[rows]
        arrays = [
            row_urls.take(rows),
            column_urls.take(columns),
            similarities[rows, columns],
        ]
        yield pa.record_batch(
            arrays, names=["feed_url", "similar_feed_url", "similarity"]
        )
        similarities[rows, columns] = -1


def _cosine_similarities(left: _VectorBlock, right: _VectorBlock) -> np.ndarray:
    """Compute pairwise cosine similarities as dot products of the two blocks' unit vectors."""
    similarities = np.zeros((len(left.urls), len(right.urls)))
    left_to_right = pc.index_in(left.terms, right.terms).fill_null(-1).to_numpy()
    shared_terms = np.flatnonzero(left_to_right >= 0)
    is_dense = (
        left.counts[shared_terms] * right.counts[left_to_right[shared_terms]]
        > _DENSITY_THRESHOLD * similarities.size
    )
    for batch in _batch_terms(shared_terms[is_dense]):
        similarities += left.matrix(batch).T @ right.matrix(left_to_right[batch])
    for batch in _batch_terms(shared_terms[~is_dense]):
        right_terms = left_to_right[batch].repeat(left.counts[batch])
        (rows, weights), (flat_indices, products) = left.of(batch), right.of(
            right_terms
        )
        flat_indices += (rows * len(right.urls)).repeat(right.counts[right_terms])
        products *= weights.repeat(right.counts[right_terms])
        np.add.at(similarities.reshape(-1), flat_indices, products)
    return similarities


def _batch_terms(terms: np.ndarray) -> list[np.ndarray]:
    return [
        terms[i : i + _TERMS_PER_PRODUCT]
        for i in range(0, len(terms), _TERMS_PER_PRODUCT)
    ]
