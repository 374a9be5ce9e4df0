"""Exact inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Vectors and queries are hash-partitioned into blocks of bounded size, and each pair of vector and
query blocks forms a tile. A task sorts a tile's vectors by every dimension and scans those lists
from the ends inwards, scoring each vector when first seen. The values at the current depth give an
upper bound on unseen scores, and a query stops once that bound falls below its kth best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from talkdex.functions.binding import let
from talkdex.llm.arrays import segment_ids, concat_ranges, find_runs
from talkdex.llm.batches import Columns, map_slices_with_state
from talkdex.operators.keyed import top_per_key
from talkdex.session import checkpoint_to_parquet, task_count

_NO_SCORE = np.iinfo(np.int64).min
_QUERY_BATCH_SIZE = 256
_ROW_OVERHEAD_VALUES = 16


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)`` so that scores are exact integers.

    Return null if the vector is null, has a null or non-finite component, or has a squared norm
    that would overflow a long.
    """

    def floor_if_in_range(scaled: Column) -> Column:
        squared_norm_bound = aggregate(
            scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
        )
        return when(squared_norm_bound < 2.0**63, transform(scaled, lambda x: floor(x)))

    return let(
        transform(embedding, lambda x: x.cast("double") * scale), floor_if_in_range
    )


def find_top_matches(
    queries: DataFrame, vectors: DataFrame, k: int, block_values: int = 1 << 19
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and a ``vector`` produced by ``quantize``. A query never matches its
    own id, ties go to the smaller id, and all candidates are returned if there are fewer than ``k``.
    Rows with a null id or vector are dropped, and duplicate ids keep the greatest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and there are no matches if either input is
    empty. A block holds about ``block_values`` components.
    """
    spark = vectors.sparkSession
    vector_blocks, n_vector_blocks = _build_blocks(
        vectors, block_values, spark.sparkContext.defaultParallelism
    )
    query_blocks, n_query_blocks = _build_blocks(queries, block_values, 1)
    join_keys = ["block", "ask"]
    vector_blocks = vector_blocks.toDF("block", "vectors").withColumn(
        "ask", _explode_range(n_query_blocks)
    )
    query_blocks = query_blocks.toDF("ask", "queries").withColumn(
        "block", _explode_range(n_vector_blocks)
    )
    n_tasks = max(task_count(spark), n_vector_blocks)
    tiles = vector_blocks.repartition(n_tasks, *join_keys).join(
        query_blocks.hint("merge"), join_keys
    )

    def search_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            for tile_queries, tile_vectors in zip(batch["queries"], batch["vectors"]):
                yield from _search_tile(tile_queries.values, tile_vectors.values, k)

    schema = "query_id BIGINT, vec_id BIGINT, score BIGINT"
    candidates = map_slices_with_state(
        tiles.select("queries", "vectors"), search_partition, schema, by="vectors"
    )
    top_matches = top_per_key(candidates, "query_id", [desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """An index over a block of vectors, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._lists = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._lists, axis=0).astype(float)
        self.n_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` matches, using one shared scan."""
        ids = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        unseen = np.ones(len(self._ids), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            next_depth = depth + depth // 2 + 1
            rows = self._sorted_access(queries[active], depth, next_depth)
            rows, depth = rows[unseen[rows]], next_depth
            unseen[rows] = False
            products = _inner_products(queries[active], self._vectors[rows])
            products[query_ids[active, None] == self._ids[rows]] = _NO_SCORE
            self.n_scored += products.size
            ids[active], scores[active] = _select_top_k(
                np.hstack(
                    [ids[active], np.broadcast_to(self._ids[rows], products.shape)]
                ),
                np.hstack([scores[active], products]),
                k,
            )
            if not unseen.any():
                break
            active = active[
                scores[active, -1] <= self._threshold(queries[active], depth)
            ]
        return ids, scores

    def _sorted_access(self, queries: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Read each list in descending order, or in ascending order for negative query weights."""
        highest = self._lists[::-1][start:stop, (queries >= 0).any(axis=0)]
        lowest = self._lists[start:stop, (queries < 0).any(axis=0)]
        return np.union1d(highest, lowest)

    def _threshold(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return an upper bound on any unseen vector's score, with a margin for rounding error."""
        terms = queries * np.where(
            queries >= 0, self._values[-1 - depth], self._values[depth]
        )
        return terms.sum(axis=1) + np.abs(terms).sum(axis=1) * 1e-12


def _build_blocks(
    df: DataFrame, block_values: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Return one row per block, holding its id and deduplicated vectors, and the block count."""
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    deduplicated = (
        vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")).dropna()
    )
    deduplicated = checkpoint_to_parquet(deduplicated, "vectors")
    n_values = (
        deduplicated.agg(F.sum(size("vector") + _ROW_OVERHEAD_VALUES)).first()[0] or 0
    )
    n_blocks = max(min_blocks, n_values // block_values + 1)
    by_block = deduplicated.groupBy(pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int"))
    return by_block.agg(collect_list(struct("vec_id", "vector"))), n_blocks


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _search_tile(
    queries: pa.StructArray, vectors: pa.StructArray, k: int
) -> Iterator[Columns]:
    lengths = [
        block.field("vector").value_lengths().to_numpy() for block in (queries, vectors)
    ]
    n_dims = np.concatenate(lengths).max(initial=1)
    index = SortedLists(*_as_matrix(vectors, n_dims))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_ids, matrix = _as_matrix(queries.slice(start, _QUERY_BATCH_SIZE), n_dims)
        ids, scores = index.search(query_ids, matrix, k)
        is_match = scores != _NO_SCORE
        yield np.repeat(query_ids, is_match.sum(axis=1)), ids[is_match], scores[
            is_match
        ]


def _as_matrix(rows: pa.StructArray, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows.field("vector")
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), n_dims), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return rows.field("vec_id").to_numpy(), matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float math when no sum can exceed 2**53."""
    max_product = float(np.abs(queries).max(initial=0)) * float(
        np.abs(vectors).max(initial=0)
    )
    dtype = float if max_product * queries.shape[1] < 2**53 else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` entries of each row, by descending score and then ascending id."""
    kth_scores = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.nonzero(scores >= kth_scores[:, None])
    ids = ids[rows, columns]
    scores = scores[rows, columns]
    top_indices = np.lexsort((ids, ~scores, rows))[
        find_runs(rows)[0][:, None] + np.arange(k)
    ]
    return ids[top_indices], scores[top_indices]
