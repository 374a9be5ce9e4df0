"""Test the top-k threshold algorithm against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from talkdex.llm import queries
from talkdex.llm.top_k import SortedLists, quantize, find_top_matches
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, collect_as_map, read_table


def make_vectors_df(spark, rows: list[tuple]):
    embeddings = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return embeddings.select("vec_id", quantize("embedding").alias("vector"))


def naive_top_k(embeddings: dict[int, list], query_stride: int, k: int) -> list[dict]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    matches = []
    for query_id in (vec_id for vec_id in quantized if vec_id % query_stride == 0):
        candidates = quantized.keys() - {query_id}
        ranked = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], quantized[n])), n)
            for n in candidates
        )
        matches += [
            dict(query_id=query_id, rank=rank, vec_id=vec_id, score=-neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return matches


@pytest.mark.parametrize("block_values", [900, 1 << 19])
@pytest.mark.parametrize("scale", [0.008, 1.0, 1e6])
def test_top_k_matches_brute_force_with_ties_and_duplicates(spark, scale, block_values):
    points = np.random.default_rng(1).normal(0, scale, (400, 4))
    points[::3] = points[0]
    embeddings = dict(enumerate(points.tolist(), -200))
    vectors = with_clashing_columns(make_vectors_df(spark, list(embeddings.items())))
    matches = find_top_matches(
        vectors.filter("vec_id % 5 = 0"), vectors, 5, block_values
    )
    assert_same_rows(matches, naive_top_k(embeddings, 5, 5))


def test_threshold_terminates_scan_early():
    vectors = np.random.default_rng(2).integers(-1_000, 1_000, (50_000, 3))
    index = SortedLists(np.arange(len(vectors)), vectors)
    query_vectors = np.array([[5, -3, 1]])
    _, scores = index.search(np.array([-1]), query_vectors, 5)
    assert scores[0].tolist() == sorted(vectors @ query_vectors[0], reverse=True)[:5]
    assert index.n_scored < len(vectors) / 5


def test_invalid_vectors_become_null(spark):
    invalid = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e300], [2e7]]
    vectors = make_vectors_df(spark, list(enumerate([[-0.001, 0.999], [], *invalid])))
    assert collect_as_map(vectors.dropna(), "vec_id", "vector") == {0: [-1, 255], 1: []}


def test_handles_duplicate_ids_invalid_rows_and_mixed_dimensions(spark):
    valid_embeddings = {0: [1.0, 2.0], 1: [3.0], 2: [], 4: [0.0, 0.0, 5.0]}
    edge_cases = [
        (0, [1.0, 2.0]),
        (1, [2.0]),
        (None, [9.0]),
        (6, None),
        (8, [math.nan]),
    ]
    vectors = make_vectors_df(spark, [*valid_embeddings.items(), *edge_cases])
    assert_same_rows(
        find_top_matches(vectors, vectors, 5), naive_top_k(valid_embeddings, 1, 5)
    )


def test_empty_and_single_row_inputs_return_no_matches(spark):
    empty = make_vectors_df(spark, [])
    single_row = make_vectors_df(spark, [(0, [1.0])])
    for query_vectors, vectors in [
        (empty, single_row),
        (single_row, empty),
        (single_row, single_row),
    ]:
        assert find_top_matches(query_vectors, vectors, 5).count() == 0


def test_sample_top_k_matches_brute_force(spark, sample_dir):
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_table(sample_dir, "embeddings")
    }
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir), naive_top_k(embeddings, 50, 5)
    )
