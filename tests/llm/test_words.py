"""Test tokenization, hashing, batch slicing and record packing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from talkdex.llm.batches import SLICE_ROWS, map_slices
from talkdex.llm.parcels import PACKED_RECORDS_SCHEMA, map_buckets, pack_records
from talkdex.llm.words import WordSpans
from tests.llm.corpus import words_of

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
edge_case_texts = st.lists(st.text("ab\0é \n\x1c", max_size=40), min_size=1, max_size=8)


@hypothesis_settings
@given(texts=edge_case_texts, width=st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    row_indices, _, hashes = WordSpans(pa.array(["skipped", *texts]).slice(1)).windows(
        width
    )
    windows = [
        (row_idx, tuple(words[start : start + width]))
        for row_idx, words in enumerate(map(words_of, texts))
        for start in range(len(words) - width + 1)
    ]
    assert row_indices.tolist() == [row_idx for row_idx, _ in windows]
    pairs = {
        (window, hash_value)
        for (_, window), hash_value in zip(windows, hashes.tolist())
    }
    assert (
        len(pairs) == len({window for window, _ in pairs}) == len(set(hashes.tolist()))
    )


def test_long_words_differing_at_any_position_have_distinct_hashes():
    words = ["a" * pos + "b" + "a" * (40 - pos) for pos in range(41)]
    assert len(
        set(WordSpans(pa.array([" ".join(words * 2)])).hashes().tolist())
    ) == len(words)


def test_slices_respect_size_limits_and_preserve_row_count(spark):
    texts = spark.range(0, 9_000, 1, 1).select(
        expr("repeat('x', if(id < 50, 900, 0)) AS text")
    )

    def measure_slice(batch):
        return [len(batch)], [sum(map(len, batch["text"].to_pylist()[:-1]))]

    slice_sizes = map_slices(
        texts, measure_slice, "n_rows INT, n_bytes INT", size=5_000
    ).collect()
    assert sum(size.n_rows for size in slice_sizes) == 9_000
    assert all(
        size.n_rows <= SLICE_ROWS and size.n_bytes <= 5_000 for size in slice_sizes
    )


@pytest.mark.parametrize("per_slice", [3, 8])
def test_packed_records_are_routed_to_their_hash_bucket(spark, monkeypatch, per_slice):
    monkeypatch.setattr("talkdex.llm.parcels.PARCELS_PER_SLICE", per_slice)
    dtype = np.dtype([("number", "<i8"), ("square", "<u4")])

    def pack_batch(batch):
        numbers = batch["id"].to_numpy()
        return pack_records(
            dtype, numbers.astype(np.uint64) << 61, 8, number=numbers, square=numbers**2
        )

    def check_bucket(records):
        assert (records["square"] == records["number"] ** 2).all()
        return [[sorted(records["number"].tolist())]]

    packed = map_slices(
        spark.range(0, 999, 1, 3).withColumn("text", lit("")),
        pack_batch,
        PACKED_RECORDS_SCHEMA,
    )
    assert packed.count() == 3 * per_slice
    buckets = map_buckets(
        packed, 8, dtype, check_bucket, "numbers ARRAY<BIGINT>"
    ).collect()
    assert sorted(row.numbers for row in buckets) == [
        list(range(n, 999, 8)) for n in range(8)
    ]
