"""Test jump consistent hashing against the published algorithm and verify its guarantees."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from talkdex.llm import queries, sharding
from talkdex.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_as_map, read_table, collect_rows


def naive_jump_hash(key: int, n_shards: int) -> int:
    shard = next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list[dict]) -> None:
    sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("n_shards", [1, 2, 40, 2**31 - 1])
def test_jump_hash_matches_uint64_reference(spark, n_shards):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(999)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key BIGINT")
    shards = collect_as_map(
        df.withColumn("shard", jump_hash(col("key"), n_shards)), "key", "shard"
    )
    assert shards == {key: naive_jump_hash(key, n_shards) for key in keys}


def test_adding_shard_moves_keys_evenly_and_only_to_new_shard(spark):
    moves = (
        spark.range(110_000)
        .groupBy(shard_for_key("id", 10), shard_for_key("id", 11))
        .count()
        .collect()
    )
    assert all(new in (old, 10) for old, new, _ in moves) and len(moves) == 20
    assert all(
        n == pytest.approx(1_000 if new == 10 else 10_000, rel=0.12)
        for _, new, n in moves
    )


def test_edge_cases_get_contiguous_slots_regardless_of_partitioning(spark):
    rows = make_edge_case_documents() + make_documents(["same"] * 300)
    docs = with_clashing_columns(documents(spark, rows)).withColumn("shard", lit("old"))
    sharded = assign_shards(docs, 4)
    assert sharded.columns == [*docs.drop("shard").columns, "shard", "slot"]
    assert_contiguous_slots(collect_rows(sharded))
    assert_same_rows(sharded.select(*rows[0]), rows)
    assert_same_rows(sharded, assign_shards(docs.repartition(7), 4))


def test_hot_key_is_split_across_tasks_without_changing_slots(
    spark, many_tasks, monkeypatch
):
    section_sizes = []
    original_with_total_before = sharding.with_total_before

    def record_section_sizes(sectioned, *args):
        section_sizes.extend(
            size for _, size in sectioned.groupBy("section").count().collect()
        )
        return original_with_total_before(sectioned, *args)

    docs = spark.range(0, 6_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "'same' text"
    )
    baseline = collect_rows(assign_shards(docs, 4))
    monkeypatch.setattr(sharding, "SMALL_SECTION_ROWS", 100)
    monkeypatch.setattr(sharding, "with_total_before", record_section_sizes)
    assert_same_rows(assign_shards(docs, 4), baseline)
    assert_contiguous_slots(baseline)
    assert max(section_sizes) < 2 * 6_000 / many_tasks


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    write_shards(spark.range(500), str(tmp_path / "shards"), 3, key="id")
    assert_contiguous_slots(collect_rows(spark.read.parquet(str(tmp_path / "shards"))))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert slots == list(range(len(slots))) and len(slots) > 100


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)


def test_sample_is_sharded_without_python_udfs(spark, sample_dir, capsys):
    sharded = queries.document_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table(sample_dir, "documents")
    }
    assert_contiguous_slots(collect_rows(sharded))
    assert collect_as_map(sharded, "doc_id", "size") == {
        key: len(text) + 16 for key, text in texts.items()
    }
    assert collect_as_map(sharded, "doc_id", "text_crc32") == {
        k: zlib.crc32(t) for k, t in texts.items()
    }
    assert sharded.filter("grown_shard NOT IN (shard, 40)").isEmpty()
    sharded.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
