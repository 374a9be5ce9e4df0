"""Test scans and shuffles in physical plans, and the handling of skewed keys and long chains."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from talkdex import schemas
from talkdex.operators import feeds, keyed, postings, reissues, search, search_log
from talkdex.queries import catalog, reports, store
from talkdex.queries.dataset import DataSet
from talkdex.session import checkpoint
from talkdex.sources.index import SearchIndex
from talkdex.streaming.ingest import extract_item_events
from tests.support import assert_same_rows, make_catalog, episode, make_df, patch, stop


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a physical plan, with automatic broadcast joins disabled."""

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def columns_read(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def columns_shuffled(plan: str) -> list[set[str]]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_store_inventory_does_not_read_audio_content(spark, sample_dir, plan_of):
    audio_store = DataSet(spark, sample_dir).store()
    schema = "audio_id STRING, content BINARY, error STRING"
    audio_store.put(
        make_df(spark, [{"audio_id": "a", "content": b"1"}], schema)
    ).collect()
    plan = plan_of(audio_store.inventory())
    assert "MapInArrow" in plan and "parquet" in plan
    assert "content" not in columns_read(plan)


def test_download_backlog_uses_anti_join_with_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(store.download_backlog(spark, sample_dir))
    assert "LeftAnti" in plan
    assert columns_read(plan) == {
        "episode_id",
        "audio_url",
        "downloaded",
        "path",
        "length",
    }


@pytest.mark.parametrize("broadcast_limit", [keyed.BROADCAST_LIMIT_BYTES, -1])
def test_read_by_key_shuffles_no_audio(
    spark, sample_dir, plan_of, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    shuffles = columns_shuffled(plan_of(store.audio_read_by_key(spark, sample_dir)))
    assert shuffles and not any("content" in columns for columns in shuffles)


def test_key_prefilter_does_not_shuffle_table_above_broadcast_limit(
    spark, plan_of, no_broadcasts
):
    df = spark.range(50_000).select(
        F.col("id").cast("string"), F.hash("id").alias("content")
    )
    keys_df = df.filter("int(id) % 100 = 7").select("id")
    filtered_df = keyed.prefilter_by_keys(df, keys_df, "id")
    assert not any(
        "content" in columns for columns in columns_shuffled(plan_of(filtered_df))
    )
    assert (
        keys_df.join(filtered_df, "id", "left_anti").isEmpty()
        and filtered_df.count() < 510
    )


def test_noop_index_update_shuffles_no_transcripts(
    spark, tmp_path, plan_of, monkeypatch
):
    episodes = make_catalog(
        spark, tmp_path, episode("a", transcription="tea"), episode("b")
    )
    patches = make_df(
        spark, [patch(1, "b", transcription="time")], schemas.TRANSCRIPT_PATCHES
    )
    episodes.patch("transcription", patches)
    index = SearchIndex(spark, str(tmp_path / "index"))
    checkpoint_spy = Mock(wraps=checkpoint)
    index.follow(episodes)
    monkeypatch.setattr("talkdex.sources.index.checkpoint", checkpoint_spy)
    monkeypatch.setattr(episodes, "read_some", stop)
    assert index.follow(episodes).episodes.isEmpty()
    plan = plan_of(checkpoint_spy.call_args.args[0])
    text_cols = re.findall(r"Scan parquet *\nOutput .*(transcription#\d+)\b", plan)
    shuffled = " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))
    assert len(text_cols) == 2 and not any(
        re.search(rf"{col}\b", shuffled) for col in text_cols
    )
    assert len(list((tmp_path / "index").iterdir())) == 1


@pytest.fixture
def many_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_frequent_term_postings_do_not_skew_partitions(
    spark, no_broadcasts, many_tasks
):
    episodes = spark.range(0, 8_000, 1, 16).selectExpr(
        "id episode_id", "'the' transcription"
    )
    searches = spark.sql("SELECT array('the') AS terms")
    filtered_df = search_log.prefilter_postings(
        postings.build_postings(episodes), searches
    )
    assert filtered_df.count() == 16_000 and max_partition_rows(filtered_df) == 1_000


def test_url_resolution_shuffles_no_response_bodies(spark, sample_dir, plan_of):
    shuffles = columns_shuffled(plan_of(store.audio_url_resolve(spark, sample_dir)))
    assert shuffles and not any("body" in columns for columns in shuffles)


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    backlog = catalog.transcription_backlog(spark, sample_dir)
    assert "EqualTo(transcription,null)" in plan_of(backlog)
    assert "GreaterThanOrEqual(published" in plan_of(
        reports.catalog_rollup(spark, sample_dir)
    )


def test_feeds_are_parsed_once_in_jvm(spark, sample_dir, plan_of, monkeypatch):
    monkeypatch.setattr("talkdex.functions.feed_xml._rewritten", stop)
    snapshots = DataSet(spark, sample_dir).table("feed_snapshots")
    for df in (
        extract_item_events(snapshots),
        feeds.extract_feed_items(snapshots),
        feeds.profile_date_strings(snapshots),
    ):
        assert plan_of(df).count("from_xml(") == 1 and df.count()
    assert columns_shuffled(plan_of(extract_item_events(snapshots))) == []


def test_transcripts_are_tokenized_once_and_counted_without_shuffle(
    spark, sample_dir, plan_of
):
    episodes = DataSet(spark, sample_dir).table("episodes")
    for df in (
        postings.build_postings(episodes),
        postings.build_postings(episodes, only=["tea"]),
        search.match_any(episodes, "tea time"),
        search.match_phrase(episodes, "tea time"),
    ):
        plan = plan_of(df)
        assert plan.count("regexp_extract_all(") == 1 and not re.search(
            "Python|Arrow", plan
        )
        assert columns_shuffled(plan) == []


def test_index_files_are_sorted_by_term_prefix(spark, sample_dir, tmp_path):
    SearchIndex(spark, str(tmp_path)).update(
        DataSet(spark, sample_dir).table("episodes")
    )
    files = list(tmp_path.glob("*/*.parquet"))
    assert files
    for file in files:
        prefixes = [
            term.encode()[:7] for term in pq.read_table(file)["term"].to_pylist()
        ]
        assert prefixes == sorted(prefixes)


def test_top_per_key_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(9).withColumn("key", F.col("id") % 2)
    assert "row_number(), 3, Partial" in plan_of(
        keyed.top_per_key(df, "key", ["id"], 3)
    )


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, many_tasks):
    skewed_df = spark.range(9_000).withColumn("key", expr("if(id < 8000, 0, id)"))
    lookup_df = spark.range(8_500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined = keyed.salted_left_join(
        skewed_df, lookup_df, ["key"], "id", rows_per_task=500, bulky=True
    )
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", "left"))
    assert max_partition_rows(joined) < 3_000


def test_long_sorted_chain_converges_to_one_group_in_few_iterations(spark, monkeypatch):
    chain = [
        episode(f"e{i:04d}", audio_url=f"u{i // 2}", guid=f"g{(i + 1) // 2}")
        for i in range(1_000)
    ]
    real_checkpoint = reissues.checkpoint
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append(df)
        return real_checkpoint(df)

    monkeypatch.setattr(reissues, "checkpoint", record_checkpoint)
    groups = reissues.find_reissue_groups(make_df(spark, chain, schemas.EPISODES))
    assert groups.drop("episode_id").distinct().collect() == [("e0000", 1_000, 1)]
    assert len(checkpoints) < 40
