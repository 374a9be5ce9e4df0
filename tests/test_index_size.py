"""Tests for output size and shuffle volume of index builds, reads and updates on synthetic text."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, sha2

from talkdex import schemas
from talkdex.operators import keyed
from talkdex.operators.postings import EPISODE_TERM, filter_word_postings
from talkdex.plans.service import sync_index
from talkdex.sources.catalog import Catalog
from talkdex.sources.index import FieldIndex, SearchIndex
from tests.support import make_catalog, episode, make_df, patch

N_EPISODES = 40_000


def make_large_episodes_df(spark, words: str = "tea and coffee"):
    """Build a single-partition DataFrame with more IDs than fit in a Parquet dictionary."""
    return spark.range(0, N_EPISODES, 1, 1).select(
        sha2(col("id").cast("string"), 256).alias("episode_id"),
        lit(f"{words} a b c d e f g").alias("transcription"),
    )


def bytes_per_posting(folder: Path) -> float:
    files = list(folder.rglob("*.parquet"))
    n_postings = sum(pq.read_metadata(file).num_rows for file in files)
    return sum(file.stat().st_size for file in files) / n_postings


def test_large_index_encodes_episode_ids_compactly(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.update(make_large_episodes_df(spark))
    assert filter_word_postings(index.read()).count() == 10 * N_EPISODES
    assert bytes_per_posting(tmp_path) < 12


def test_long_transcripts_are_sorted_in_bounded_partitions(spark, tmp_path):
    episodes_df = (
        make_large_episodes_df(spark)
        .limit(400)
        .withColumn("transcription", lit("a" * 100_000))
    )
    SearchIndex(spark, str(tmp_path)).update(episodes_df)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 800 and max(row_counts) < 250


def test_large_field_index_encodes_episode_ids_compactly(spark, tmp_path):
    fields = dict.fromkeys(("title", "author", "message"), lit("brew"))
    index = FieldIndex(spark, str(tmp_path))
    index.update(make_large_episodes_df(spark).withColumns(fields))
    assert index.read().filter(col("term") == "brew").count() == 3 * N_EPISODES
    assert bytes_per_posting(tmp_path) < 12


def test_full_partitions_have_small_pages_and_dictionary_encoded_ids(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.update(make_large_episodes_df(spark))
    episodes_df = index.read().filter(col("term") == EPISODE_TERM).select("doc_len")
    assert len(episodes_df.collect()) == N_EPISODES
    scan = episodes_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 1.5 * N_EPISODES
    for file in tmp_path.rglob("*.parquet"):
        assert pq.read_metadata(file).row_group(0).column(1).has_dictionary_page


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


@pytest.fixture(params=[keyed.BROADCAST_LIMIT_BYTES, -1])
def revised(spark, tmp_path, no_broadcasts, monkeypatch, request):
    """Return an index of 1,000 episodes and the update that replaced a word in five of them."""
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", request.param)
    index = SearchIndex(spark, str(tmp_path))
    index.update(make_large_episodes_df(spark).limit(1_000))
    return index, index.update(make_large_episodes_df(spark, "tea and cake").limit(5))


def test_reading_updated_index_does_not_shuffle_current_postings(revised):
    index, _ = revised
    terms = [row.term for row in index.read().collect()]
    assert [terms.count(term) for term in ("tea", "coffee", "cake")] == [1_000, 995, 5]
    assert count_shuffled_rows(index.read()) < 200


def test_listing_changes_shuffles_only_changed_episodes(revised):
    _, update = revised
    changes = sorted(update.changes.select("term", "action").collect())
    assert changes == [("cake", "insert")] * 5 + [("coffee", "delete")] * 5
    assert 0 < count_shuffled_rows(update.changes) < 300


def test_index_synced_from_large_catalog_encodes_episode_ids_compactly(spark, tmp_path):
    make_large_episodes_df(spark).write.parquet(str(tmp_path / "seed"))
    catalog = Catalog.adopt(spark, str(tmp_path / "catalog"), str(tmp_path / "seed"))
    index = SearchIndex(spark, str(tmp_path / "index"))
    assert sync_index(catalog, index).rows.count() == N_EPISODES
    assert bytes_per_posting(tmp_path / "index") < 12


def test_hit_lookup_shuffles_only_matching_episodes(spark, tmp_path, no_broadcasts):
    catalog = make_catalog(spark, tmp_path, *(episode(str(n)) for n in range(1_000)))
    catalog.insert_new(make_df(spark, [episode("new")], schemas.EPISODES))
    patches_df = make_df(
        spark, [patch(1, "7", transcription="tea")], schemas.TRANSCRIPT_PATCHES
    )
    catalog.patch("transcription", patches_df)
    hits_df = make_df(spark, [episode("7"), episode("new")], "episode_id STRING")
    result_df = catalog.read_marking_new(hits_df).select(
        "episode_id", "transcription", "is_new"
    )
    assert count_shuffled_rows(result_df) < 20
    assert sorted(result_df.collect()) == [("7", "tea", False), ("new", None, True)]
