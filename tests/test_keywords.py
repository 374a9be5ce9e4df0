"""Tests for per-feed term counts with heavily skewed feed sizes. All transcripts are synthetic."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, concat_ws, expr, lit, sha2, spark_partition_id

from talkdex import schemas
from talkdex.operators.advertising import feed_keywords, feed_term_scores
from tests.support import episode, make_df


def test_term_count_partitions_stay_bounded_with_skewed_feeds(spark):
    unique_terms = [sha2(concat_ws("-", "id", lit(n)), 512) for n in range(8)]
    frequent_term = expr("if(id % 2 = 0, 'tea', 'cake')")
    episodes_df = spark.range(0, 60_000, 1, 2).select(
        col("id").cast("string").alias("episode_id"),
        expr("if(id % 2 = 0, 'huge', string(id % 200))").alias("feed_url"),
        concat_ws(" ", frequent_term, *unique_terms).alias("transcription"),
    )
    scores_df = feed_term_scores(episodes_df)
    partition_sizes = [
        row["count"]
        for row in scores_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 480_101 and max(partition_sizes) < 120_000
    (tea_row,) = scores_df.filter(col("term") == "tea").collect()
    assert (tea_row.feed_url, tea_row.n, tea_row.reaches) == ("huge", 30_000, 1)
    assert tea_row.score == pytest.approx(30_000 * math.log(101))


def test_no_terms_are_dropped_when_vocabulary_is_too_large_to_broadcast(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("talkdex.operators.advertising._HOT_REACH", 1)
    transcripts = [("a", "tea tea the"), ("a", "tea cake"), ("b", "the the coffee")]
    rows = [
        episode(str(n), feed_url=url, transcription=text)
        for n, (url, text) in enumerate(transcripts)
    ]
    assert sorted(feed_keywords(make_df(spark, rows, schemas.EPISODES)).collect()) == [
        ("a", 1, "tea", 3, 2.079442),
        ("a", 2, "cake", 1, 0.693147),
        ("a", 3, "the", 1, 0),
        ("b", 1, "coffee", 1, 0.693147),
        ("b", 2, "the", 2, 0),
    ]
