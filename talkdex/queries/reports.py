"""Queries for the dashboard and for advertisers.

To run them on a saved catalog, use ``talkdex report`` and ``talkdex train-topics``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from talkdex.operators import advertising, dashboard
from talkdex.operators.similar_shows import find_similar_shows
from talkdex.operators.views import View
from talkdex.operators.word_errors import compute_word_errors
from talkdex.plans.topics import train_topics
from talkdex.queries.dataset import NOW, DataSet

BRANDS = ("brumvelo", "tazzorin socks", "nimvora bank", "okkelby", "vélunda")
TRENDING_TERMS = ("coffee", "tea", "brumvelo")

LAST_DECADE = View(end=NOW)
_NETWORK_FEED = "https://feeds.velmora-network.example/all-shows.xml"
_DRINKS_QUERY = "Coffee, TEA brumvelo"
SAVED_VIEWS = {
    "show": View(datetime(2009, 1, 1), NOW, _NETWORK_FEED),
    "words": View(datetime(2017, 6, 15), datetime(2023, 6, 15), words=_DRINKS_QUERY),
    "both": View(datetime(2014, 1, 1), NOW, _NETWORK_FEED, _DRINKS_QUERY),
}


def catalog_time_range(
    spark: SparkSession, data_dir: str, view: View = LAST_DECADE
) -> DataFrame:
    """Return the episodes in the dashboard view (the last ten years by default)."""
    episodes = view.of(DataSet(spark, data_dir).table("episodes"))
    return episodes.select(
        "episode_id",
        "feed_url",
        "title",
        "author",
        "published",
        "audio_url",
        "downloaded",
    )


def catalog_rollup(
    spark: SparkSession, data_dir: str, view: View = LAST_DECADE
) -> DataFrame:
    """Count episodes, downloads and transcripts per feed and month (last ten years by default)."""
    episodes = view.of(DataSet(spark, data_dir).table("episodes"))
    return dashboard.build_monthly_rollup(episodes)


def dashboard_drilldown(
    spark: SparkSession, data_dir: str, views: Mapping[str, View] = SAVED_VIEWS
) -> DataFrame:
    """Build all dashboard panels for each view's time range, feed and keyword filters."""
    return dashboard.build_panels(
        DataSet(spark, data_dir).spread_table("episodes"), views
    )


def term_trend(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = TRENDING_TERMS,
    view: View = LAST_DECADE,
) -> DataFrame:
    """Compute the monthly share of transcripts that contain each of the given terms."""
    episodes = view.of(DataSet(spark, data_dir).spread_table("episodes"))
    return dashboard.compute_term_trend(episodes, terms)


def approx_catalog_cardinality(
    spark: SparkSession, data_dir: str, view: View = LAST_DECADE
) -> DataFrame:
    """Estimate distinct counts of shows, authors and transcript terms, per year and overall."""
    episodes = view.of(DataSet(spark, data_dir).spread_table("episodes"))
    return dashboard.estimate_cardinalities(episodes)


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between episode publication and ingestion."""
    return dashboard.estimate_ingest_lag(DataSet(spark, data_dir).table("episodes"))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent transcript terms with approximate counts."""
    return dashboard.estimate_top_terms(
        DataSet(spark, data_dir).spread_table("episodes")
    )


def brand_mentions(
    spark: SparkSession, data_dir: str, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Count mentions per brand and show, with the first and last mention dates."""
    return advertising.brand_mentions(
        DataSet(spark, data_dir).spread_table("episodes"), brands
    )


def feed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's top ten keywords by TF-IDF."""
    return advertising.feed_keywords(DataSet(spark, data_dir).spread_table("episodes"))


def feed_similar_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each show's five nearest neighbors by transcript similarity."""
    return find_similar_shows(DataSet(spark, data_dir).spread_table("episodes"))


def feed_profile(
    spark: SparkSession, data_dir: str, view: View = LAST_DECADE
) -> DataFrame:
    """Return each show's episode count, cadence and latest episode (last ten years by default)."""
    episodes = view.of(DataSet(spark, data_dir).table("episodes"))
    return advertising.feed_profiles(episodes)


def transcript_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 12-topic model on the transcripts and assign a topic to each transcribed episode."""
    dataset = DataSet(spark, data_dir)
    return train_topics(dataset.spread_table("episodes"), dataset.output("topics"))


def transcript_word_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word error rate of each stored transcript against the patch that replaces it."""
    dataset = DataSet(spark, data_dir)
    return compute_word_errors(
        dataset.table("episodes"), dataset.table("transcript_patches")
    )
