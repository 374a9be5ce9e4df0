"""Queries that index and search the transcripts.

To run the same jobs on a saved catalog, use ``talkdex update-index``, ``search`` and ``run``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from talkdex.operators import feeds, postings, search, search_log
from talkdex.operators.field_search import FIELDS, match_fields
from talkdex.plans import service, updates
from talkdex.queries.dataset import NOW, STUB_TRANSCRIBER, DataSet
from talkdex.session import checkpoint
from talkdex.sources.index import FieldIndex


def search_results(
    spark: SparkSession, data_dir: str, query: str = "Coffee tea coffee"
) -> DataFrame:
    """Return the top ten episodes by transcript relevance to the query."""
    dataset = DataSet(spark, data_dir)
    scores = search.score_episodes(dataset.spread_table("episodes"), query)
    return search.build_result_page(scores, dataset.table("episodes"))


def search_match(
    spark: SparkSession, data_dir: str, query: str = "Tea, CAFÉ null tea"
) -> DataFrame:
    """Return all episodes whose transcript contains any query term, unranked."""
    return search.match_any(DataSet(spark, data_dir).spread_table("episodes"), query)


def search_phrase(
    spark: SparkSession, data_dir: str, phrase: str = "cold brew coffee"
) -> DataFrame:
    """Return the episodes whose transcript contains the exact phrase."""
    return search.match_phrase(
        DataSet(spark, data_dir).spread_table("episodes"), phrase
    )


def search_moments(
    spark: SparkSession, data_dir: str, query: str = "coffee tea"
) -> DataFrame:
    """Return the audio chunks that contain any query term, with their time offsets."""
    dataset = DataSet(spark, data_dir)
    return search.match_moments(
        dataset.table("chunk_texts"), dataset.table("episodes"), query
    )


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    query: str = "Cold brew",
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Write a field index and use it to search titles, authors, show notes and transcripts."""
    dataset = DataSet(spark, data_dir)
    index = FieldIndex(spark, dataset.output("field_index"))
    index.update(dataset.spread_table("episodes"))
    return match_fields(index.read(), dataset.table("episodes"), query, fields)


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten episodes for each query in the search log."""
    dataset = DataSet(spark, data_dir)
    index = postings.build_postings(dataset.spread_table("episodes"))
    return search_log.get_top_hits(dataset.table("search_requests"), index)


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching episodes for each query in the search log."""
    dataset = DataSet(spark, data_dir)
    index = postings.build_postings(dataset.spread_table("episodes"))
    return search_log.count_hits(dataset.table("search_requests"), index)


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full-text index and return its postings, with term frequencies per episode."""
    dataset = DataSet(spark, data_dir)
    index = dataset.index()
    index.update(dataset.spread_table("episodes"))
    return postings.filter_word_postings(index.read())


def search_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a batch of transcript patches and return the resulting index changes."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    index = dataset.index()
    index.follow(catalog)
    return updates.index_transcripts(
        catalog, index, dataset.table("transcript_patches")
    ).changes


def feeds_to_search(
    spark: SparkSession, data_dir: str, query: str = "w3 w7 w11"
) -> DataFrame:
    """Run the pipeline end to end, from feed list to index, and return all matches for the query."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    index = dataset.index()
    registry = feeds.registry(dataset.table("feed_lines"))
    snapshots_path = dataset.output("snapshots")
    service.refresh(
        registry,
        snapshots_path,
        catalog,
        dataset.store(),
        index,
        dataset.web(),
        STUB_TRANSCRIBER,
        NOW,
    )
    scores = checkpoint(search.score_postings(index.read(), query))
    hits = scores.join(catalog.read_marking_new(scores), "episode_id")
    return hits.select(
        "episode_id", "score", "feed_url", "title", "transcription", "is_new"
    )
