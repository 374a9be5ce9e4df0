"""Streaming jobs that apply worker results to the catalog and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from talkdex.plans.updates import index_transcripts
from talkdex.sources.catalog import Catalog
from talkdex.sources.index import SearchIndex
from talkdex.streaming.running import Schedule


def apply_patches(
    download_patches: DataFrame,
    transcript_patches: DataFrame,
    catalog: Catalog,
    schedule: Schedule,
) -> list[StreamingQuery]:
    """Apply download and transcript patches to the catalog as they arrive.

    Each patch type has its own folder in the catalog, so the two queries run concurrently without
    overwriting each other's updates.
    """

    def start_query(column: str, patches: DataFrame) -> StreamingQuery:
        return schedule.for_each_batch(
            patches, column, lambda batch_df: catalog.patch(column, batch_df)
        )

    return [
        start_query("downloaded", download_patches),
        start_query("transcription", transcript_patches),
    ]


def sync_search_index(
    transcript_patches: DataFrame,
    catalog: Catalog,
    index: SearchIndex,
    schedule: Schedule,
) -> StreamingQuery:
    """Write incoming transcripts to the catalog and reindex their episodes.

    The index is first synced with the catalog, which builds it on the first run.
    """
    index.follow(catalog)
    return schedule.for_each_batch(
        transcript_patches,
        "search_index",
        lambda batch_df: index_transcripts(catalog, index, batch_df),
    )
