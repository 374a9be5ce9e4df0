"""End-to-end pipelines for a scheduler to run.

Each stage derives its backlog from the persisted output of upstream stages. A pipeline can
therefore be interrupted at any point and rerun, repeating only failed or incomplete work.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from talkdex.plans.download import download_missing, reconcile
from talkdex.plans.ingest import poll_feeds
from talkdex.plans.results import StageResult
from talkdex.plans.transcribe import Transcriber, transcribe_backlog
from talkdex.sources.catalog import Catalog
from talkdex.sources.index import SearchIndex
from talkdex.sources.store import AudioStore
from talkdex.sources.web import Web


def process_backlogs(
    catalog: Catalog, store: AudioStore, client: Web, transcriber: Transcriber
) -> list[StageResult]:
    """Download missing audio, repair lost flags, then transcribe all pending episodes."""
    store = store.listed_once()
    download_result = download_missing(catalog, store, client)
    repaired = reconcile(catalog, store).filter(col("problem") == "flag_lost")
    transcribe_result = transcribe_backlog(catalog, store, transcriber)
    return [download_result, StageResult("repair", repaired), transcribe_result]


def sync_index(catalog: Catalog, index: SearchIndex) -> StageResult:
    """Index the episodes whose catalog transcript differs from the indexed one."""
    return StageResult("index", index.follow(catalog).episodes)


def refresh(
    registry: DataFrame,
    snapshot_folder: str,
    catalog: Catalog,
    store: AudioStore,
    index: SearchIndex,
    client: Web,
    transcriber: Transcriber,
    now: datetime,
) -> list[StageResult]:
    """Poll the feeds that are due, process the backlogs and sync the search index."""
    poll_results = poll_feeds(
        registry, client, snapshot_folder, catalog, now, only_due=True
    )
    backlog_results = process_backlogs(catalog, store, client, transcriber)
    return [*poll_results, *backlog_results, sync_index(catalog, index)]
