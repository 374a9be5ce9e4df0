"""Queries for the audio store and audio downloads.

For a file-based store, the same jobs run as ``talkdex download-audio``, ``reconcile`` and
``check-audio``. Use ``talkdex.sources.files.read_recordings`` to scan a real directory tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from talkdex.operators import storage
from talkdex.operators.episodes import get_transcription_backlog
from talkdex.operators.patches import count_failures_by_host
from talkdex.plans import download
from talkdex.queries.dataset import RECORDING_PATTERN, DataSet
from talkdex.sources.files import select_files
from talkdex.sources.store import AudioStore


def audio_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored objects by episode id, without their content."""
    return DataSet(spark, data_dir).store().inventory()


def audio_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List standalone recordings that match the glob pattern, with their content hashes."""
    files = select_files(
        DataSet(spark, data_dir).table("audio_files"), RECORDING_PATTERN
    )
    return files.select(
        "path", "modified_at", "length", sha2("content", 256).alias("sha256")
    )


def audio_read_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read outcome, size and hash of each pending episode's recording."""
    dataset = DataSet(spark, data_dir)
    backlog = get_transcription_backlog(dataset.table("episodes"))
    return _read_stored_digests(dataset.store(), backlog)


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes whose audio is not in the store yet."""
    dataset = DataSet(spark, data_dir)
    backlog = storage.get_download_backlog(
        dataset.table("episodes"), dataset.store().inventory()
    )
    return backlog.select("episode_id", "audio_url", "downloaded")


def backlog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the transcription backlog."""
    dataset = DataSet(spark, data_dir)
    pending = storage.get_pending_audio(
        dataset.table("episodes"), dataset.store().inventory()
    )
    return storage.summarize_backlog(pending)


def audio_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download missing audio to the store and return the persisted result for each episode."""
    dataset = DataSet(spark, data_dir)
    backlog = download_backlog(spark, data_dir)
    return download.copy_audio(
        backlog, dataset.web(), dataset.store(), dataset.output("downloads")
    ).rows


def audio_url_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirects for URLs in the download backlog and report why any would fail."""
    return download.diagnose_urls(
        download_backlog(spark, data_dir), DataSet(spark, data_dir).web()
    )


def download_missing_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the download job and return each episode's ``downloaded`` flag and stored size."""
    dataset = DataSet(spark, data_dir)
    catalog = dataset.catalog()
    store = dataset.store()
    attempts = download.download_missing(catalog, store, dataset.web()).rows
    return (
        catalog.progress()
        .join(
            attempts.select("episode_id", lit(True).alias("attempted")),
            "episode_id",
            "left",
        )
        .join(storage.get_object_lengths(store.inventory()), "episode_id", "left")
        .fillna(False, "attempted")
        .select(
            "episode_id", "attempted", "downloaded", col("length").alias("stored_bytes")
        )
    )


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair lost download flags and return the catalog/store mismatches found before repair."""
    dataset = DataSet(spark, data_dir)
    return download.reconcile(dataset.catalog(), dataset.store())


def store_bad_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the episodes whose stored audio is an error page or is truncated."""
    dataset = DataSet(spark, data_dir)
    return download.find_bad_audio(dataset.catalog(), dataset.store())


def store_refetch_bad_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch invalid audio and return each outcome with the current stored size and hash."""
    dataset = DataSet(spark, data_dir)
    store = dataset.store()
    web = dataset.web("refetch_responses")
    outcomes = download.refetch_bad_audio(dataset.catalog(), store, web).rows.drop(
        "error"
    )
    digests = _read_stored_digests(store.listed_once(), outcomes).drop("outcome")
    return outcomes.join(digests, "episode_id")


def download_host_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed downloads and episodes still missing audio for each media host."""
    dataset = DataSet(spark, data_dir)
    return count_failures_by_host(
        dataset.table("download_patches"), dataset.table("episodes")
    )


def _read_stored_digests(store: AudioStore, episodes: DataFrame) -> DataFrame:
    audio_ids = episodes.select(col("episode_id").alias("audio_id"))
    return store.read(audio_ids, storage.digested).withColumnRenamed(
        "audio_id", "episode_id"
    )
