"""Jobs that download audio to the store and keep the catalog's ``downloaded`` flags in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    when,
)

from talkdex.operators import storage
from talkdex.plans.results import StageResult
from talkdex.plans.updates import update_catalog_column
from talkdex.session import checkpoint
from talkdex.sources.catalog import Catalog
from talkdex.sources.store import AudioStore
from talkdex.sources.tables import CompactingTable
from talkdex.sources.web import Web, classify_response

MAX_REDIRECTS = 30

DOWNLOADS_SCHEMA = (
    "episode_id STRING, downloaded BOOLEAN, n_bytes BIGINT, sha256 STRING, error STRING"
)
MISMATCHES_SCHEMA = "audio_id STRING, problem STRING, feed_url STRING, length BIGINT"
BAD_AUDIO_SCHEMA = "episode_id STRING, problem STRING, n_bytes BIGINT, audio_url STRING"
REFETCHES_SCHEMA = "episode_id STRING, problem STRING, outcome STRING, error STRING"


def copy_audio(
    episodes: DataFrame, client: Web, store: AudioStore, results_path: str
) -> StageResult:
    """Download each episode's ``audio_url`` to the store and save one result per episode.

    Only non-empty 2xx responses are stored. Each response body is fetched and written to the store
    within the same task.
    """
    results = store.put(_request_audio(episodes, client)).withColumns(
        {"episode_id": col("audio_id"), "downloaded": col("error").isNull()}
    )
    saved = CompactingTable(store.spark, results_path, DOWNLOADS_SCHEMA).append(results)
    store.note_stored(saved.withColumnRenamed("episode_id", "audio_id"))
    return StageResult("download", saved.drop("batch"))


def _request_audio(episodes: DataFrame, client: Web) -> DataFrame:
    """Fetch each ``audio_url`` and return its ``content`` or ``error``, keyed by ``audio_id``."""
    requests = episodes.select(
        col("episode_id").alias("audio_id"), col("audio_url").alias("url")
    )
    outcome = classify_response()
    error_message = concat_ws(
        ": ", outcome, coalesce("error", col("status").cast("string"))
    )
    return client.get(requests, "audio_id", MAX_REDIRECTS).select(
        "audio_id",
        when(outcome == "ok", col("body")).alias("content"),
        when(outcome != "ok", error_message).alias("error"),
    )


def download_missing(catalog: Catalog, store: AudioStore, client: Web) -> StageResult:
    """Download missing audio and update the ``downloaded`` flag of each attempted episode.

    The backlog is based on the store inventory, so a restart skips audio that is already stored.
    The catalog is read once to get both the URLs and current flags of episodes without audio.
    """
    episodes = catalog.progress().select("episode_id", "audio_url", "downloaded")
    missing = checkpoint(
        storage.get_download_backlog(episodes, store.inventory(), need_url=False)
    )
    backlog = missing.filter(col("audio_url").isNotNull())
    result = copy_audio(backlog, client, store, catalog.log_path("downloads"))
    flags = result.rows.select("episode_id", "downloaded")
    update_catalog_column(
        catalog,
        "downloaded",
        flags.join(missing, ["episode_id", "downloaded"], "left_anti"),
    )
    return result


def read_download_attempts(catalog: Catalog) -> DataFrame:
    """Read the results of all download runs as patches, with ``patch_id`` as the ordering key."""
    log = CompactingTable(
        catalog.spark, catalog.log_path("downloads"), DOWNLOADS_SCHEMA
    ).read()
    sent_at = lit(None).cast("timestamp").alias("sent_at")
    return log.select(
        col("batch").alias("patch_id"), "episode_id", "downloaded", sent_at
    )


def reconcile(catalog: Catalog, store: AudioStore) -> DataFrame:
    """Save and return catalog/store mismatches, and restore lost ``downloaded`` flags.

    An episode that is stored but not flagged is in neither backlog, so it would never be processed.
    """
    table = CompactingTable(
        catalog.spark, catalog.log_path("disagreements"), MISMATCHES_SCHEMA
    )
    mismatches = table.replace(
        storage.find_mismatches(catalog.progress(), store.inventory())
    )
    unflagged = mismatches.filter(col("problem") == "flag_lost").withColumnRenamed(
        "audio_id", "episode_id"
    )
    update_catalog_column(
        catalog, "downloaded", unflagged.withColumn("downloaded", lit(True))
    )
    return mismatches.drop("batch")


def find_bad_audio(catalog: Catalog, store: AudioStore) -> DataFrame:
    """Save and return the episodes to refetch because their audio is invalid or truncated."""
    table = CompactingTable(
        catalog.spark, catalog.log_path("bad_audio"), BAD_AUDIO_SCHEMA
    )
    urls = catalog.progress().select("episode_id", "audio_url")
    invalid_audio = store.read_all(storage.bad_audio).withColumnRenamed(
        "audio_id", "episode_id"
    )
    return table.replace(invalid_audio.join(urls, "episode_id")).drop("batch")


def refetch_bad_audio(catalog: Catalog, store: AudioStore, client: Web) -> StageResult:
    """Refetch the episodes returned by ``find_bad_audio`` and save each ``outcome``.

    The outcome is ``failed``, ``still_bad`` or ``repaired``. Downloads are validated before they
    are stored, so only a valid one overwrites the old object and flags its episode as downloaded.
    """
    invalid_audio = find_bad_audio(catalog, store)
    downloads = _request_audio(invalid_audio.dropna(subset="audio_url"), client)
    downloads = downloads.withColumn("again", storage.detect_audio_problem())
    rejection_reason = coalesce(
        "error", concat(lit("the new copy is bad too: "), "again")
    )
    write_results = store.put(downloads.withColumn("error", rejection_reason))
    write_results = write_results.select(
        col("audio_id").alias("episode_id"), "again", "error"
    )
    error = when(isnull("audio_url"), "no audio URL").otherwise(col("error"))
    outcome = when(error.isNull(), "repaired").when(isnull("again"), "failed")
    outcomes = invalid_audio.join(write_results, "episode_id", "left").withColumns(
        {"outcome": outcome.otherwise("still_bad"), "error": error}
    )
    saved = CompactingTable(
        catalog.spark, catalog.log_path("refetches"), REFETCHES_SCHEMA
    ).append(outcomes)
    repaired = saved.filter(col("outcome") == "repaired")
    update_catalog_column(
        catalog, "downloaded", repaired.withColumn("downloaded", lit(True))
    )
    return StageResult("refetch", saved.drop("batch"))


def diagnose_urls(backlog: DataFrame, client: Web) -> DataFrame:
    """Report the redirects and final outcome for each distinct audio URL in a download backlog."""
    urls = backlog.groupBy(col("audio_url").alias("url")).agg(
        count("*").alias("n_episodes")
    )
    return client.get(urls, "url", MAX_REDIRECTS).select(
        col("url").alias("audio_url"),
        "n_episodes",
        "hops",
        "final_url",
        "status",
        classify_response().alias("outcome"),
    )
