"""Jobs that import and export catalog episodes as search index JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from talkdex.operators import documents
from talkdex.operators.episodes import with_episode_id
from talkdex.operators.keyed import salted_left_join
from talkdex.session import checkpoint
from talkdex.sources.catalog import Catalog
from talkdex.sources.files import read_lines, write_lines
from talkdex.sources.tables import CompactingTable

REJECTED_LINES_SCHEMA = "line_id STRING, line STRING, reason STRING"
ID_MAP_SCHEMA = "old_id STRING, episode_id STRING, action STRING"


def scan_export(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Parse exported lines into typed episodes keyed by ``old_id`` and quarantine invalid lines."""
    parsed = checkpoint(documents.parse_documents(lines))
    rejects_table = CompactingTable(
        lines.sparkSession, rejects_path, REJECTED_LINES_SCHEMA
    )
    rejects_table.replace(parsed.filter(col("reason").isNotNull()))
    return documents.get_latest_documents(parsed)


def import_export(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Insert an export's new episodes with their progress, then save and return the ID mapping.

    The ``action`` for each ``old_id`` is ``inserted``, ``duplicate`` (the same episode was inserted
    from another old ID) or ``exists`` (it was already in the catalog).
    """
    episodes = checkpoint(
        with_episode_id(scan_export(lines, catalog.log_path("rejected_lines")))
    )
    deduplicated = checkpoint(documents.deduplicate_by_progress(episodes))
    inserted = catalog.insert_new(deduplicated)
    source_ids = deduplicated.join(inserted, "episode_id", "left_semi").select(
        "episode_id", col("old_id").alias("origin")
    )
    action = (
        when(col("origin").isNull(), "exists")
        .when(col("origin") == col("old_id"), "inserted")
        .otherwise("duplicate")
    )
    id_map = salted_left_join(
        episodes.select("old_id", "episode_id"), source_ids, ["episode_id"], "old_id"
    )
    id_map_table = CompactingTable(
        catalog.spark, catalog.log_path("id_map"), ID_MAP_SCHEMA
    )
    return id_map_table.append(id_map.withColumn("action", action)).drop("batch")


def export_documents(episodes: DataFrame, export_path: str) -> DataFrame:
    """Overwrite the export directory with one JSON line per episode and read it back."""
    write_lines(
        documents.to_documents(episodes), export_path, "episodes", key="episode_id"
    )
    return read_lines(episodes.sparkSession, export_path)
