"""Jobs that write workers' results into the catalog."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from talkdex.operators.patches import compute_patch_statuses
from talkdex.plans.results import StageResult
from talkdex.session import checkpoint
from talkdex.sources.catalog import Catalog
from talkdex.sources.index import IndexUpdate, SearchIndex
from talkdex.sources.tables import KeyedTable

_STATUSES_SCHEMA = "patch_id BIGINT, episode_id STRING, status INT, error STRING"


def status_table(catalog: Catalog, column: str) -> KeyedTable:
    """Return the audit table that records the status of every patch sent for ``column``."""
    path = catalog.log_path(f"{column}_statuses")
    return KeyedTable(catalog.spark, path, _STATUSES_SCHEMA, key=["patch_id"])


def patch_catalog(catalog: Catalog, column: str, patches: DataFrame) -> StageResult:
    """Apply a batch of patches to one column and record the status of each patch."""
    catalog.patch(column, patches)
    statuses = status_table(catalog, column).append(
        compute_patch_statuses(patches, catalog.ids(), column)
    )
    return StageResult(f"patch_{column}", statuses.drop("batch"))


def update_catalog_column(catalog: Catalog, column: str, values: DataFrame) -> None:
    """Patch ``column`` for the existing episodes in ``values``, with ``sent_at`` set to now."""
    patch_metadata = {"sent_at": lit(datetime.now(timezone.utc)), "patch_id": lit(0)}
    catalog.patch(column, values.withColumns(patch_metadata), ids_known=True)


def index_transcripts(
    catalog: Catalog, index: SearchIndex, patches: DataFrame
) -> IndexUpdate:
    """Write a batch of transcripts into the catalog and the index.

    The index is updated from the catalog rather than the patches, so a stale, late-arriving patch
    changes neither. The latest transcripts of the patched episodes are checkpointed so that change
    detection and indexing share one lookup.
    """
    patched = catalog.read_some(catalog.patch("transcription", patches))
    return index.update(checkpoint(patched.select("episode_id", "transcription")))
