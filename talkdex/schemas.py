"""Explicit schemas for the tables shared between jobs. Schemas are never inferred from data."""

_ITEM_SCHEMA = (
    "title STRING, link STRING, author STRING, published TIMESTAMP, updated TIMESTAMP, "
    "message STRING, description STRING, audio_url STRING, guid STRING"
)

LINES = "line_id BIGINT, line STRING"
REGISTRY = "feed_url STRING, interval_s INT"
SNAPSHOTS = "poll_id BIGINT, feed_url STRING, fetched_at TIMESTAMP, status INT, body STRING, error STRING"
FEED_EVENTS = f"event_id BIGINT, feed_url STRING, ingested_at TIMESTAMP, item_pos INT, {_ITEM_SCHEMA}"
EPISODES = (
    f"episode_id STRING, feed_url STRING, {_ITEM_SCHEMA}, "
    "downloaded BOOLEAN, transcription STRING, ingested_at TIMESTAMP"
)
DOWNLOAD_PATCHES = (
    "patch_id BIGINT, episode_id STRING, downloaded BOOLEAN, sent_at TIMESTAMP"
)
TRANSCRIPT_PATCHES = (
    "patch_id BIGINT, episode_id STRING, transcription STRING, sent_at TIMESTAMP"
)
HTTP_RESPONSES = "url STRING, status INT, redirect_url STRING, content_type STRING, body BINARY, error STRING"
FILES = "path STRING, modified_at TIMESTAMP, length BIGINT, content BINARY"
CHUNK_TEXTS = (
    "audio_id STRING, chunk_idx INT, attempt INT, start_ms BIGINT, end_ms BIGINT, "
    "text STRING, ok BOOLEAN, recognized_at TIMESTAMP"
)
SEARCH_REQUESTS = "request_id BIGINT, requested_at TIMESTAMP, q STRING"

# Maps each patchable catalog column to its patch schema.
PATCHES = {"downloaded": DOWNLOAD_PATCHES, "transcription": TRANSCRIPT_PATCHES}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema. Nested types are not supported."""
    return [column.split()[0] for column in schema.split(",")]


ITEM_COLUMNS = column_names(_ITEM_SCHEMA)
EPISODE_COLUMNS = column_names(EPISODES)
