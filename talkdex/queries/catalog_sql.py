"""DuckDB SQL equivalents of the catalog queries that do not require XML parsing."""

from talkdex.queries.shared_sql import (
    EPISODE_ID,
    ITEM_FIELDS,
    PENDING_EPISODES,
    patched_episodes,
)

EPISODE_FINGERPRINT = f"""
SELECT DISTINCT event_id, {EPISODE_ID} AS episode_id,
    CASE WHEN guid <> '' THEN 'guid' WHEN audio_url <> '' THEN 'audio_url'
        WHEN link <> '' THEN 'link' WHEN title <> '' THEN 'title' ELSE 'none' END AS id_source
FROM feed_events
"""

EPISODE_DEFAULTS = f"""
SELECT DISTINCT event_id, {EPISODE_ID} AS episode_id, feed_url, {ITEM_FIELDS},
    false AS downloaded, CAST(NULL AS TEXT) AS transcription, ingested_at
FROM feed_events
"""

CATALOG_INSERT_NEW = f"""
SELECT *, false AS is_new FROM episodes
UNION ALL
SELECT episode_id, feed_url, {ITEM_FIELDS}, false, NULL, ingested_at, true
FROM (SELECT *, {EPISODE_ID} AS episode_id FROM feed_events) ANTI JOIN episodes USING (episode_id)
QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY ingested_at, item_pos, event_id) = 1
"""

CATALOG_MARK_DOWNLOADED = (
    f"SELECT * FROM {patched_episodes('downloaded', 'download_patches')}"
)

CATALOG_SET_TRANSCRIPT = (
    f"SELECT * FROM {patched_episodes('transcription', 'transcript_patches')}"
)

CATALOG_COMPACT = f"""
SELECT * FROM {patched_episodes("downloaded", "download_patches", f"({CATALOG_SET_TRANSCRIPT})")}
"""

RUN_SUMMARY = """
SELECT count(*) AS n_writes, count(*) FILTER (failed) AS n_failed,
    count(DISTINCT episode_id) FILTER (NOT failed) AS n_episodes
FROM (
    SELECT DISTINCT patch_id, episode_id,
        transcription IS NULL OR episode_id NOT IN (SELECT episode_id FROM episodes) AS failed
    FROM transcript_patches)
"""

TRANSCRIPTION_BACKLOG = f"SELECT episode_id, feed_url FROM {PENDING_EPISODES}"

EPISODE_MISSED_EDITS = f"""
WITH latest AS (
    SELECT * FROM (SELECT *, {EPISODE_ID} AS episode_id FROM feed_events)
    QUALIFY row_number() OVER (
        PARTITION BY episode_id ORDER BY ingested_at DESC, item_pos, event_id) = 1)
SELECT * FROM (
    SELECT episode_id,
        unnest(['title', 'link', 'author', 'message', 'audio_url']) AS field,
        unnest([e.title, e.link, e.author, e.message, e.audio_url]) AS catalog_value,
        unnest([l.title, l.link, l.author, l.message, l.audio_url]) AS feed_value,
        l.ingested_at AS seen_at
    FROM episodes e JOIN latest l USING (episode_id))
WHERE catalog_value IS DISTINCT FROM feed_value
"""

EPISODE_REISSUE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.episode_id AS here, b.episode_id AS there
    FROM episodes a JOIN episodes b USING (audio_url) WHERE audio_url <> ''
    UNION
    SELECT a.episode_id, b.episode_id
    FROM episodes a JOIN episodes b USING (feed_url, guid) WHERE guid <> ''
), reach AS (
    SELECT episode_id, episode_id AS reached FROM episodes
    UNION
    SELECT episode_id, there FROM reach JOIN links ON here = reached)
SELECT episode_id, group_id,
    count(*) OVER members AS group_size, count(DISTINCT feed_url) OVER members AS n_feeds
FROM (SELECT episode_id, min(reached) AS group_id FROM reach GROUP BY ALL)
JOIN episodes USING (episode_id)
WINDOW members AS (PARTITION BY group_id)
"""


def _text_field_sql(field: str) -> str:
    return f"""json_extract_string(document, '$._source."{field}"')"""


def _timestamp_field_sql(field: str) -> str:
    rfc_3339 = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"TRY_CAST(regexp_extract(upper({_text_field_sql(field)}), '^{rfc_3339}$') AS TIMESTAMPTZ)"


CATALOG_SCAN = f"""
SELECT json_extract_string(document, '$._id') AS old_id, {_text_field_sql("Feed")} AS feed_url,
    {_text_field_sql("title")} AS title, {_text_field_sql("link")} AS link, {_text_field_sql("author")} AS author,
    {_timestamp_field_sql("published")} AS published, {_timestamp_field_sql("updated")} AS updated,
    {_text_field_sql("message")} AS message, {_text_field_sql("description")} AS description,
    {_text_field_sql("audiourl")} AS audio_url, {_text_field_sql("guid")} AS guid,
    CASE lower({_text_field_sql("downloaded")}) WHEN 'true' THEN true WHEN 'false' THEN false END
        AS downloaded,
    nullif({_text_field_sql("transcription")}, 'null') AS transcription, {_timestamp_field_sql("@timestamp")} AS ingested_at
FROM (SELECT line_id, TRY_CAST(line AS JSON) AS document FROM index_export)
WHERE json_type(document, '$._id') = 'VARCHAR' AND old_id <> ''
    AND json_type(document, '$._source.Feed') = 'VARCHAR' AND feed_url <> ''
QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY line_id DESC) = 1
"""

CATALOG_IMPORT = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY episode_id ORDER BY transcription IS NULL, downloaded IS NOT TRUE, old_id) AS n
    FROM (SELECT *, {EPISODE_ID} AS episode_id FROM ({CATALOG_SCAN}))
), saved AS (
    SELECT episode_id, downloaded, transcription, true AS existed FROM episodes
    UNION ALL
    SELECT episode_id, downloaded, transcription, false
    FROM ranked ANTI JOIN episodes USING (episode_id) WHERE n = 1)
SELECT old_id, episode_id,
    CASE WHEN existed THEN 'exists' WHEN n = 1 THEN 'inserted' ELSE 'duplicate' END AS action,
    saved.downloaded, saved.transcription
FROM ranked JOIN saved USING (episode_id)
"""
