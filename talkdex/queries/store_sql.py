"""DuckDB SQL equivalents of the audio store and download queries."""

from talkdex.queries.shared_sql import PENDING_EPISODES, STORED_OBJECTS

AUDIO_INVENTORY = f"SELECT audio_id, path, length, modified_at FROM {STORED_OBJECTS}"

AUDIO_GLOB_SCAN = r"""
SELECT path, modified_at, length, sha256(content) AS sha256 FROM audio_files
WHERE length > 0 AND regexp_matches(path, '(^|/)show[^/]*\.wav$')
    AND NOT regexp_matches(path, '(^|/)[._]')
"""

AUDIO_READ_BY_KEY = f"""
SELECT episode_id,
    CASE WHEN audio_id IS NULL THEN 'missing' WHEN content IS NULL THEN 'archived' ELSE 'read' END
        AS outcome,
    octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM {PENDING_EPISODES} LEFT JOIN {STORED_OBJECTS} ON audio_id = episode_id
"""

DOWNLOAD_BACKLOG = f"""
SELECT episode_id, audio_url, downloaded FROM episodes
WHERE audio_url IS NOT NULL AND episode_id NOT IN (SELECT audio_id FROM {STORED_OBJECTS})
"""

BACKLOG_COUNT = f"""
SELECT count(*) AS n_pending, count(audio_id) AS n_stored,
    CAST(coalesce(sum(length), 0) AS BIGINT) AS stored_bytes
FROM {PENDING_EPISODES} LEFT JOIN {STORED_OBJECTS} ON audio_id = episode_id
"""


def _resolve_redirects_sql(episodes_sql: str, responses_table: str) -> str:
    return f"""
WITH RECURSIVE answers AS (
    SELECT url, status, redirect_url, octet_length(body) AS size,
        status IN (301, 302, 303, 307, 308) AND redirect_url IS NOT NULL AS redirects
    FROM {responses_table}
), walk AS (
    SELECT audio_url, count(*) AS n_episodes, 0 AS hops, audio_url AS final_url
    FROM ({episodes_sql}) GROUP BY audio_url
    UNION ALL
    SELECT audio_url, n_episodes, hops + 1, redirect_url
    FROM walk JOIN answers ON url = final_url WHERE redirects AND hops < 30)
SELECT walk.*, status,
    CASE WHEN status IS NULL THEN 'unreachable' WHEN redirects THEN 'too_many'
        WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN coalesce(size, 0) = 0 THEN 'empty' ELSE 'ok' END AS outcome
FROM walk LEFT JOIN answers ON url = final_url
QUALIFY hops = max(hops) OVER (PARTITION BY audio_url)
"""


def _audio_problem_sql(content_col: str) -> str:
    content_hex = f"hex({content_col})"
    n_bytes = f"octet_length({content_col})"
    return f"""
    CASE WHEN {content_hex}[1:2] = hex('<') THEN 'web_page'
        WHEN {content_hex}[1:8] = hex('RIFF') AND ({n_bytes} < 8 OR {n_bytes} < 8 + TRY_CAST(
            '0x' || {content_hex}[15:16] || {content_hex}[13:14] || {content_hex}[11:12] || {content_hex}[9:10] AS BIGINT))
        THEN 'cut_off' END"""


AUDIO_URL_RESOLVE = _resolve_redirects_sql(DOWNLOAD_BACKLOG, "http_responses")

# Download error messages are free-form text, so this query omits the error column.
DOWNLOADED_OBJECTS = f"""
SELECT episode_id, outcome = 'ok' AS downloaded,
    octet_length(body) AS n_bytes, sha256(body) AS sha256
FROM ({DOWNLOAD_BACKLOG}) JOIN ({AUDIO_URL_RESOLVE}) USING (audio_url)
LEFT JOIN http_responses ON url = CASE WHEN outcome = 'ok' THEN final_url END
"""

DOWNLOAD_MISSING_AUDIO = f"""
SELECT e.episode_id, d.episode_id IS NOT NULL AS attempted,
    coalesce(d.downloaded, e.downloaded) AS downloaded, coalesce(length, n_bytes) AS stored_bytes
FROM episodes e LEFT JOIN ({DOWNLOADED_OBJECTS}) d ON d.episode_id = e.episode_id
LEFT JOIN {STORED_OBJECTS} ON audio_id = e.episode_id
"""

STORE_RECONCILE = f"""
SELECT coalesce(o.audio_id, episode_id) AS audio_id,
    CASE WHEN episode_id IS NULL THEN 'orphan'
        WHEN o.audio_id IS NOT NULL AND downloaded IS NOT TRUE THEN 'flag_lost'
        WHEN o.audio_id IS NULL AND downloaded THEN 'object_missing' END AS problem,
    feed_url, length
FROM episodes FULL JOIN {STORED_OBJECTS} o ON o.audio_id = episode_id
WHERE problem IS NOT NULL
"""

STORE_BAD_AUDIO = f"""
SELECT episode_id, {_audio_problem_sql("content")} AS problem, octet_length(content) AS n_bytes, audio_url
FROM {STORED_OBJECTS} JOIN episodes ON audio_id = episode_id
WHERE problem IS NOT NULL
"""

REFETCHED_BAD_AUDIO = f"""
SELECT episode_id, problem, verdict AS outcome, octet_length(kept) AS n_bytes, sha256(kept) sha256
FROM (
    SELECT episode_id, problem,
        CASE WHEN r.outcome IS DISTINCT FROM 'ok' THEN 'failed'
            WHEN {_audio_problem_sql("body")} IS NULL THEN 'repaired' ELSE 'still_bad' END AS verdict,
        CASE WHEN verdict = 'repaired' THEN body ELSE content END AS kept
    FROM ({STORE_BAD_AUDIO}) JOIN {STORED_OBJECTS} ON audio_id = episode_id
    LEFT JOIN ({_resolve_redirects_sql(STORE_BAD_AUDIO, "refetch_responses")}) r USING (audio_url)
    LEFT JOIN refetch_responses ON url = final_url)
"""

DOWNLOAD_HOST_FAILURES = """
SELECT lower(coalesce(regexp_extract(audio_url, '://([^/:?#]*)', 1), '')) AS host,
    count(*) AS n_attempts, count(*) FILTER (NOT p.downloaded) AS n_failed,
    count(DISTINCT episode_id) AS n_episodes,
    count(*) FILTER (age = 1 AND NOT p.downloaded) AS n_still_failing
FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY sent_at DESC, patch_id DESC) age
    FROM (SELECT DISTINCT * FROM download_patches WHERE downloaded IS NOT NULL)
) p JOIN episodes USING (episode_id)
GROUP BY host
"""
