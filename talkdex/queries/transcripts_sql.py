"""DuckDB SQL equivalents of the queries on logged chunk results."""

from talkdex.queries.shared_sql import LATEST_CHUNK_ATTEMPTS

TRANSCRIPT_JOIN = f"""
SELECT audio_id,
    string_agg(if(recognized, text, 'no_transcription_available'), ' ' ORDER BY chunk_idx)
        AS transcription,
    count(*) AS n_chunks, count(*) FILTER (NOT recognized) AS n_failed
FROM {LATEST_CHUNK_ATTEMPTS} GROUP BY audio_id
"""

TRANSCRIPT_FOLD = f"""
SELECT audio_id,
    string_agg(if(recognized, text || ' ', '<inaudible>'), '' ORDER BY chunk_idx) AS transcription
FROM {LATEST_CHUNK_ATTEMPTS} GROUP BY audio_id
"""

CHUNK_RETRY_LIST = f"""
SELECT audio_id, CAST(chunk_idx AS INT) AS chunk_idx,
    if(attempt IS NULL, 'missing', 'failed') AS reason, coalesce(attempt, 0) AS last_attempt
FROM (
    SELECT audio_id, unnest(generate_series(0, highest)) AS chunk_idx
    FROM (SELECT audio_id, max(chunk_idx) AS highest FROM chunk_texts GROUP BY audio_id))
LEFT JOIN {LATEST_CHUNK_ATTEMPTS} USING (audio_id, chunk_idx)
WHERE recognized IS NOT TRUE
"""

RECOGNITION_QUALITY = f"""
SELECT feed_url, count(DISTINCT audio_id) AS n_recordings, count(*) AS n_chunks,
    count(*) FILTER (NOT recognized) AS n_failed,
    count(*) FILTER (recognized AND attempt > 1) AS n_recovered,
    CAST(sum(end_ms - start_ms) AS BIGINT) AS audio_ms,
    CAST(sum(if(recognized, 0, end_ms - start_ms)) AS BIGINT) AS failed_ms,
    failed_ms / nullif(audio_ms, 0) AS failed_share
FROM {LATEST_CHUNK_ATTEMPTS} JOIN episodes ON episode_id = audio_id GROUP BY feed_url
"""
