"""DuckDB SQL batch queries that reproduce the final results of the streaming queries."""

from talkdex.queries.shared_sql import EPISODE_ID, patched_episodes, postings
from talkdex.queries.transcripts_sql import TRANSCRIPT_FOLD

_WITH_TRANSCRIPTS = patched_episodes("transcription", "transcript_patches")

PATCHED_CATALOG = f"""
SELECT episode_id, title, downloaded, transcription
FROM {patched_episodes("downloaded", "download_patches", _WITH_TRANSCRIPTS)}
"""

PATCHED_TERM_TOTALS = f"""
SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS total_tf
FROM {postings(_WITH_TRANSCRIPTS)} GROUP BY term
"""

ASSEMBLED_TRANSCRIPTS = f"""
SELECT * FROM ({TRANSCRIPT_FOLD}) JOIN (
    SELECT audio_id, count(DISTINCT chunk_idx) AS n_chunks,
        list_has_all(list(chunk_idx), generate_series(0, max(chunk_idx))) AS gapless,
        max(recognized_at) AS updated_at
    FROM chunk_texts GROUP BY audio_id
) USING (audio_id)
"""

HOURLY_INGEST_COUNTS = f"""
SELECT feed_url, to_timestamp(floor(epoch_us(ingested_at) / 3600e6) * 3600) AS hour_start,
    count(DISTINCT event_id) AS n_events, count(DISTINCT id) AS n_episodes,
    count(DISTINCT id) FILTER (id NOT IN (SELECT episode_id FROM episodes)) AS n_unknown
FROM (SELECT *, {EPISODE_ID} AS id FROM feed_events) GROUP BY ALL
"""
