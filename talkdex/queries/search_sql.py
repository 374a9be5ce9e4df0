"""DuckDB SQL equivalents of the search queries, without pruning."""

from talkdex.queries.shared_sql import (
    LATEST_CHUNK_ATTEMPTS,
    patched_episodes,
    postings,
    episodes_with_terms,
    terms_of,
)


def _top_ten_sql(queries_sql: str) -> str:
    return f"""
WITH postings AS {postings()},
corpus AS (
    SELECT count(*) AS n, avg(doc_len) AS avg_len
    FROM (SELECT DISTINCT episode_id, doc_len FROM postings)
), scores AS (
    SELECT q, episode_id, round(sum(
        ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * doc_len / avg_len))
    ), 6) AS score
    FROM (SELECT q, unnest({terms_of("q")}) AS term FROM ({queries_sql}))
    JOIN (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM postings) USING (term), corpus
    GROUP BY ALL)
SELECT q, CAST(row_number() OVER (PARTITION BY q ORDER BY score DESC, episode_id) AS INT) AS rank,
    episode_id, score
FROM scores QUALIFY rank <= 10
"""


SEARCH_POSTINGS = f"SELECT * FROM {postings()}"

SEARCH_TOP_K = _top_ten_sql("SELECT DISTINCT q FROM search_requests")

SEARCH_RESULTS = f"""
SELECT rank, episode_id, score, title, published, audio_url, transcription
FROM ({_top_ten_sql("SELECT 'Coffee tea coffee' AS q")}) JOIN episodes USING (episode_id)
"""

SEARCH_MATCH = f"""
SELECT episode_id, title, CAST(count(*) AS INT) AS n_terms, CAST(sum(tf) AS BIGINT) AS n_hits
FROM {postings()} JOIN episodes USING (episode_id)
WHERE term IN ('tea', 'café', 'null') GROUP BY ALL
"""

SEARCH_PHRASE = f"""
SELECT episode_id, title, published, count(*) AS n_matches, min(pos) AS first_pos
FROM (
    SELECT episode_id, title, published, unnest(range(len(terms))) AS pos,
        unnest(terms) AS term, unnest(terms[2:]) AS second_term, unnest(terms[3:]) AS third_term
    FROM {episodes_with_terms()})
WHERE term = 'cold' AND second_term = 'brew' AND third_term = 'coffee'
GROUP BY ALL
"""

SEARCH_MOMENTS = f"""
SELECT audio_id, chunk_idx, start_ms, end_ms, text,
    len([term FOR term IN {terms_of("text")} IF term IN ('coffee', 'tea')]) AS n_hits,
    title, audio_url
FROM {LATEST_CHUNK_ATTEMPTS} LEFT JOIN episodes ON episode_id = audio_id
WHERE ok AND n_hits > 0
"""

SEARCH_HIT_COUNTS = f"""
WITH searches AS (
    SELECT list_sort(list_distinct({terms_of("q")})) AS words,
        count(DISTINCT request_id) AS n_requests, max(requested_at) AS last_requested_at
    FROM search_requests GROUP BY words)
SELECT array_to_string(words, ' ') AS terms, n_requests, last_requested_at,
    count(DISTINCT episode_id) AS n_episodes
FROM (SELECT *, unnest(words) AS term FROM searches) LEFT JOIN {postings()} USING (term)
GROUP BY ALL
"""

SEARCH_INDEX_UPDATE = f"""
SELECT term, episode_id,
    CASE WHEN earlier.tf IS NULL THEN 'insert' WHEN later.tf IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    later.tf, later.doc_len
FROM {postings()} earlier
FULL JOIN {postings(patched_episodes("transcription", "transcript_patches"))} later USING (term, episode_id)
WHERE earlier.tf IS DISTINCT FROM later.tf OR earlier.doc_len IS DISTINCT FROM later.doc_len
"""

CATALOG_SEARCH = f"""
WITH fields AS (
    SELECT episode_id, unnest(['title', 'author', 'message', 'transcription']) AS field,
        unnest([title, author, message, nullif(transcription, 'null')]) AS text
    FROM episodes
), matches AS (
    SELECT episode_id, field, count(*) AS n_hits,
        count(*) FILTER (term = 'cold' AND next_term = 'brew') AS n_phrases
    FROM (
        SELECT episode_id, field, unnest(terms) AS term, unnest(terms[2:]) AS next_term
        FROM (SELECT *, {terms_of("text")} AS terms FROM fields))
    WHERE term IN ('cold', 'brew') GROUP BY ALL)
SELECT matches.*, title, published, audio_url FROM matches JOIN episodes USING (episode_id)
"""
