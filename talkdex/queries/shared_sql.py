"""DuckDB SQL fragments shared by several queries."""

NOW = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
ITEM_FIELDS = (
    "title, link, author, published, updated, message, description, audio_url, guid"
)

EPISODE_ID = """sha256(
    feed_url || chr(31)
    || coalesce(nullif(guid, ''), nullif(audio_url, ''), nullif(link, ''), nullif(title, ''), '')
    || chr(31) || coalesce(CAST(epoch_us(date_trunc('second', published)) // 1000000 AS TEXT), ''))
"""

RECENT_EPISODES = f"""(
    SELECT * FROM episodes WHERE published BETWEEN TIMESTAMPTZ '2014-01-01 00:00:00+00' AND {NOW})
"""

PENDING_EPISODES = """(
    SELECT * FROM episodes WHERE downloaded AND coalesce(transcription, 'null') = 'null')
"""

STORED_OBJECTS = """(
    SELECT split_part(path, '/', 4) AS audio_id, * FROM audio_objects
    WHERE length > 0 AND regexp_full_match(path, 'store://episode-audio/[^/._][^/]*'))
"""

LATEST_CHUNK_ATTEMPTS = """(
    SELECT *, coalesce(ok, false) AND text IS NOT NULL AS recognized FROM chunk_texts
    QUALIFY row_number() OVER (PARTITION BY audio_id, chunk_idx ORDER BY attempt DESC) = 1)
"""


def month_of(timestamp_expr: str) -> str:
    """Build SQL that truncates a timestamp expression to the first day of its UTC month."""
    return (
        f"CAST(date_trunc('month', make_timestamp(epoch_us({timestamp_expr}))) AS DATE)"
    )


def terms_of(text_expr: str) -> str:
    """Build SQL that tokenizes a text expression into a list of lowercase terms."""
    return rf"regexp_extract_all(lower({text_expr}), '[\p{{L}}\p{{N}}_]+(?:[''’]\p{{L}}+)*')"


def episodes_with_terms(episodes: str = "episodes") -> str:
    """Build a subquery that tokenizes transcripts into ``terms``, dropping episodes with none."""
    return f"""(
    SELECT *, {terms_of("transcription")} AS terms FROM {episodes}
    WHERE transcription <> 'null' AND len(terms) > 0)"""


def postings(episodes: str = "episodes") -> str:
    """Build a subquery of the inverted-index postings for the episodes' transcripts."""
    return f"""(
    SELECT term, episode_id, count(*) AS tf, doc_len
    FROM (SELECT episode_id, len(terms) AS doc_len, unnest(terms) AS term FROM {episodes_with_terms(episodes)})
    GROUP BY ALL)"""


def patched_episodes(column: str, patches: str, episodes: str = "episodes") -> str:
    """Build a subquery that applies each episode's latest non-null patch to ``column``."""
    return f"""(
    SELECT e.* REPLACE (coalesce(p.{column}, e.{column}) AS {column})
    FROM {episodes} e LEFT JOIN (
        SELECT * FROM {patches} WHERE {column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY sent_at DESC, patch_id DESC) = 1
    ) p ON p.episode_id = e.episode_id)"""
