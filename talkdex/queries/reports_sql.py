"""DuckDB SQL equivalents of the reports, and exact baselines for the approximate reports."""

from talkdex.queries.shared_sql import (
    RECENT_EPISODES,
    month_of,
    postings,
    episodes_with_terms,
)

CATALOG_TIME_RANGE = f"""
SELECT episode_id, feed_url, title, author, published, audio_url, downloaded FROM {RECENT_EPISODES}
"""

CATALOG_ROLLUP = f"""
SELECT feed_url, {month_of("published")} AS month, count(*) AS n_episodes,
    count(*) FILTER (downloaded) AS n_downloaded,
    count(*) FILTER (transcription <> 'null') AS n_transcribed
FROM {RECENT_EPISODES} GROUP BY ALL
"""

DASHBOARD_PANELS = f"""
WITH views(view_name, first_day, last_day, one_feed, with_words) AS (VALUES
    ('show', '2009-01-01', '2024-01-01', true, false),
    ('words', '2017-06-15', '2023-06-15', false, true),
    ('both', '2014-01-01', '2024-01-01', true, true)
), kept AS (
    SELECT view_name, episode_id, downloaded, transcription,
        unnest(['month', 'feed', 'author', 'total']) AS panel,
        unnest([strftime({month_of("published")}, '%Y-%m'), feed_url, coalesce(author, ''), 'all'])
            AS bucket
    FROM episodes, views
    WHERE epoch_us(published) BETWEEN epoch_us(first_day::DATE) AND epoch_us(last_day::DATE)
        AND (NOT one_feed OR feed_url = 'https://feeds.velmora-network.example/all-shows.xml')
        AND (NOT with_words OR episode_id IN (
            SELECT episode_id FROM {postings()} WHERE term IN ('coffee', 'tea', 'brumvelo')))
    UNION ALL SELECT view_name, NULL, NULL, NULL, 'total', 'all' FROM views)
SELECT view_name, panel, bucket, count(episode_id) AS n_episodes,
    count(*) FILTER (downloaded) AS n_downloaded,
    count(*) FILTER (transcription <> 'null') AS n_transcribed
FROM kept GROUP BY ALL
"""

TERM_TREND = f"""
SELECT term, month, count(*) AS n_indexed, count(tf) AS n_matching,
    CAST(coalesce(sum(tf), 0) AS BIGINT) AS n_hits, n_matching / n_indexed AS share
FROM (
    SELECT episode_id, {month_of("published")} AS month, unnest(['coffee', 'tea', 'brumvelo']) term
    FROM {episodes_with_terms(RECENT_EPISODES)})
LEFT JOIN {postings()} USING (term, episode_id)
GROUP BY term, month
"""

BRAND_MENTIONS = f"""
WITH words AS (
    SELECT episode_id, feed_url, published, unnest(terms) AS term, unnest(terms[2:]) AS next_term
    FROM {episodes_with_terms()})
SELECT brand, feed_url, count(*) AS n_mentions, count(DISTINCT episode_id) AS n_episodes,
    min(published) AS first_published, max(published) AS last_published
FROM (SELECT *, unnest([term, term || ' ' || next_term]) AS brand FROM words)
WHERE brand IN ('brumvelo', 'tazzorin socks', 'nimvora bank', 'okkelby', 'vélunda')
GROUP BY ALL
"""

FEED_KEYWORDS = f"""
WITH counts AS (
    SELECT feed_url, term, CAST(sum(tf) AS BIGINT) AS n
    FROM {postings()} JOIN episodes USING (episode_id) GROUP BY ALL
), scored AS (
    SELECT *, round(n * ln(
        (SELECT count(DISTINCT feed_url) FROM counts) / count(*) OVER (PARTITION BY term)), 6) score
    FROM counts)
SELECT feed_url,
    CAST(row_number() OVER (PARTITION BY feed_url ORDER BY score DESC, term) AS INT) AS rank,
    term, n, score
FROM scored QUALIFY rank <= 10
"""

ALL_SHOW_SIMILARITIES = f"""
WITH counts AS (
    SELECT feed_url, term, sum(tf) AS n
    FROM {postings()} JOIN episodes USING (episode_id) GROUP BY ALL
), scored AS (
    SELECT *, n * ln(
        (SELECT count(DISTINCT feed_url) FROM counts) / count(*) OVER (PARTITION BY term)) AS score
    FROM counts QUALIFY score > 0
), units AS (
    SELECT *, score / sqrt(sum(score * score) OVER (PARTITION BY feed_url)) AS weight FROM scored)
SELECT a.feed_url, b.feed_url AS similar_feed_url, sum(a.weight * b.weight) AS similarity
FROM units a JOIN units b ON a.term = b.term AND a.feed_url <> b.feed_url
GROUP BY ALL
"""

FEED_PROFILE = f"""
WITH gaps AS (
    SELECT feed_url, micros - lag(micros) OVER (PARTITION BY feed_url ORDER BY micros) AS gap
    FROM (SELECT DISTINCT feed_url, epoch_us(published) AS micros FROM {RECENT_EPISODES}))
SELECT * FROM (
    SELECT feed_url, count(*) AS n_episodes,
        min(published) AS first_published, max(published) AS last_published,
        first(title ORDER BY published DESC, episode_id) AS latest_title
    FROM {RECENT_EPISODES} GROUP BY feed_url)
JOIN (SELECT feed_url, median(gap / 86400e6) AS median_gap_days FROM gaps GROUP BY feed_url)
USING (feed_url)
"""

EXACT_CARDINALITIES = f"""
SELECT coalesce(year, 'all') AS period, count(DISTINCT episode_id) AS n_episodes,
    count(DISTINCT feed_url) AS n_feeds, count(DISTINCT author) AS n_authors,
    count(DISTINCT term) AS n_terms
FROM (SELECT *, strftime({month_of("published")}, '%Y') AS year FROM {RECENT_EPISODES})
LEFT JOIN {postings()} USING (episode_id)
GROUP BY ROLLUP (year)
"""

SORTED_INGEST_LAGS = f"""
SELECT {month_of("ingested_at")} AS month, list(lag_s ORDER BY lag_s) AS lags
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(published)) / 1e6 AS lag_s FROM episodes)
WHERE lag_s >= 0 GROUP BY month
"""

EXACT_TERM_COUNTS = (
    f"SELECT term, CAST(sum(tf) AS BIGINT) AS n FROM {postings()} GROUP BY term"
)
