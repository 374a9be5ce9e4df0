"""DuckDB SQL equivalents of the feed queries that do not require XML parsing."""

from talkdex.queries.shared_sql import NOW

FEED_REGISTRY = """
SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS feed_url, 3600 AS interval_s
FROM feed_lines WHERE feed_url <> ''
"""

FEEDS_DUE = f"""
SELECT r.feed_url, max(s.fetched_at) AS last_fetched_at,
    greatest(last_fetched_at + INTERVAL 3600 SECOND, {NOW}) AS next_poll_at,
    next_poll_at = {NOW} AS due
FROM ({FEED_REGISTRY}) r
LEFT JOIN feed_snapshots s ON s.feed_url = r.feed_url AND s.fetched_at <= {NOW}
GROUP BY r.feed_url
"""

FEED_POLL_GAPS = """
SELECT *, (epoch_us(fetched_at) - epoch_us(previous_at) - 3600000000) / 1e6 AS late_s
FROM (
    SELECT *, lag(fetched_at) OVER (PARTITION BY feed_url ORDER BY fetched_at) AS previous_at
    FROM (SELECT DISTINCT feed_url, fetched_at FROM feed_snapshots))
WHERE late_s > 0
"""
