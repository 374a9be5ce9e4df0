"""DuckDB reference SQL for corpus queries with fully specified results.

These queries compare text directly rather than by hash.
"""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{_ALPHABET.upper()}', '{_ALPHABET}'), '{_WORD_PATTERN}') AS words
    FROM documents),
words AS (
    SELECT row_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_id, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS MATERIALIZED (
    SELECT row_id, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (row_id) GROUP BY ALL),
shared AS (
    SELECT a.row_id AS one, b.row_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM shared JOIN sizes a ON a.row_id = one JOIN sizes b ON b.row_id = other
    WHERE a.doc_id <> b.doc_id AND 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT links.doc_id, reached.other_id FROM links JOIN reached ON links.other_id = reached.doc_id
    WHERE reached.other_id < links.doc_id)
SELECT doc_id, n_shingles, component_id FROM sizes
LEFT JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, max([floor(256 * x::DOUBLE) FOR x IN embedding]) AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, coalesce(list_sum(
        [x[1]::BIGINT * x[2]::BIGINT FOR x IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

REPEATS_REMOVED = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
        regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words
    FROM documents),
words AS (
    SELECT row_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts),
passages AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS passage
    FROM words),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM passages),
judged AS (
    SELECT row_id, place, word, bool_or(repeats) OVER (
        PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_id) GROUP BY row_id, doc_id
"""
