"""Single-query search: BM25 ranking, and any-term, phrase or timestamped chunk matching."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    col,
    count,
    desc,
    get,
    lit,
    map_from_arrays,
)

from talkdex.functions import bm25
from talkdex.functions.binding import evaluate_once
from talkdex.functions.text import (
    may_contain_any,
    phrase_starts,
    tokenize_query,
    extract_terms,
)
from talkdex.operators.keyed import salted_left_join
from talkdex.operators.postings import EPISODE_TERM, build_postings, with_terms
from talkdex.operators.transcripts import get_latest_attempts
from talkdex.session import checkpoint

PAGE_SIZE = 10
MAX_PAGE_SIZE = 1_000


def score_episodes(episodes: DataFrame, query: str) -> DataFrame:
    """Run ``score_postings`` without a prebuilt index, in one pass over the transcripts."""
    query_terms = tokenize_query(episodes.sparkSession, query)
    return score_postings(checkpoint(build_postings(episodes, only=query_terms)), query)


def score_postings(postings: DataFrame, query: str) -> DataFrame:
    """Compute each matching episode's BM25 ``score``. Repeated query terms count each time."""
    query_tf = Counter(tokenize_query(postings.sparkSession, query))
    query_postings = postings.filter(
        col("term").isin(EPISODE_TERM, *query_tf) & (col("doc_len") > 0)
    )
    # One row per query term plus one for the corpus: small enough to inline as plan literals.
    totals = query_postings.groupBy("term").agg(
        count("*").alias("df"), F.sum("doc_len").alias("size")
    )
    term_stats = {row.term: row for row in totals.collect()}
    corpus_stats = term_stats.pop(EPISODE_TERM, None)
    if not term_stats:
        return query_postings.select("episode_id", lit(0.0).alias("score")).limit(0)

    def lookup_by_term(values: Sequence[int]) -> Column:
        return map_from_arrays(lit(list(term_stats)), lit(values))[col("term")]

    term_score = (
        lookup_by_term([query_tf[term] for term in term_stats])
        * bm25.inverse_document_frequency(
            lookup_by_term([row.df for row in term_stats.values()]), corpus_stats.df
        )
        * bm25.tf_saturation(
            col("tf"), col("doc_len"), corpus_stats.size / corpus_stats.df
        )
    )
    score = F.round(F.sum(term_score), bm25.SCORE_DECIMALS).alias("score")
    return (
        query_postings.filter(col("term").isin(*term_stats))
        .groupBy("episode_id")
        .agg(score)
    )


def build_result_page(
    scores: DataFrame, episodes: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``size`` hits with their ``rank`` and display columns.

    The hit ids are pushed down to the catalog scan so Parquet can skip non-matching data.
    """
    if not 0 < size <= MAX_PAGE_SIZE:
        raise ValueError(f"a result page holds 1 to {MAX_PAGE_SIZE} hits")
    hits = scores.orderBy(desc("score"), "episode_id").take(size)
    ids = [hit.episode_id for hit in hits]
    rank = array_position(lit(ids).cast("array<string>"), col("episode_id")).cast("int")
    score = get(lit([hit.score for hit in hits]).cast("array<double>"), rank - 1)
    display_cols = "title", "published", "audio_url", "transcription"
    page = episodes.filter(col("episode_id").isin(ids))
    return page.select(
        rank.alias("rank"), "episode_id", score.alias("score"), *display_cols
    )


def find_candidate_episodes(
    postings: DataFrame, query: str, match_all: bool = False
) -> DataFrame:
    """Return the ids of episodes containing any query term, or all of them if ``match_all``."""
    query_terms = set(tokenize_query(postings.sparkSession, query))
    match_counts = (
        postings.filter(col("term").isin(query_terms)).groupBy("episode_id").count()
    )
    is_candidate = col("count") >= (len(query_terms) if match_all else 1)
    return checkpoint(match_counts.filter(is_candidate).select("episode_id"))


def match_any(episodes: DataFrame, query: str) -> DataFrame:
    """Return episodes containing any query term, with distinct term and total hit counts."""
    query_terms = set(tokenize_query(episodes.sparkSession, query))
    candidates = with_terms(
        episodes.filter(may_contain_any("transcription", query_terms))
    )
    hits = candidates.withColumn(
        "hits", evaluate_once(F.filter("terms", lambda term: term.isin(query_terms)))
    )
    return hits.filter(F.size("hits") > 0).select(
        "episode_id",
        "title",
        F.size(array_distinct("hits")).alias("n_terms"),
        F.size("hits").cast("long").alias("n_hits"),
    )


def match_phrase(episodes: DataFrame, phrase: str) -> DataFrame:
    """Return episodes containing the exact phrase, with the match count and first position."""
    phrase_terms = tokenize_query(episodes.sparkSession, phrase)
    prefilter_terms = sorted(phrase_terms, key=len)[-1:]
    candidates = with_terms(
        episodes.filter(may_contain_any("transcription", prefilter_terms))
    )
    matches = candidates.withColumn(
        "starts", evaluate_once(phrase_starts(col("terms"), phrase_terms))
    )
    return matches.filter(F.size("starts") > 0).select(
        "episode_id",
        "title",
        "published",
        F.size("starts").cast("long").alias("n_matches"),
        array_min("starts").cast("long").alias("first_pos"),
    )


def match_moments(chunk_texts: DataFrame, episodes: DataFrame, query: str) -> DataFrame:
    """Return transcribed chunks containing a query term, with time offsets for playback."""
    query_terms = set(tokenize_query(episodes.sparkSession, query))
    n_hits = F.size(
        F.filter(extract_terms("text"), lambda term: term.isin(query_terms))
    ).cast("long")
    matching_chunks = (
        get_latest_attempts(chunk_texts.drop("recognized_at"))
        .filter(col("ok") & may_contain_any("text", query_terms))
        .select(
            "audio_id",
            "chunk_idx",
            "start_ms",
            "end_ms",
            "text",
            evaluate_once(n_hits).alias("n_hits"),
        )
        .filter(col("n_hits") > 0)
    )
    metadata = episodes.select(
        col("episode_id").alias("audio_id"), "title", "audio_url"
    )
    return salted_left_join(
        checkpoint(matching_chunks), metadata, ["audio_id"], spread_by="chunk_idx"
    )
