"""Search episode metadata and transcripts using a positional inverted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from talkdex.functions.binding import evaluate_once
from talkdex.functions.episodes import finished_transcript
from talkdex.functions.text import tokenize_query, extract_terms
from talkdex.operators.keyed import keep_keys
from talkdex.operators.postings import EPISODE_TERM
from talkdex.session import checkpoint

FIELDS = ("title", "author", "message", "transcription")


def field_text_columns() -> dict[str, Column]:
    """Return each searchable field's text, with nulls and pending transcripts as empty strings."""
    texts = {name: col(name) for name in FIELDS} | {
        "transcription": finished_transcript()
    }
    return {name: coalesce(text, lit("")) for name, text in texts.items()}


def build_field_postings(
    episodes: DataFrame, metadata_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a posting with ``positions`` for each episode, field and term, without a shuffle.

    Each episode also gets an ``EPISODE_TERM`` posting with a null field, storing ``metadata_cols``.
    """
    field_terms = {
        name: extract_terms(text) for name, text in field_text_columns().items()
    }
    field_terms[None] = array(lit(EPISODE_TERM))
    field_structs = [
        struct(lit(name).alias("field"), terms.alias("terms"))
        for name, terms in field_terms.items()
    ]
    term_positions = transform(
        "terms", lambda term, pos: struct(term.alias("term"), pos.alias("at"))
    )

    def get_term_before(end: Column) -> Column:
        return get("placed", end - 1)["term"]

    def is_run_end(end: Column) -> Column:
        return ~get_term_before(end).eqNullSafe(get_term_before(end + 1))

    end = col("end")
    start = coalesce(get("ends", col("run") - 1), lit(0))
    positions = F.slice("placed", start + 1, end - start)["at"].alias("positions")
    metadata_exprs = [
        when(isnull("field"), col(name)).alias(name) for name in metadata_cols
    ]
    return (
        episodes.select("episode_id", *metadata_cols, inline(array(*field_structs)))
        .filter(size("terms") > 0)
        .select(
            "episode_id",
            *metadata_cols,
            "field",
            evaluate_once(sort_array(term_positions)).alias("placed"),
        )
        .withColumn(
            "ends",
            evaluate_once(F.filter(sequence(lit(1), size("placed")), is_run_end)),
        )
        .select("*", posexplode("ends").alias("run", "end"))
        .select(
            get_term_before(end).alias("term"),
            "episode_id",
            "field",
            positions,
            *metadata_exprs,
        )
    )


def match_fields(
    postings: DataFrame, episodes: DataFrame, query: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Count term hits (``n_hits``) and phrase matches (``n_phrases``) per matching episode field.

    Both counts come from the postings alone. ``episodes`` only supplies the display columns.
    """
    if unknown := set(fields) - set(FIELDS):
        raise ValueError(f"these fields are not indexed: {', '.join(sorted(unknown))}")
    query_terms = tokenize_query(postings.sparkSession, query)
    query_postings = postings.filter(
        col("term").isin(query_terms) & col("field").isin(list(fields))
    )
    positions_by_term = map_from_entries(collect_list(struct("term", "positions")))
    matches = query_postings.groupBy("episode_id", "field").agg(
        F.sum(size("positions")).alias("n_hits"), positions_by_term.alias("positions")
    )

    def get_candidate_starts(term: Column, offset: Column) -> Column:
        return transform(try_element_at("positions", term), lambda pos: pos - offset)

    candidates = transform(lit(query_terms).cast("array<string>"), get_candidate_starts)
    starts = aggregate(
        candidates, get(candidates, 0), lambda acc, x: array_intersect(acc, x)
    )
    n_phrases = coalesce(array_size(starts), lit(0)).cast("long").alias("n_phrases")
    matches = checkpoint(matches.select("episode_id", "field", "n_hits", n_phrases))
    episode_details = episodes.select("episode_id", "title", "published", "audio_url")
    return matches.join(keep_keys(episode_details, matches, "episode_id"), "episode_id")
