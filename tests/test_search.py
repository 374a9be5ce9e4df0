"""Test scores against hand-computed values, pruning against brute force, and persisted indexes."""

from __future__ import annotations

import random

import pytest

from talkdex import schemas
from talkdex.functions.text import tokenize_query
from talkdex.operators import keyed, postings, search, search_log
from talkdex.operators.field_search import match_fields
from talkdex.queries import search as queries
from talkdex.queries import search_sql
from talkdex.sources.index import FieldIndex, SearchIndex
from tests import awkward
from tests.support import (
    time_ago,
    assert_same_rows,
    episode,
    make_df,
    collect_rows,
    run_sql,
)


def make_episodes_df(spark, **texts: str | None):
    rows = [
        episode(episode_id, transcription=text) for episode_id, text in texts.items()
    ]
    return make_df(spark, rows, schemas.EPISODES)


@pytest.fixture(scope="module")
def shows(spark):
    return make_episodes_df(
        spark,
        e1="Coffee and more coffee",
        e2="tea and coffee",
        e3="<inaudible>tea time ",
        e4="nothing here",
        e5=None,
        e6="",
        e7="null",
    )


def test_tokenizer_preserves_inner_apostrophes_and_accents(spark):
    terms = tokenize_query(
        spark, "Rock'n'Roll 'tis l’été's 3.14 a_b it's2 ΟΔΟΣ\u00a0珈琲🎧"
    )
    assert terms == "rock'n'roll tis l’été's 3 14 a_b it's 2 οδος 珈琲".split()


def test_hits_are_ranked_by_bm25(shows):
    page = search.build_result_page(search.score_episodes(shows, "coffee tea"), shows)
    hits = [
        tuple(row.values())
        for row in collect_rows(page.select("rank", "episode_id", "score"))
    ]
    assert sorted(hits) == [
        (1, "e2", 0.630134),
        (2, "e1", 0.396084),
        (3, "e3", 0.315067),
    ]


@pytest.mark.parametrize("query", ["", "?!", "unheard", "null"])
def test_query_without_indexed_terms_returns_no_hits(shows, query):
    assert (
        search.build_result_page(search.score_episodes(shows, query), shows).count()
        == 0
    )
    assert search.match_any(shows, query).count() == 0
    assert search.match_phrase(shows, query).count() == 0


def test_phrase_matches_may_overlap(spark):
    (match,) = collect_rows(
        search.match_phrase(make_episodes_df(spark, a="oh la la la"), "La, la")
    )
    assert (match["n_matches"], match["first_pos"]) == (2, 1)


@pytest.mark.parametrize("broadcast_limit", [keyed.BROADCAST_LIMIT_BYTES, -1])
def test_batch_search_is_exact_with_skewed_terms_and_duplicate_transcripts(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return " ".join(f"t{int(rng.paretovariate(0.6))}" for _ in range(n_words))

    texts = [make_text(rng.randrange(1, 60)) for _ in range(600)] + [make_text(9)] * 300
    rng.shuffle(texts)
    searches = [make_text(rng.choice([1, 2, 2, 3, 5, 12, 40, 300])) for _ in range(300)]
    tables = {
        "episodes": [
            episode(f"e{n}", transcription=text) for n, text in enumerate(texts)
        ],
        "search_requests": [
            {"request_id": n, "requested_at": time_ago(hours=n), "q": q}
            for n, q in enumerate(searches)
        ],
    }
    awkward.write_data_set(tmp_path, tables)
    top_k_sql = search_sql.SEARCH_TOP_K
    hit_counts_sql = search_sql.SEARCH_HIT_COUNTS
    assert_same_rows(
        queries.search_top_k(spark, tmp_path), run_sql(tmp_path, top_k_sql)
    )
    assert_same_rows(
        queries.search_hit_counts(spark, tmp_path), run_sql(tmp_path, hit_counts_sql)
    )


def search_top_hits(spark, texts: list[tuple], searches: list[str | None], k: int):
    rows = [episode(episode_id, transcription=text) for episode_id, text in texts]
    index = postings.build_postings(make_df(spark, rows, schemas.EPISODES))
    return search_log.get_top_hits(
        make_df(spark, [{"q": q} for q in searches], "q STRING"), index, k
    )


def test_duplicates_are_detected_without_sorting_by_float_arrays(spark, capsys):
    hits = search_top_hits(
        spark, [(name, "tea time") for name in "dcba"], ["tea time"], k=2
    )
    hits.explain()
    assert "knownfloatingpointnormalized(transform(" not in capsys.readouterr().out
    assert sorted(hits.select("rank", "episode_id").collect()) == [(1, "a"), (2, "b")]


def test_lowest_weight_term_can_determine_top_hit(spark):
    texts = [("rare", "a x"), ("rare and common", "a c"), ("x1", "b x"), ("x2", "b x")]
    texts += [("x3", "b c"), ("x4", "c x"), ("x5", "c x"), ("x6", "b x"), ("x7", "c x")]
    hits = search_top_hits(spark, [*texts, ("rare twice", "a a")], ["a b c"], k=1)
    assert [hit.episode_id for hit in hits.collect()] == ["rare and common"]


def test_batch_search_handles_nulls_blanks_and_duplicates(spark):
    texts = [
        ("a", "tea"),
        ("a", "time"),
        (None, "tea"),
        ("b", None),
        ("c", ""),
        ("d", "null"),
    ]
    hits = search_top_hits(
        spark, texts, ["tea time", "tea time", "TEA", "null", "?!", "", None], k=10
    )
    assert sorted(hits.collect()) == [
        ("TEA", 1, None, 0.213638),
        ("TEA", 2, "a", 0.213638),
        ("tea time", 1, "a", 0.659469),
        ("tea time", 2, None, 0.213638),
    ]


def test_incremental_index_update_matches_full_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("talkdex.sources.tables._FOLDERS_PER_MERGE", 2)
    index = SearchIndex(spark, str(tmp_path))
    texts = {}

    def update_and_verify(**changes: str | None) -> list[str]:
        texts.update(changes)
        indexed = index.update(make_episodes_df(spark, **changes)).episodes
        rebuilt = postings.build_postings(make_episodes_df(spark, **texts))
        assert_same_rows(
            postings.filter_word_postings(index.read()),
            postings.filter_word_postings(rebuilt),
        )
        return sorted(row.episode_id for row in indexed.collect())

    assert update_and_verify(a="tea tea", b="tea time", c=None, d="coffee") == [
        "a",
        "b",
        "d",
    ]
    assert update_and_verify(a="tea tea", b="null", c="more tea") == ["b", "c"]
    assert update_and_verify(b="tea time", c="?") == ["b", "c"]
    index.compact()
    assert update_and_verify(**texts) == []
    assert update_and_verify(d="tea") == ["d"]
    assert_same_rows(
        search.score_postings(index.read(), "tea time"),
        search.score_episodes(make_episodes_df(spark, **texts), "tea time"),
    )


def test_index_lookup_returns_only_candidate_episodes(shows):
    index = postings.build_postings(shows)
    candidates = [
        search.find_candidate_episodes(index, "TEA coffee", match_all).collect()
        for match_all in (False, True)
    ]
    assert [sorted(row.episode_id for row in rows) for rows in candidates] == [
        ["e1", "e2", "e3"],
        ["e2"],
    ]


def test_field_search_uses_persisted_index_across_updates(spark, tmp_path):
    index = FieldIndex(spark, str(tmp_path))
    rows = [
        episode("a", title="La la la", author="null", transcription="null"),
        episode("b"),
    ]

    def get_hits(query: str, **options) -> list[tuple]:
        hits = match_fields(
            index.read(), make_df(spark, rows, schemas.EPISODES), query, **options
        )
        return sorted(
            hits.select("episode_id", "field", "n_hits", "n_phrases").collect()
        )

    index.update(make_df(spark, rows, schemas.EPISODES))
    assert get_hits("la, LA") == [("a", "title", 3, 2)] and get_hits("?!") == []
    assert get_hits("la null") == [("a", "author", 1, 0), ("a", "title", 3, 0)]
    rows[0] |= {"title": None, "transcription": "oh la null"}
    assert index.update(make_df(spark, rows, schemas.EPISODES)).collect() == [("a",)]
    assert get_hits("la null", fields=["title", "transcription"]) == [
        ("a", "transcription", 2, 1)
    ]
    with pytest.raises(ValueError, match="link"):
        get_hits("la", fields=["link"])
