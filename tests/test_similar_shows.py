"""Test show similarity against a brute-force reference. All transcripts are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest

from talkdex import schemas
from talkdex.operators.similar_shows import find_similar_shows
from tests.support import episode, make_df, collect_rows


def get_neighbour_similarities(
    spark, texts: list[str]
) -> dict[tuple[int, int, int], float]:
    """Create one feed per text and return similarities keyed by (feed, rank, neighbour)."""
    rows = [
        episode(str(n), feed_url=f"{n:05}", transcription=text)
        for n, text in enumerate(texts)
    ]
    return {
        (int(row["feed_url"]), row["rank"], int(row["similar_feed_url"])): row[
            "similarity"
        ]
        for row in collect_rows(
            find_similar_shows(make_df(spark, rows, schemas.EPISODES))
        )
    }


def test_finds_exact_nearest_neighbours_among_thousands_of_same_topic_shows(spark):
    rng = np.random.default_rng(1)
    counts = np.zeros((6_000, 1_000), int)
    weights = 1 / np.arange(20, 620)
    for feed, row in enumerate(counts):
        offset = feed % 2 * 400
        row[offset : offset + 600] = rng.multinomial(
            rng.integers(20, 300), weights / weights.sum()
        )
    texts = [
        " ".join(f"w{term}" for term in np.repeat(np.arange(1_000), row))
        for row in counts
    ]
    tfidf = counts * np.log(len(counts) / (counts > 0).sum(axis=0))
    unit_vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, 0)
    expected = {
        (feed, rank, neighbour): row[neighbour]
        for feed, row in enumerate(similarities)
        for rank, neighbour in enumerate(np.argsort(-row)[:5].tolist(), 1)
    }
    actual = get_neighbour_similarities(spark, texts)
    n_correct_pairs = len({key[::2] for key in actual} & {key[::2] for key in expected})
    assert n_correct_pairs == 30_000
    assert actual == pytest.approx(expected, abs=1e-11)


def test_breaks_ties_by_ascending_url_and_excludes_zero_similarity(spark):
    actual = get_neighbour_similarities(
        spark, [*["the same talk"] * 60, "the pair", "the pair", "the loner"]
    )
    expected = {
        (feed, rank, neighbour): 1
        for feed in range(60)
        for rank, neighbour in enumerate([n for n in range(6) if n != feed][:5], 1)
    }
    assert actual == expected | {(60, 1, 61): 1, (61, 1, 60): 1}


def test_compares_block_pairs_without_shuffling_blocks(spark, capsys):
    texts = [f"a{n % 7} b{n % 11} b{n % 11} c{n % 3} own{n}" for n in range(90)]
    rows = [
        episode(str(n), feed_url=f"{n:05}", transcription=text)
        for n, text in enumerate(texts)
    ]
    episodes = make_df(spark, rows, schemas.EPISODES)
    multi_block_df = find_similar_shows(episodes, block_feeds=3)
    multi_block_df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) \w*Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert [re.findall(r"(\w+)#", columns) for columns in exchange_inputs] == [
        ["feed_url", "similar_feed_url", "similarity"]
    ]
    actual = sorted(multi_block_df.collect())
    assert len(actual) == 450 and actual == sorted(
        find_similar_shows(episodes).collect()
    )
