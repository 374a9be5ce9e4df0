"""Tests for bit-parallel edit distance against a naive dynamic programming implementation."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from talkdex.functions.edit_distance import edit_distance
from tests.naive import audio as naive

words = st.lists(st.sampled_from(["tea", "time", "now"]), max_size=40)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(first=words, second=words, stripe_rows=st.integers(1, 50))
def test_edit_distance_matches_naive_implementation(first, second, stripe_rows):
    assert edit_distance(first, second, stripe_rows) == naive.edit_distance(
        first, second
    )


def test_long_sequences_are_not_truncated():
    first = list(range(20_000))
    assert edit_distance(first, [-1, *first[:9_000], *first[9_003:-1], -2]) == 5
