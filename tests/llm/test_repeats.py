"""Test substring deduplication against a naive reference that counts every n-gram."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from talkdex.llm import queries, repeats
from talkdex.llm.repeats import compact_nonbranching_paths, remove_repeats
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_as_map, read_table, collect_rows


def naive_remove_repeats(rows: list[dict], k: int) -> list[dict]:
    tokenized = [words_of(row["text"]) for row in rows]
    ngrams = [
        [" ".join(tokens[pos : pos + k]) for pos in range(len(tokens) - k + 1)]
        for tokens in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for row, words, doc_ngrams in zip(rows, tokenized, ngrams):
        removed = {
            pos + i
            for pos, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for i in range(k)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append(
            dict(
                doc_id=row["doc_id"],
                n_words=len(words),
                n_removed=len(removed),
                kept_text=kept_text,
            )
        )
    return results


def make_repetitive_corpus() -> list[dict]:
    """Build passages near the window size, overlapping excerpts, cycles and many near duplicates."""
    rng = random.Random(1)
    passages = [generate_text(rng, length) for length in (34, 35, 36, 120)]
    texts = [
        f"{generate_text(rng, 9)}\n{rng.choice(passages)}\t{generate_text(rng, 50)}"
        for _ in range(80)
    ]
    source_words = generate_text(rng, 900).split()
    texts += [
        " ".join(source_words[pos : pos + rng.randint(20, 90)])
        for pos in rng.sample(range(900), 30)
    ]
    texts += [
        f"{generate_text(rng, period)} " * (75 // period) for period in (1, 2, 7, 36)
    ]
    texts += ["once " * 35, "twice " * 36, passages[3].upper()]
    base_text = generate_text(rng, 150)
    return make_documents(
        texts
        + [apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(120)]
    )


@pytest.mark.parametrize("k", [1, 4, 35])
def test_deduplication_matches_reference(spark, k):
    rows = make_repetitive_corpus() + make_edge_case_documents()
    deduped = remove_repeats(with_clashing_columns(documents(spark, rows)), k)
    assert_same_rows(deduped.drop("removed"), naive_remove_repeats(rows, k))


def test_different_texts_with_same_id_are_processed_separately(spark):
    rng = random.Random(2)
    rows = [
        row
        for n in (40, 90)
        for row in make_documents([generate_text(rng, n)] * 2 + [generate_text(rng, n)])
    ]
    docs = documents(spark, rows + rows[-1:] * 4)
    assert_same_rows(
        remove_repeats(docs).drop("removed"),
        naive_remove_repeats(collect_rows(docs), 35),
    )


def test_edge_hash_collisions_do_not_remove_text(spark, monkeypatch):
    narrow_key_dtype = np.dtype([("key", "u1"), ("owner", "<i8"), ("position", "<i4")])
    monkeypatch.setattr(repeats, "_EDGE", narrow_key_dtype)
    rows = make_documents(
        [generate_text(random.Random(seed), 300) for seed in range(9)]
    )
    assert remove_repeats(documents(spark, rows)).filter("n_removed > 0").count() == 0


def test_removed_ranges_are_merged_and_reported(spark):
    deduped = remove_repeats(
        documents(spark, make_documents(["x a b c d y c d z", "a b c"])), k=2
    )
    assert collect_as_map(deduped, "kept_text", "removed") == {
        "x y z": [{"start": 1, "end": 5}, {"start": 6, "end": 8}],
        "": [{"start": 0, "end": 3}],
    }


def test_compacted_paths_split_at_gaps_and_colour_changes(spark):
    edges = [(7, 3), (7, 4), (7, 5), (7, 9), (8, 6), (8, 7)]
    paths = compact_nonbranching_paths(
        spark.createDataFrame(edges, "colour INT, position INT")
    )
    assert sorted(paths.collect()) == [(7, 3, 5), (7, 9, 9), (8, 6, 7)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_sample_deduplication_matches_reference(spark, sample_dir):
    expected = naive_remove_repeats(read_table(sample_dir, "documents"), 35)
    for row in expected:
        row["kept_sha256"] = hashlib.sha256(row.pop("kept_text").encode()).hexdigest()
    assert_same_rows(queries.repeats_removed(spark, sample_dir), expected)
