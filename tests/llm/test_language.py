"""Test cross-parsing against a naive parser, and language identification on held-out texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from talkdex.llm import queries
from talkdex.llm.language import identify_languages, train_language_models
from talkdex.llm.suffix_automaton import PADDING, build_automaton, count_phrases
from talkdex.operators import keyed
from tests.llm.corpus import (
    SYLLABLES,
    make_document,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_as_map, read_table, collect_rows


def naive_phrase_count(reference: bytes, text: bytes) -> int:
    start = count = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start, count = end, count + 1
    return count


@settings(deadline=None, database=None, derandomize=True)
@given(
    known=st.text("abc", max_size=60),
    texts=st.lists(st.text("abcd", max_size=30), min_size=1),
)
def test_phrase_counts_match_naive_parser(known, texts):
    known, texts = known.encode(), [text.encode() for text in texts]
    padded_batch = np.array(
        [list(text.ljust(30, bytes([PADDING]))) for text in texts], np.uint8
    ).T
    expected = [naive_phrase_count(known, text) for text in texts]
    assert count_phrases(build_automaton(known), padded_batch).tolist() == expected


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    doc_counts = {"aa": 200, "bb": 10, "cc": 3}
    rows = [
        make_document(0, generate_text(rng, 40, lang), lang)
        for lang, n in doc_counts.items()
        for _ in range(n)
    ]
    return documents(
        spark, [*rows, *[rows[-1]] * 300, make_document(1, "?!", "unspoken")]
    )


@pytest.fixture(scope="module")
def languages(labelled):
    return train_language_models(with_clashing_columns(labelled))


def test_classifies_unseen_texts_despite_class_imbalance(spark, languages):
    rng = random.Random(2)
    labels = rng.choices(list(SYLLABLES), k=90)
    rows = make_documents(
        [generate_text(rng, 8, lang).upper() for lang in labels], lang="wrong"
    )
    predictions_df = identify_languages(documents(spark, rows), languages)
    assert collect_as_map(predictions_df, "doc_id", "lang_pred") == dict(
        enumerate(labels)
    )


def test_prediction_uses_full_text(spark, languages):
    rng = random.Random(3)
    rows = make_documents(
        [generate_text(rng, 3_000, "aa") + " " + generate_text(rng, 9_000, "cc")]
    )
    assert (
        identify_languages(documents(spark, rows), languages).first().lang_pred == "cc"
    )


def test_learns_body_language_despite_varying_headers(spark):
    rng = random.Random(4)
    rows = [
        make_document(
            0, f"{generate_text(rng, 60, 'cc')} {generate_text(rng, 300, lang)}", lang
        )
        for lang in ("aa", "bb")
        for _ in range(600)
    ]
    labels = rng.choices(["aa", "bb"], k=100)
    held_out_df = documents(
        spark, make_documents([generate_text(rng, 20, lang) for lang in labels])
    )
    predictions = collect_rows(
        identify_languages(held_out_df, train_language_models(documents(spark, rows)))
    )
    n_correct = sum(row["lang_pred"] == labels[row["doc_id"]] for row in predictions)
    assert n_correct == 100


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, languages
):
    assert train_language_models(labelled.coalesce(1)) == languages
    small_models = train_language_models(labelled, sample_rows=5, sample_bytes=500)
    assert [(model.lang, model.n_bytes) for model in small_models] == [
        (lang, 500) for lang in SYLLABLES
    ]


def test_rejects_model_exceeding_broadcast_limit(labelled, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", 1_000)
    with pytest.raises(ValueError, match="sample_bytes"):
        train_language_models(labelled)


def test_breaks_ties_by_language_order(spark):
    tied_df = documents(
        spark, [make_document(1, "same text", "y"), make_document(2, "same text", "x")]
    )
    predictions_df = identify_languages(tied_df, train_language_models(tied_df))
    assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
        ("x", 0.5)
    }


def test_returns_prediction_for_every_edge_case_row(spark):
    rows = make_edge_case_documents()
    docs_df = with_clashing_columns(documents(spark, rows))
    predictions = collect_rows(
        identify_languages(docs_df, train_language_models(docs_df))
    )
    non_alpha_ids = [
        row["doc_id"] for row in rows if not any(map(str.isalpha, row["text"] or ""))
    ]
    undetermined = [row for row in predictions if row["lang_pred"] == "und"]
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {(row["doc_id"], row["score"]) for row in undetermined} == {
        (doc_id, 0) for doc_id in non_alpha_ids
    }


def test_handles_empty_input_and_empty_model_list(spark, languages):
    assert train_language_models(documents(spark, [])) == []
    assert identify_languages(documents(spark, []), languages).count() == 0
    assert (
        identify_languages(documents(spark, make_documents(["text"])), [])
        .first()
        .lang_pred
        == "und"
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    predictions = collect_rows(queries.document_languages(spark, sample_dir))
    held_out = {
        row["doc_id"]: row["lang_pred"] for row in predictions if row["held_out"]
    }
    assert len(predictions) == len(labels)
    assert held_out.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        labels[doc_id] == lang for doc_id, lang in held_out.items()
    ) >= 0.98 * len(held_out)
