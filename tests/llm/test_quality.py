"""Test quality metrics and Kneser-Ney scores against naive references, and perplexity filtering."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest

from talkdex.llm import queries
from talkdex.llm.kneser_ney import KneserNey
from talkdex.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_as_map, read_table, collect_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def naive_counts(row: dict) -> dict:
    text = row["text"] or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    freqs = Counter(trigrams)
    repeats = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if freqs[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )
    failed = len(words) < 50 or 2 * len(repeats) > len(words)
    return dict(zip(COUNT_COLUMNS, (row["doc_id"], *counts)), base_failed=failed)


class NaiveKneserNey:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(counts.values())
            for c in (1, 2, 3):
                can_estimate = count_freqs[1] and count_freqs[c]
                base = (
                    count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                    if can_estimate
                    else 0
                )
                estimate = (
                    c - (c + 1) * base * count_freqs[c + 1] / count_freqs[c]
                    if can_estimate
                    else 0
                )
                self.discounts[n, c] = estimate if 0 < estimate < c else c / 2
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[bytes]:
        data = b"\xff" * (self.order - 1) + text.encode()
        return [data[pos : pos + self.order] for pos in range(len(text.encode()))]

    def chance(self, ngram: bytes) -> float:
        lower_order_prob = self.chance(ngram[1:]) if len(ngram) > 1 else 1 / 255
        if not (counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram), min(count, 3)]
            for byte, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def bits(self, text: str) -> float:
        return -sum(math.log2(self.chance(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order, broadcast_entries", [(1, 10**6), (5, 10**6), (3, 0)])
def test_kneser_ney_scores_match_reference(spark, order, broadcast_entries):
    rng = random.Random(1)
    models = [rng.getrandbits(64) - 2**63 for _ in range(4)]
    train_texts = [
        [generate_text(rng, 60, lang) for _ in range(9)] for lang in ("aa", "cc")
    ] + [["x", ""], []]
    eval_texts = [
        generate_text(rng, 20, "aa"),
        generate_text(rng, 20, "cc"),
        "\0🎧",
        "k",
        "",
    ]
    schema = "key STRING, model BIGINT, text STRING"
    train_rows = [
        ("", model, text) for model, texts in zip(models, train_texts) for text in texts
    ]
    eval_rows = [
        (f"{model} {text}", model, text) for model in models for text in eval_texts
    ]
    scores = KneserNey.count(spark.createDataFrame(train_rows, schema), order).score(
        spark.createDataFrame(eval_rows * 2, schema), broadcast_entries
    )
    naive_models = {
        model: NaiveKneserNey(texts, order) for model, texts in zip(models, train_texts)
    }
    expected = {
        key: naive_models[model].bits(text) for key, model, text in eval_rows if text
    }
    assert collect_as_map(scores, "key", "bits") == pytest.approx(expected)
    continuations = [b" kam"[: order - 1] + bytes([byte]) for byte in range(255)]
    assert sum(map(naive_models[models[0]].chance, continuations)) == pytest.approx(1)


def test_rejects_only_perplexity_outliers_per_language(spark):
    rng = random.Random(2)
    rows = make_documents(
        [generate_text(rng, rng.randint(50, 300), "aa") for _ in range(150)]
    )
    compounds = [
        re.sub(r"(\S+) (\S+)", r"\1\2", generate_text(rng, 200, "cc"))
        for _ in range(80)
    ]
    rows += make_documents(compounds, 200, lang=None)
    # Synthetic low-quality text: duplicated random letters, wrong language, and low-entropy words.
    noise = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(90)
    )
    low_entropy = [
        " ".join("z" * length for length in range(min_len, 90))
        for min_len in range(20, 28)
    ]
    bad_rows = make_documents(
        [*[noise] * 13, generate_text(rng, 90, "cc"), *low_entropy], 1_000
    )
    results = {
        row["doc_id"]: row
        for row in collect_rows(evaluate_quality(documents(spark, rows + bad_rows)))
    }
    assert not any(row["base_failed"] for row in results.values())
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == set(
        range(1_000, 1_022)
    )
    assert results[1_000]["perplexity"] > results[1_000]["max_perplexity"]
    assert results[1_021]["perplexity"] < results[1_021]["min_perplexity"]
    assert results[200]["min_perplexity"] > results[0]["max_perplexity"]


def test_rejects_only_low_quality_documents_in_rare_languages(spark):
    rng = random.Random(3)
    rows = make_documents(
        [generate_text(rng, rng.randint(50, 300), "aa") for _ in range(150)]
    )
    rows += make_documents(
        [generate_text(rng, 150, "bb") for _ in range(8)], 200, lang="bb"
    )
    rows += make_documents([generate_text(rng, 150, "aa")], 300, lang=None)
    # Synthetic random letters and low-entropy words: isolated, duplicated, or mixed with good text.
    noise = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(90))
        for _ in range(8)
    ]
    bad_rows = make_documents([noise[0]] * 30, 1_000, lang=None) + make_documents(
        [noise[1]], 1_100, lang="bb"
    )
    bad_rows += make_documents(noise[2:], 1_200, lang="xx")
    bad_rows += make_documents(
        [" ".join("z" * length for length in range(20, 90))], 1_300, lang="zz"
    )
    results = collect_rows(evaluate_quality(documents(spark, rows + bad_rows)))
    assert len(results) == len(rows + bad_rows) and not any(
        row["base_failed"] for row in results
    )
    pass_counts = Counter(
        "junk" if row["doc_id"] >= 1_000 else "prose" for row in results if row["kept"]
    )
    assert (pass_counts["junk"], pass_counts["prose"]) == (0, len(rows))


def test_counts_and_filters_edge_cases_preserving_columns(spark):
    half_repeats = " ".join([*map(str, range(30)), *["la"] * 30])
    rows = make_edge_case_documents() + make_documents(
        [half_repeats, half_repeats + " la", "a #*$ %&|<>"]
    )
    docs = with_clashing_columns(documents(spark, rows))
    expected = list(map(naive_counts, rows))
    assert_same_rows(
        evaluate_quality(docs).select(*COUNT_COLUMNS, "base_failed"), expected
    )
    filtered = filter_by_quality(docs)
    passing_rows = [
        row for row, counts in zip(rows, expected) if not counts["base_failed"]
    ]
    assert filtered.columns == docs.columns
    assert_same_rows(filtered.select(*rows[0]), passing_rows)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_sample_counts_match_reference_and_filter_agrees_with_labels(spark, sample_dir):
    results = queries.document_quality(spark, sample_dir)
    expected = map(naive_counts, read_table(sample_dir, "documents"))
    assert_same_rows(results.select(*COUNT_COLUMNS, "base_failed"), list(expected))
    passed_by_id = collect_as_map(results.filter("NOT base_failed"), "doc_id", "kept")
    labels = [
        row for row in read_table(sample_dir, "labels") if row["doc_id"] in passed_by_id
    ]
    good_passed = [passed_by_id[row["doc_id"]] for row in labels if row["quality"]]
    bad_passed = [passed_by_id[row["doc_id"]] for row in labels if not row["quality"]]
    assert sum(good_passed) >= 0.97 * len(good_passed) and sum(bad_passed) <= 0.1 * len(
        bad_passed
    )
