"""Test each stage of the corpus pipeline. The texts and the one secret used here are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from talkdex.session import checkpoint_to_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import write_parquet, read_table, collect_rows


def collect_stage_results(spark, docs_df) -> list[list[dict]]:
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, "unused"), name)
        results.append(collect_rows(docs_df))
    return results


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 600) for _ in range(120)]
    texts[0] += " passwd=makitoka"
    rows = make_documents(texts[:40], source="a") + make_documents(
        texts[40:], 40, source="b"
    )
    rows += make_documents(
        ["too short", "spam " * 99, texts[5], apply_random_edits(rng, texts[6], 2)], 200
    )
    filtered, deduplicated, masked, mixed, encoded = collect_stage_results(
        spark, documents(spark, rows)
    )

    assert count_doc_ids(filtered) == Counter([*range(120), 202, 203])
    assert count_doc_ids(deduplicated) == count_doc_ids(masked) == Counter(range(120))
    (changed_row,) = (row for row in masked if row not in deduplicated)
    assert changed_row["text"].endswith("passwd=<SECRET>")
    assert changed_row["n_chars"] == len(changed_row["text"])
    word_counts = Counter()
    for row in mixed:
        word_counts[row["source"]] += len(words_of(row["text"]))
    assert abs(word_counts["a"] - word_counts.total() * 5 / 7) <= 600 and all(
        row in masked for row in mixed
    )
    assert count_doc_ids(encoded) == count_doc_ids(mixed)
    assert all(row["n_tokens"] == len(row["ids"]) >= 600 for row in encoded)


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_documents()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "unused")
        assert result_df.dtypes == docs_df.dtypes and collect_rows(result_df)
    assert (
        len(collect_rows(corpus_pipeline.encode_tokens(spark, docs_df, "unused")))
        == docs_df.count()
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    assert spark.read.parquet(str(tmp_path / "tokens")).count() == 0


def test_sample_output_documents_have_distinct_texts(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    copy_counts = count_doc_ids(
        collect_rows(corpus_pipeline.run(spark, sample_dir).select("doc_id"))
    )
    assert (
        len({texts[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(texts) / 3
    )
    assert max(copy_counts.values()) <= 3
