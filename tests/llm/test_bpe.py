"""Test byte-pair encoding and decoding against the tokenizers package."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from talkdex.llm import bpe, queries
from talkdex.llm.bpe import decode, encode
from talkdex.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_as_map, read_table


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.load_production_vocabulary()


def reference_tokenizer_results(rows: list[dict]) -> list[dict]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    encoded = (
        tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        for row in rows
    )
    return [
        dict(
            doc_id=row["doc_id"],
            ids=ids,
            text=tokenizer.decode(ids, skip_special_tokens=False),
        )
        for row, ids in zip(rows, encoded)
    ]


def assert_matches_reference_tokenizer(
    spark, vocabulary: Vocabulary, rows: list[dict]
) -> None:
    encoded_df = encode(with_clashing_columns(documents(spark, rows)), vocabulary)
    assert_same_rows(
        encoded_df.withColumn("text", decode("ids", vocabulary)),
        reference_tokenizer_results(rows),
    )


def test_matches_reference_on_edge_cases(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        *"aaatthe  !!..''sS\n\u00a0\u2028\x85\x1f\u200b09²ΣİẞéE\u0301\u0338珈🎧\0",
        *[
            "'re",
            "'LL",
            "ing",
            "<|endoftext|>",
            "<|startoftext|>",
            "<|ENDOFTEXT|>",
            "</w>",
            "한",
        ],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [
        unit * count for unit in ("a", "!", "ha", "o", ".") for count in range(1, 40)
    ]
    assert_matches_reference_tokenizer(
        spark, vocabulary, make_documents(texts) + make_edge_case_documents()
    )


def test_matches_reference_on_first_two_unicode_planes(spark, vocabulary):
    chars = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        " ".join(f"A{c}'s{c}" for c in chars[offset::500]) for offset in range(500)
    ]
    assert_matches_reference_tokenizer(spark, vocabulary, make_documents(texts))


@pytest.mark.parametrize("room", [0, 9_000, bpe.REMEMBERED_BYTES])
def test_word_cache_preserves_token_ids_across_batches(vocabulary, monkeypatch, room):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", room)
    rng = random.Random(2)
    encoder = bpe._Encoder(vocabulary)
    texts = [
        f"{generate_text(rng, 200, lang).title()}, ok "
        for lang in ("aa", "bb", "cc") * 4
    ]
    texts += ["", *texts]
    encoded = [
        ids for text in texts for ids in encoder.encode(pa.array([text])).to_pylist()
    ]
    assert encoded == [
        row["ids"] for row in reference_tokenizer_results(make_documents(texts))
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_matches_reference_on_empty_or_blank_input(spark, vocabulary, texts):
    assert_matches_reference_tokenizer(spark, vocabulary, make_documents(texts))


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    id_lists = [None, [], [0, None, -1, 10**6, 49_407], [10**6], [1, 2]]
    df = spark.createDataFrame(
        enumerate(id_lists), "doc_id INT, ids ARRAY<INT>"
    ).coalesce(1)
    decoded = collect_as_map(
        df.withColumn("text", decode("ids", vocabulary)), "doc_id", "text"
    )
    assert decoded == {0: None, 1: "", 2: "! <|endoftext|>", 3: "", 4: '" #'}


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_sample_digests_match_reference(spark, sample_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(row["ids"]),
            "ids_sha256": hashlib.sha256(
                " ".join(map(str, row["ids"])).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in reference_tokenizer_results(read_table(sample_dir, "documents"))
    ]
    assert_same_rows(queries.document_tokens(spark, sample_dir), expected)
