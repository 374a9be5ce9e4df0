"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Long text and array outputs are reported as SHA-256 digests so that results can be compared across
runs or systems.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from talkdex.llm import (
    bpe,
    chat,
    jaccard,
    language,
    mixing,
    quality,
    repeats,
    sharding,
    top_k,
)
from talkdex.llm.secret_scan import SECRET_PATTERNS, find_secrets
from talkdex.llm.vocabulary import Vocabulary
from talkdex.session import with_sql_defaults
from talkdex.sources.files import repartition_if_small

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 40
N_NEIGHBOURS = 5
QUERY_EVERY = 50
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    return repartition_if_small(with_sql_defaults(spark).read.parquet(path), path)


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env var."""
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def build_production_mix(sizes: DataFrame) -> mixing.Mix:
    """Build a mix with the corpus's word count, weighting sorted sources 5, 2, 1, 5, 2, 1, ..."""
    return mixing.Mix.solve(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHTS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the repairs needed to make its roles valid."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.find_similar_groups(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches, excluding itself, for each embedding with an id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding").alias("vector"))
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_k.find_top_matches(query_vectors, vectors, N_NEIGHBOURS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with source size and target."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return (
        build_production_mix(sizes)
        .copies(sizes)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "rate",
            "copies",
        )
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for known patterns, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and return counts and a digest of each remaining text."""
    deduplicated = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    text_digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after adding a 41st."""
    text = coalesce("text", lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(records, N_SHARDS).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", N_SHARDS + 1).alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = load_production_vocabulary()
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )
