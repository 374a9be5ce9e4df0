"""Convert raw documents to token ids: filter, deduplicate, mask secrets, mix sources, encode.

Each stage takes ``(spark, docs, sf_dir)``, computes any statistics it needs from its input
``docs``, and returns the next stage's input. All but the last preserve the document schema.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from talkdex.llm import bpe, jaccard, mixing, quality, secret_scan
from talkdex.llm.queries import (
    build_production_mix,
    load_production_vocabulary,
    read_table,
)
from talkdex.session import get_session, checkpoint_to_parquet, with_sql_defaults


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the heuristic rules and are in their language's perplexity range.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    with_sql_defaults(spark)
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate documents.

    Rows with no words or a null id never match another row and are always kept.
    """
    with_sql_defaults(spark)
    return jaccard.deduplicate_similar(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changes.

    No rows are dropped. Texts that are null, empty or free of secrets are unchanged.
    """
    with_sql_defaults(spark)
    text = secret_scan.redact_secrets("text")
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            when(text != col("text"), length(text)), "n_chars"
        )
    return docs.withColumns(updates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each row 0 to 3 times with its original id.

    Rows with no words are dropped. A null source is treated as a separate source.
    """
    with_sql_defaults(spark)
    return build_production_mix(mixing.document_sizes(docs)).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for each row, including duplicates.

    Null text produces no token ids.
    """
    with_sql_defaults(spark)
    encoded = bpe.encode(docs, load_production_vocabulary())
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, saving each under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the new Parquet folder for the token ids")
    args = parser.parse_args(argv)
    run(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
