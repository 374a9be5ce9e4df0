"""Quality filtering with word count rules and a perplexity band for each language.

Unusually high perplexity for a language indicates noise or another language. Unusually low
perplexity indicates boilerplate or spam. Each language's texts are split into two folds by hash,
and each fold is scored by the other's model, so neither a text nor its duplicates leak into the
model that scores it.

The models are trained on unfiltered text, so they also learn the byte patterns of common noise.
Perplexity is therefore normalized per spelled word: noise adds bits but no words.

A rare label has too few texts for a model that is robust to noise. A text with such a label is
evaluated against that label only if its model predicts the text better than both the common
language models and the text's own byte frequencies. Otherwise it is evaluated against the common
language that predicts it best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from talkdex.llm.batches import Columns, map_slices
from talkdex.llm.columns import ROW_KEY_TYPE, label_key, row_key, sanitized_text
from talkdex.llm.kneser_ney import KneserNey
from talkdex.llm.text_stats import STATS_SCHEMA, text_stats
from talkdex.operators.keyed import first_per_key, broadcast_if_small
from talkdex.session import checkpoint_to_parquet

_BAND_DECIMALS = 3
_MAX_EXPONENT = 1_023


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` repeats.

    Each model's band starts from the lower and upper quartiles of bits per word, over the distinct
    texts it scored that pass the base rules. It is widened on both sides by the quartile ratio to
    the power ``fence``, and at least by a factor of ``min_reach``. A label with fewer than
    ``min_band_texts`` texts is rare in its fold. A fold gets no bands only if all of its labels are
    rare, which leaves no baseline for comparison.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 4
    fence: float = 3.0
    min_reach: float = 1.3
    min_band_texts: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, perplexity and band.

    Null and empty texts have zero counts and null perplexity, and are rejected. A null ``lang`` is
    treated as a separate language. Duplicate rows are all counted and get the same result
    regardless of id. Band bounds are inclusive. Other columns are ignored, and empty input returns
    no rows.
    """
    return _compute_quality_results(docs, rules).drop("key")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with columns unchanged."""
    rejected = checkpoint_to_parquet(
        _compute_quality_results(docs, rules).filter(~col("kept")).select("key"),
        "rejected",
    )
    rows = docs.select(struct("*").alias("row"), _key())
    return rows.join(broadcast_if_small(rejected, 24), "key", "left_anti").select(
        "row.*"
    )


def _key() -> Column:
    return row_key(label_key("lang"), "text").alias("key")


def _compute_quality_results(docs: DataFrame, rules: QualityRules) -> DataFrame:
    language = label_key("lang")
    fold = xxhash64("text") < 0
    training_texts = docs.select(
        xxhash64(language, fold).alias("model"), sanitized_text()
    )
    scoring_model_id = xxhash64(language, ~fold).alias("model")
    texts = docs.select(_key(), scoring_model_id, fold.alias("fold"), sanitized_text())
    models = KneserNey.count(training_texts, rules.order)
    # Checkpoint and reshuffle the scores so Spark can split join partitions skewed by duplicates.
    scores = checkpoint_to_parquet(models.score(texts), "scores").hint("merge")
    stats = map_slices(
        texts,
        lambda batch: (
            batch["key"],
            batch["model"],
            batch["fold"],
            *text_stats(batch["text"]),
        ),
        f"key {ROW_KEY_TYPE}, model BIGINT, fold BOOLEAN, {STATS_SCHEMA}",
    )
    n_words = col("n_words")
    bits_per_word = col("bits_per_word")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    stats = stats.withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    bits_per_word_expr = col("bits") / greatest("n_spelled_words", lit(1))
    scored = stats.join(scores, "key", "left").withColumn(
        "bits_per_word", bits_per_word_expr
    )
    scored = checkpoint_to_parquet(scored, "quality")
    bands = _compute_bands(scored, rules)
    common_bands = bands.filter(col("n_texts") >= rules.min_band_texts)
    folds = [row.fold for row in common_bands.select("fold").distinct().collect()]
    bands = bands.filter(col("fold").isin(folds))
    rare_models = bands.filter(col("n_texts") < rules.min_band_texts).select("model")
    if not rare_models.isEmpty():
        rare_rows = scored.filter(~col("base_failed")).join(
            broadcast_if_small(rare_models, 8), "model", "semi"
        )
        best_models = _select_best_models(rare_rows, texts, models, common_bands)
        same_model_rows = rare_rows.join(
            best_models.select("key", "model"), ["key", "model"], "semi"
        )
        bands = common_bands.union(_compute_bands(same_model_rows, rules))
        overrides = {
            "model": coalesce("best_model", "model"),
            "bits": coalesce("best_bits", "bits"),
        }
        best_models = broadcast_if_small(
            best_models.toDF("key", "best_model", "best_bits"), 40
        )
        scored = scored.join(best_models, "key", "left").withColumns(overrides)
        scored = scored.withColumn("bits_per_word", bits_per_word_expr)
    bands = broadcast_if_small(bands.select("model", "low", "high"), 24)
    in_band = coalesce(bits_per_word.between(col("low"), col("high")), lit(True))
    return scored.join(bands, "model", "left").select(
        "key.doc_id",
        *stats.drop("key", "model", "fold").columns,
        (~col("base_failed") & in_band).alias("kept"),
        _perplexity("bits_per_word").alias("perplexity"),
        _perplexity("low").alias("min_perplexity"),
        _perplexity("high").alias("max_perplexity"),
        "key",
    )


def _select_best_models(
    scored: DataFrame, texts: DataFrame, models: KneserNey, common_bands: DataFrame
) -> DataFrame:
    """Return each ``key``'s best ``model`` (its own or a common language's) and its ``bits``."""
    rare_rows = checkpoint_to_parquet(scored.select("key", "bits").distinct(), "rare")
    rare_rows = checkpoint_to_parquet(
        texts.join(broadcast_if_small(rare_rows, 32), "key"), "rare-texts"
    )
    # Deduplicate by content so identical texts with different ids are scored once.
    unique_texts = rare_rows.withColumn("key", col("key.content")).dropDuplicates(
        ["key"]
    )

    def with_unigram_bits(batch: pa.RecordBatch) -> Columns:
        baseline_bits = [_unigram_bits(text) for text in batch["text"].to_pylist()]
        return batch["key"], batch["model"], batch["bits"], baseline_bits

    schema = "content BIGINT, model BIGINT, bits DOUBLE, plain DOUBLE"
    own_model_scores = (
        map_slices(unique_texts, with_unigram_bits, schema)
        .filter("bits < plain")
        .drop("plain")
    )
    candidates = unique_texts.drop("model").join(
        broadcast_if_small(common_bands.select("fold", "model"), 16), "fold"
    )
    candidates = candidates.withColumn(
        "key", struct(col("key").alias("content"), "model")
    )
    candidate_scores = (
        models.score(candidates).select("key.*", "bits").union(own_model_scores)
    )
    best_models = first_per_key(candidate_scores, ["content"], ["bits", "model"])
    keys = rare_rows.select("key", "key.content").distinct()
    return checkpoint_to_parquet(
        keys.join(best_models, "content").select("key", "model", "bits"), "fits"
    )


def _unigram_bits(text: str) -> float:
    """Return the bits needed to encode a text using its own byte frequencies.

    No model is expected to beat this baseline on random noise.
    """
    _, counts = np.unique(np.frombuffer(text.encode(), np.uint8), return_counts=True)
    return float(counts @ np.log2(counts.sum() / counts))


def _perplexity(bits_col: str) -> Column:
    """Convert bits to perplexity for display, capped to stay finite even for one very long word."""
    return F.pow(
        2, when(col(bits_col) > _MAX_EXPONENT, _MAX_EXPONENT).otherwise(col(bits_col))
    )


def _compute_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute ``low`` and ``high`` per model from a histogram of a few thousand log-scale bins."""
    log_bin = F.round(log("bits_per_word"), _BAND_DECIMALS).alias("step")
    passing = scored.filter(~col("base_failed")).select(
        "model", "fold", "key.content", log_bin
    )
    histogram = passing.dropna().distinct().groupBy("model", "fold", "step").count()
    model_window = Window.partitionBy("model")
    cdf = F.sum("count").over(model_window.orderBy("step")) / F.sum("count").over(
        model_window
    )
    q1, q3 = (F.min(when(col("share") >= q, col("step"))) for q in (0.25, 0.75))
    margin = greatest(rules.fence * (q3 - q1), log(lit(rules.min_reach)))
    bands = (
        histogram.withColumn("share", cdf)
        .groupBy("model", "fold")
        .agg(
            exp(q1 - margin).alias("low"),
            exp(q3 + margin).alias("high"),
            F.sum("count").alias("n_texts"),
        )
    )
    return checkpoint_to_parquet(bands, "bands")
