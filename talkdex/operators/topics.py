"""Unsupervised topic modeling of transcripts: spherical k-means over hashed terms, using MLlib.

Terms are hashed into a fixed number of buckets, which bounds the model size without dropping any
term. Each bucket is weighted by its inverse document frequency (IDF) and its residual IDF (Church
and Gale, 1995). Residual IDF measures how much more its occurrences concentrate in a few documents
than expected by chance, which is characteristic of topical terms.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    explode,
    inline,
    log2,
    max_by,
    sqrt,
    struct,
    unwrap_udt,
)

from talkdex.operators.postings import with_terms

N_TOPICS = 12
N_FEATURES = 1 << 16

# Lower bound on residual IDF. Avoids zero vectors, for which cosine distance is undefined.
_MIN_CLUSTERING = 1e-3
_SEEDS = (1, 2, 3)


def prepare_topic_inputs(episodes: DataFrame) -> DataFrame:
    """Tokenize transcripts into ``terms`` and ``doc_len``, dropping episodes with no terms."""
    return with_terms(episodes).filter(col("doc_len") > 0)


def deduplicate_texts(episodes: DataFrame) -> DataFrame:
    """Apply ``prepare_topic_inputs`` to distinct transcripts, each with a sample ``weight``.

    The weight is the square root of the number of copies: large enough for a heavily duplicated
    text to form its own topic instead of inflating another, but too small to dominate the fit.
    """
    texts = episodes.groupBy("transcription").agg(sqrt(count("*")).alias("weight"))
    return prepare_topic_inputs(texts)


def fit_vectorizer(texts: DataFrame, n_features: int = N_FEATURES) -> PipelineModel:
    """Fit a model mapping ``terms`` to ``features``, from counts per bucket and document length."""
    hashing_tf = HashingTF(numFeatures=n_features, inputCol="terms", outputCol="tf")
    tf = unwrap_udt("tf")
    tf_entries = hashing_tf.transform(texts).select(
        inline(arrays_zip(tf["indices"], tf["values"]))
    )
    bucket_stats = (
        tf_entries.toDF("slot", "tf").groupBy("slot").agg(count("*"), F.sum("tf"))
    )
    buckets, doc_counts, term_counts = (
        column.to_numpy() for column in bucket_stats.toArrow().columns
    )
    length_histogram = texts.groupBy(F.round(4 * log2("doc_len"))).agg(
        count("*"), avg("doc_len")
    )
    term_rates = term_counts / term_counts.sum()
    length_bins = [
        (n_docs, avg_len) for _, n_docs, avg_len in sorted(length_histogram.collect())
    ]
    expected_doc_counts = sum(
        -n_docs * np.expm1(-avg_len * term_rates) for n_docs, avg_len in length_bins
    )

    residual_idf = np.zeros(n_features)
    doc_freq = np.ones(n_features)
    residual_idf[buckets], doc_freq[buckets] = (
        np.log(expected_doc_counts / doc_counts) * (doc_counts > 1),
        doc_counts,
    )
    idf = np.log((1 + sum(n_docs for n_docs, _ in length_bins)) / doc_freq)
    weights = DenseVector(np.maximum(residual_idf, _MIN_CLUSTERING) * idf)
    scaler = ElementwiseProduct(scalingVec=weights, inputCol="tf", outputCol="features")
    return PipelineModel([hashing_tf, scaler])


def fit_clusters(vectors: DataFrame, n_topics: int = N_TOPICS) -> KMeansModel:
    """Fit weighted k-means once per seed and return the model with the lowest training cost."""
    estimator = KMeans(k=n_topics, distanceMeasure="cosine", predictionCol="topic")
    models = [
        estimator.setWeightCol("weight").setSeed(seed).fit(vectors) for seed in _SEEDS
    ]
    return min(models, key=lambda model: model.summary.trainingCost)


def get_top_topic_terms(
    texts: DataFrame, model: PipelineModel, terms_per_topic: int = 10
) -> DataFrame:
    """Describe each topic by the most frequent term in each of its highest-weighted buckets."""
    top_buckets = [
        (topic, rank, int(bucket), float(centroid[bucket]))
        for topic, centroid in enumerate(model.stages[-1].clusterCenters())
        for rank, bucket in enumerate(np.argsort(-centroid)[:terms_per_topic], 1)
    ]
    schema = "topic INT, rank INT, slot INT, weight DOUBLE"
    term_counts = texts.select(explode("terms").alias("term")).groupBy("term").count()
    hashed_terms = model.stages[0].transform(
        term_counts.withColumn("terms", array("term"))
    )
    bucket_terms = hashed_terms.groupBy(
        unwrap_udt("tf")["indices"][0].alias("slot")
    ).agg(max_by("term", struct("count", "term")).alias("term"))
    top_terms = texts.sparkSession.createDataFrame(top_buckets, schema).join(
        bucket_terms, "slot"
    )
    return top_terms.select("topic", "rank", "term", "weight")
