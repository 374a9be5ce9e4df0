"""Jobs that train a topic model on transcripts and assign topics to episodes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from talkdex.operators import topics
from talkdex.session import cached, checkpoint, task_count

_LABEL_COLUMNS = ("episode_id", "feed_url", "doc_len", "topic")


def train_topics(
    episodes: DataFrame,
    model_folder: str,
    n_topics: int = topics.N_TOPICS,
    n_features: int = topics.N_FEATURES,
) -> DataFrame:
    """Train a model, save it with each topic's top terms, and return the episode labels."""
    inputs = topics.prepare_topic_inputs(
        episodes.select("episode_id", "feed_url", "transcription")
    )
    # Use a deterministic order so k-means initialization does not depend on input partitioning.
    texts = topics.deduplicate_texts(episodes).repartition(
        task_count(episodes.sparkSession), "terms"
    )
    texts = checkpoint(texts.sortWithinPartitions(xxhash64("terms"), "weight"))
    if texts.isEmpty():
        return inputs.withColumn("topic", lit(0)).select(*_LABEL_COLUMNS)
    vectorizer = topics.fit_vectorizer(texts, n_features)
    with cached(vectorizer.transform(texts).select("features", "weight")) as vectors:
        model = PipelineModel(
            [*vectorizer.stages, topics.fit_clusters(vectors, n_topics)]
        )
    model.save(f"{model_folder}/model")
    topics.get_top_topic_terms(texts, model).write.parquet(
        f"{model_folder}/leading_terms"
    )
    return model.transform(inputs).select(*_LABEL_COLUMNS)


def apply_topics(episodes: DataFrame, model_folder: str) -> DataFrame:
    """Label episodes, including unseen ones, with a model saved by ``train_topics``."""
    model = PipelineModel.load(f"{model_folder}/model")
    return model.transform(topics.prepare_topic_inputs(episodes)).select(
        *_LABEL_COLUMNS
    )
