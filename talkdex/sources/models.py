"""Distribute a speech model from shared storage to the executors."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import SparkSession

from talkdex.functions.recognizers import OnnxRecognizer, RecognizerFactory


def distribute_onnx_recognizer(
    spark: SparkSession, model_path: str, vocabulary_path: str, standardize: bool = True
) -> RecognizerFactory:
    """Distribute the model and vocabulary files and return an ``OnnxRecognizer`` factory.

    Each executor fetches the files once, including executors added later.
    """
    paths = model_path, vocabulary_path
    for path in paths:
        spark.sparkContext.addFile(path)
    return partial(OnnxRecognizer, *map(posixpath.basename, paths), standardize)
