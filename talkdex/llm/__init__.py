"""Operators that turn a raw corpus into training data for language models.

The input columns are listed below. Extra columns are ignored, regardless of their names.

- documents: ``doc_id`` (an integer), ``text``, ``lang``, ``source``
- conversations: ``conv_id``, ``turn``, ``role``, ``text``
- vectors: ``vec_id``, ``vector``

Words are delimited by ASCII whitespace (space, and tab through carriage return).
Reused intermediate results are checkpointed under ``spark.checkpoint.dir``. Nothing else in the
library depends on this package.
"""
