"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def many_tasks(spark):
    """Use enough shuffle partitions to expose data skew, and yield the partition count."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    yield 12
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
