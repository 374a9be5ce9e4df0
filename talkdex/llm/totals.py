"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftright, spark_partition_id

from talkdex.session import checkpoint_to_parquet, task_count


def with_total_before(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the preceding rows of the same group.

    ``rows`` needs a range bucket column, ``section``, that is non-decreasing along ``order_by``.
    Each window partition holds one bucket of one group, or one total per bucket. The result does
    not depend on the bucket boundaries.
    """
    keys = [*group_by, "section"]
    totals = rows.groupBy(*keys).agg(F.sum(amount).alias("total"))
    bucket_offsets = totals.select(
        *keys,
        _exclusive_running_sum(col("total"), group_by, ["section"]).alias("before"),
    )
    sum_within_bucket = _exclusive_running_sum(amount, keys, order_by)
    return rows.join(bucket_offsets, keys).withColumn(
        "before", col("before") + sum_within_bucket
    )


def range_bucket(spark: SparkSession, fraction: Column) -> Column:
    """Map values between 0 and 1 to equal-width range buckets (``section``), one per task."""
    return floor(fraction * task_count(spark)).alias("section")


def assign_range_buckets(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``rows`` on ``order_by`` into one ``section`` per task, even with skewed keys.

    Ties are split by source partition. Spark resamples the range boundaries each time it executes
    a plan, so the result is checkpointed.
    """
    with_partition_id = rows.withColumn("section", spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(
        task_count(rows.sparkSession), *order_by, "section"
    )
    return checkpoint_to_parquet(
        partitioned.withColumn("section", spark_partition_id()), "sections"
    )


def hash_to_fraction(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1). The mapping is non-decreasing."""
    return (shiftright(hash_value, 12) + 2.0**51 + 0.5) / 2.0**52


def _exclusive_running_sum(
    amount: Column, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window) - amount
