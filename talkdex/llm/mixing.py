"""Source mixing by entropy balancing (Hainmueller, 2012), using only Spark built-ins.

Every document starts with a sampling rate of 1. The mix minimizes relative entropy to those rates,
subject to a target word count per source and a maximum rate. The convex dual has one Lagrange
multiplier per source, its ``tilt``, and the solution is

    rate = min(max_copies, exp(tilt * size ** length_power))

Newton's method solves for all tilts at once, with one distributed aggregation per iteration. The
rates are then rounded to integer copy counts by Pareto order sampling (Rosén, 1997).

Null and empty texts have size 0 and get no copies. A null source is treated as a separate source.
Duplicate rows are all counted, and rows with the same id, source and size get the same number of
copies. Other columns are ignored regardless of their names, and empty input produces an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    octet_length,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from talkdex.functions.binding import evaluate_once
from talkdex.llm.columns import doc_id, label_key, word_count
from talkdex.llm.totals import hash_to_fraction, range_bucket, with_total_before
from talkdex.operators.keyed import broadcast_if_small
from talkdex.session import checkpoint_to_parquet

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MixRules:
    """Mixing settings. ``budget`` is the output size as a multiple of the corpus size.

    With ``length_power`` 0, entropy is computed over words and all documents in a source share one
    rate. With 1, it is computed over documents and long ones absorb nearly all of the adjustment.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_power: float = 0.5
    seed: int = 0


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` in words, checkpointed to tokenize only once."""
    return checkpoint_to_parquet(
        docs.select(doc_id(), "source", word_count().alias("size")), "sizes"
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    sources = sizes.select("source", label_key("source").alias("key")).distinct()
    partitioned = sources.repartitionByRange("key").withColumn(
        "section", spark_partition_id()
    )
    ranked = with_total_before(
        checkpoint_to_parquet(partitioned, "sources"), [], ["key"], lit(1)
    )
    weights = lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[col("before") % len(cycle)].alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A solved mix, with one row of parameters per source for computing document copy counts."""

    sources: DataFrame
    rules: MixRules

    @classmethod
    def solve(
        cls, sizes: DataFrame, weights: DataFrame, rules: MixRules = MixRules()
    ) -> Mix:
        """Balance ``sizes`` to the ``weight`` of each ``source``. Unlisted sources get weight 0.

        Each source ends within half a document of its target, counting duplicate rows as one.
        """
        keyed = sizes.withColumn("key", label_key("source"))
        histogram = checkpoint_to_parquet(
            keyed.groupBy("key", "size").agg(F.sum("size").alias("words")), "lengths"
        )
        tilts = _solve_tilts(
            histogram, _allocate_targets(histogram, weights, rules), rules
        )
        cutoffs = _compute_rounding_cutoffs(_with_rates(sizes, tilts, rules), tilts)
        return cls(
            checkpoint_to_parquet(tilts.join(cutoffs, "key", "left"), "mix"), rules
        )

    def copies(self, sizes: DataFrame) -> DataFrame:
        """Return each row of ``sizes`` with its source size, source target, rate and copy count."""
        rates = _with_rates(
            sizes.select("doc_id", "source", "size"), self.sources, self.rules
        )
        return rates.select(
            "doc_id", "source", "size", "source_size", "target", "rate", _copy_count()
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample ``docs``, repeating each row by its copy count with all columns unchanged."""
        row = struct("*").alias("row")
        sizes = docs.select(
            row, doc_id(), "source", evaluate_once(word_count()).alias("size")
        )
        rates = _with_rates(sizes, self.sources, self.rules)
        return rates.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
            "row.*"
        )


def _allocate_targets(
    histogram: DataFrame, weights: DataFrame, rules: MixRules
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources at capacity."""
    sizes = histogram.groupBy("key").agg(F.sum("words").alias("source_size"))
    weights = weights.groupBy(label_key("source").alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = checkpoint_to_parquet(
        sizes.join(weights, "key", "left").fillna({"weight": 0}), "sources"
    )
    capacity = col("source_size") * rules.max_copies
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("double"))),
        ).first()
        next_scale = (
            (total_words * rules.budget - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = least(col("weight") * scale, capacity).cast("double")
            return sources.select("key", "source_size", target.alias("target"))
        scale = next_scale


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, rules: MixRules
) -> DataFrame:
    """Solve for each source's ``tilt``. Only the convergence check is returned to the driver.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is
    diagonal. Newton steps use the log of the word count, which is nearly linear in the tilt, and
    fall back to bisection if they would leave the bracket around the root.
    """
    tilt = col("tilt")
    target = col("target")
    expected_words = col("expected_words")
    max_tilt = math.log(rules.max_copies)
    ratio = try_divide("target", "source_size")
    state = targets.withColumns(
        {
            "tilt": when(ratio >= rules.max_copies, max_tilt).otherwise(0.0),
            "low": least(log(ratio), lit(0.0)),
            "high": lit(max_tilt),
        }
    )
    rate = _sampling_rate(rules)
    slope = when(rate < rules.max_copies, rate * F.pow("size", rules.length_power))
    converged = F.abs(expected_words - target) <= target * _TOLERANCE
    low = when(expected_words < target, tilt).otherwise(col("low"))
    high = when(expected_words > target, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(
        (log(expected_words) - log(target)) * expected_words, col("hessian")
    )
    next_tilt = (
        when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    while True:
        sums = (
            histogram.join(state, "key")
            .groupBy(*state.columns)
            .agg(
                F.sum(rate * col("words")).alias("expected_words"),
                F.sum(slope * col("words")).alias("hessian"),
            )
        )
        updated = sums.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
        )
        updated = checkpoint_to_parquet(updated.hint("rebalance"), "tilts")
        if updated.filter(~col("solved")).isEmpty():
            return updated.select(*targets.columns, "tilt")
        state = updated.select(*state.columns)


def _sampling_rate(rules: MixRules) -> Column:
    exponent = col("tilt") * F.pow("size", rules.length_power)
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(exponent >= math.log(rules.max_copies), float(rules.max_copies))
        .otherwise(exp(exponent))
    )


def _with_rates(sizes: DataFrame, sources: DataFrame, rules: MixRules) -> DataFrame:
    """Add ``rate`` and ``place``, the Pareto sampling sort key. The lowest keys round up first.

    The probability that ``place`` is below 0.5 equals the fractional part of the rate.
    """
    sources = broadcast_if_small(sources, octet_length("key") + 32)
    joined = sizes.withColumn("key", label_key("source")).join(sources, "key", "left")
    uniform = hash_to_fraction(xxhash64(lit(rules.seed), "doc_id", "size"))
    fraction = col("rate") - floor("rate")
    floor_weight = uniform * (1 - fraction)
    ceil_weight = (1 - uniform) * fraction
    sort_key = when(fraction > 0, floor_weight / (floor_weight + ceil_weight))
    return joined.withColumn("rate", _sampling_rate(rules)).withColumn(
        "place", sort_key
    )


def _compute_rounding_cutoffs(rates: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the highest ``place`` to round up per source, chosen to get closest to the target."""
    floor_totals = rates.groupBy("key").agg(
        F.sum(floor("rate") * col("size")).alias("whole_words")
    )
    candidates = (
        rates.dropna(subset="place")
        .groupBy("key", "place")
        .agg(F.sum("size").alias("words"))
    )
    candidates = candidates.select("*", range_bucket(rates.sparkSession, col("place")))
    running_totals = with_total_before(candidates, ["key"], ["place"], col("words"))
    midpoint = col("whole_words") + col("before") + col("words") / 2
    rounded_up = running_totals.join(
        checkpoint_to_parquet(targets.join(floor_totals, "key"), "remainders"), "key"
    )
    rounded_up = rounded_up.filter(midpoint <= col("target"))
    return rounded_up.groupBy("key").agg(F.max("place").alias("cut"))


def _copy_count() -> Column:
    extra_copy = when(col("place") <= col("cut"), 1).otherwise(0)
    return coalesce(floor("rate") + extra_copy, lit(0)).cast("int").alias("copies")
