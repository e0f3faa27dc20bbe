"""Mix sources to token targets by entropy balancing, using only built-in Spark functions.

Of all sampling rates that meet the targets, those closest in relative entropy to a uniform rate of
1 are ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source (Hainmueller,
2012). The tilts minimise a convex dual, whose gradient is each source's token surplus. They are
solved by Newton's method, with one aggregation per step. Rates change most for long documents, so
the fewest documents are affected. Rates are then rounded to integer copies, preserving totals.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.skew import NARROW_ROW_BYTES, broadcast_if_small, join_skewed
from reelrank.settings import SEED
from reelrank.sources.scratch import materialize

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 200

# At this tilt every rate underflows to zero in double precision.
_LOWEST_TILT = -750.0

# Rounding sorts only the priority bucket in which a source's target is reached.
PRIORITY_BUCKETS = 4096


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def allocate_budget(sources: DataFrame, epochs: float, max_copies: int) -> DataFrame:
    """Add a target column to ``sources`` (source_size, weight; one row per source).

    A budget of ``epochs`` times the total size is split by weight. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed. A source with a null
    or zero weight or size gets a target of zero.

    Each pass is one aggregation that redistributes the budget left by the capped sources. This can
    only raise the tokens per unit of weight, and iteration stops when no further source is capped.
    """
    sources = materialize(sources, "sources")
    size = F.coalesce("source_size", F.lit(0)).cast("long")
    limit = size * max_copies
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    scale = 0.0
    while True:
        is_capped = weight * scale >= limit
        remaining_budget = F.sum(size) * epochs - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or not next_scale > scale:
            return sources.withColumn("target", F.least(limit, weight * scale))
        scale = next_scale


@dataclass(frozen=True)
class SourceMix:
    """Per-source tilts and rounding cutoffs that determine each document's copies independently."""

    sources: DataFrame
    max_copies: int
    seed: int

    def assign(self, sizes: DataFrame) -> DataFrame:
        """Return doc_id, source, size, source_size, target, rate and copies for each input row."""
        assigned = self._assigned(_select_with_source_key(sizes, F.col("size")))
        return assigned.select(
            "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame, size: Column) -> DataFrame:
        """Repeat each row of ``docs`` by its assigned number of copies, keeping all columns."""
        assigned = self._assigned(
            _select_with_source_key(docs, size, F.struct("*").alias("row"))
        )
        repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        return assigned.select("row", repeats).select("row.*")

    def _assigned(self, df: DataFrame) -> DataFrame:
        with_rates = _with_rate_and_priority(
            df, self.sources, self.max_copies, self.seed
        )
        rounded_up = F.when(F.col("priority") < F.col("cutoff"), 1).otherwise(0)
        return with_rates.withColumn("copies", F.floor("rate") + rounded_up)


def solve_mix(
    sizes: DataFrame, targets: DataFrame, max_copies: int, seed: int = SEED
) -> SourceMix:
    """Solve the mix of ``sizes`` (doc_id, source, size) that meets ``targets`` (source, target).

    ``sizes`` is scanned three times, so materialize it first. Each source's sampled size matches
    its target to within half a document plus 0.01%, as far as ``max_copies`` allows. The result
    depends on the rows and the seed, not on row order or partitioning.

    Null is treated as a regular source. Multiple targets for a source are summed, and sources
    without a target are excluded. A null or negative size counts as 0, and such a document gets
    one copy if its source is included. Duplicate rows are rounded identically. Other columns are
    ignored.
    """
    if max_copies < 1:
        raise ValueError("max_copies must be at least 1")
    rows = _select_with_source_key(sizes, F.col("size"))
    histogram = materialize(
        rows.groupBy("key", "size").agg(F.sum("size").alias("tokens")), "cells"
    )
    state = materialize(_initialise_tilts(histogram, targets, max_copies), "tilts")
    row_bytes = (
        F.coalesce(F.octet_length("key.source"), F.lit(0)) + 2 * NARROW_ROW_BYTES
    )
    state_bytes = state.agg(F.sum(row_bytes)).first()[0] or 0
    for _ in range(MAX_NEWTON_STEPS):
        next_state = _newton_step(
            histogram, broadcast_if_small(state, state_bytes), max_copies
        )
        state = materialize(next_state, "tilts")
        if state.where(~F.col("is_solved")).isEmpty():
            break
    else:
        raise ArithmeticError(f"the mix was not solved in {MAX_NEWTON_STEPS} steps")

    tilts = state.select("key", "source_size", "target", "tilt")
    with_rates = _with_rate_and_priority(
        rows, broadcast_if_small(tilts, state_bytes), max_copies, seed
    )
    sources = materialize(
        tilts.join(_compute_rounding_cutoffs(with_rates, state_bytes), "key", "left"),
        "mix",
    )
    return SourceMix(broadcast_if_small(sources, state_bytes), max_copies, seed)


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("key")


def _select_with_source_key(
    docs: DataFrame, size: Column, *extra_cols: Column
) -> DataFrame:
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    return docs.select("doc_id", _source_key(), size, *extra_cols)


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when(F.col("target") <= 0, 0.0)
        .when(exponent >= math.log(max_copies), float(max_copies))
        .otherwise(F.exp(exponent))
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike with doubles, the result is independent of row order."""
    return F.sum(value.cast("decimal(38, 10)")).cast("double")


def _initialise_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Estimate each source's initial tilt, which is exact if its documents are equally long."""
    sources = histogram.groupBy("key").agg(
        F.sum("tokens").alias("source_size"),
        _exact_sum(F.col("tokens").cast("double") * F.col("size")).alias("squares"),
    )
    source_targets = targets.groupBy(_source_key()).agg(
        F.sum("target").cast("double").alias("target")
    )
    size = F.col("source_size").cast("double")
    target = F.col("target")
    max_tilt = F.lit(math.log(max_copies))
    tilt = (
        F.when(target <= 0, _LOWEST_TILT)
        .when(target >= size * max_copies, max_tilt)
        .otherwise(F.log(target / size) * size / F.col("squares"))
    )
    return (
        sources.join(source_targets, "key", "left")
        .withColumn(
            "target", F.least(F.greatest(target, F.lit(0.0)), size * max_copies)
        )
        .select(
            "key",
            "source_size",
            "target",
            tilt.alias("tilt"),
            F.when(target > size, 0.0).otherwise(_LOWEST_TILT).alias("low"),
            max_tilt.alias("high"),
        )
    )


def _newton_step(histogram: DataFrame, state: DataFrame, max_copies: int) -> DataFrame:
    """Apply one Newton update per tilt. Sources share no documents, so the Hessian is diagonal.

    The cap on copies makes the gradient non-smooth, so a step that would leave the interval
    bracketing the solution falls back to bisection.
    """
    rate = _sampling_rate(max_copies)
    tilt = F.col("tilt")
    expected_tokens = rate * F.col("tokens")
    derivatives = (
        join_skewed(histogram, state, "key")
        .groupBy("key", "source_size", "target", "tilt", "low", "high")
        .agg(
            (_exact_sum(expected_tokens) - F.col("target")).alias("gradient"),
            _exact_sum(
                F.when(rate < max_copies, expected_tokens * F.col("size"))
            ).alias("curvature"),
        )
    )
    gradient = F.col("gradient")
    is_solved = F.abs(gradient) <= TOLERANCE * F.greatest("target", F.lit(1.0))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "curvature")
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    return derivatives.select(
        "key",
        "source_size",
        "target",
        F.when(is_solved, tilt).otherwise(next_tilt).alias("tilt"),
        low.alias("low"),
        high.alias("high"),
        is_solved.alias("is_solved"),
    )


def _with_rate_and_priority(
    df: DataFrame, sources: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add each document's sampling rate and its priority for rounding up (Rosén's Pareto sampling).

    P(priority < 0.5) equals the fractional part of the rate. Integer rates get a null priority.
    """
    with_rates = join_skewed(df, sources, "key").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    fraction = F.col("rate") % 1
    down_weight = uniform * (1 - fraction)
    up_weight = (1 - uniform) * fraction
    return with_rates.withColumn(
        "priority", F.when(fraction > 0, down_weight / (down_weight + up_weight))
    )


def _compute_rounding_cutoffs(with_rates: DataFrame, state_bytes: int) -> DataFrame:
    """Find each source's priority cutoff such that rounding up below it best meets the target."""
    bucketed = with_rates.withColumn(
        "slice", F.floor(F.col("priority") * PRIORITY_BUCKETS)
    )
    bucket_totals = bucketed.groupBy("key", "target", "slice").agg(
        F.sum("size").alias("offered"),
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
    )
    source_window = Window.partitionBy("key")
    round_up_tokens = F.when(F.col("slice").isNotNull(), F.col("offered"))
    preceding_tokens = (
        F.sum(round_up_tokens).over(source_window.orderBy("slice")) - round_up_tokens
    )
    shortfall = (
        F.col("target") - F.sum("certain").over(source_window) - preceding_tokens
    )
    cutoff_buckets = (
        bucket_totals.withColumn("missing", shortfall)
        .where(F.col("missing") >= 0)
        .groupBy("key")
        .agg(F.max("slice").alias("slice"), F.min("missing").alias("missing"))
    )
    cutoff_buckets = broadcast_if_small(
        materialize(cutoff_buckets, "slices"), state_bytes
    )

    candidates = (
        bucketed.join(cutoff_buckets, ["key", "slice"])
        .groupBy("key", "slice", "missing", "priority")
        .agg(F.sum("size").alias("size"))
    )
    cumulative_midpoint = (
        F.sum("size").over(source_window.orderBy("priority")) - F.col("size") / 2
    )
    bucket_end = (F.col("slice") + 1) / PRIORITY_BUCKETS
    cutoff = F.when(
        cumulative_midpoint > F.col("missing"), F.col("priority")
    ).otherwise(bucket_end)
    candidate_cutoffs = candidates.withColumn("cutoff", cutoff)
    return candidate_cutoffs.groupBy("key").agg(F.min("cutoff").alias("cutoff"))
