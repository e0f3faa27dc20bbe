"""Exact top-k search."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import vectors
from reelrank.functions.numbers import total
from reelrank.search.base import MATCHES_SCHEMA, Index, TopKSpec
from reelrank.search.measures import SimilarityMeasure
from reelrank.search.tiles import SHARD_BYTES, Matcher, materialize_items
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import constant_table

# Norms above this power of two, or below its reciprocal, are clamped to the outermost buckets.
MAX_NORM_BUCKET = 16


class ExactIndex(Index):
    """An index that returns the exact top-k items for every query.

    Items are simply broadcast if their vectors fit in ``shard_bytes``. Larger item sets are
    streamed in buckets of similar L2 norm; the number of buckets does not grow with the item
    count. One shard of the highest-norm items is broadcast first. Its k-th score gives each query
    a lower bound, used to prune buckets whose norms are too small to reach it (as in LEMP,
    Teflioudi et al., 2015). The same pruning applies within each bucket. Vectors of equal norm
    cannot be pruned and cost one multiplication per query-item pair.
    """

    def __init__(
        self,
        items: DataFrame,
        measure: type[SimilarityMeasure],
        shard_bytes: int = SHARD_BYTES,
    ):
        self.items, self.measure = items, measure
        size_expr = 8 * total(F.size("vector"))
        self.count, size_in_bytes = items.agg(F.count("*"), size_expr).first()
        self.shard_items = max(1, self.count * shard_bytes // max(1, size_in_bytes))
        self.shards = math.ceil(self.count / self.shard_items)

    def search(
        self, queries: DataFrame, spec: TopKSpec, excluded: DataFrame | None = None
    ) -> DataFrame:
        if self.shards == 0:
            return constant_table(queries.sparkSession, [], MATCHES_SCHEMA)
        matcher = Matcher(self.measure, spec, excluded)
        if self.shards == 1:
            return matcher.by_broadcast(queries, self.items)
        items = self.items.withColumn("length", vectors.l2_norm(F.col("vector")))
        items = items.withColumn("cell", _norm_bucket(F.col("length")))
        max_norms = dict(items.groupBy("cell").agg(F.max("length")).collect())
        if len(max_norms) > 1:
            return self._search_bands(
                materialize(queries, "queries"), items, max_norms, matcher
            )
        single_cell = F.lit(0).cast("long")
        chunks = materialize_items(
            self.items.withColumn("cell", single_cell), self.shard_items
        )
        return matcher.by_sweep(queries, chunks, F.array(single_cell))

    def _search_bands(
        self,
        queries: DataFrame,
        items: DataFrame,
        max_norms: dict[int, float],
        matcher: Matcher,
    ) -> DataFrame:
        spec = matcher.wanted
        query_norm = vectors.l2_norm(F.col("vector"))
        all_cells = [
            F.struct(
                F.lit(cell).cast("long").alias("cell"), F.lit(max_norm).alias("longest")
            )
            for cell, max_norm in max_norms.items()
        ]
        items_by_norm = items.select("item_id", "length").orderBy(
            F.desc("length"), "item_id"
        )
        shard = self.items.join(
            F.broadcast(items_by_norm.limit(self.shard_items)), "item_id", "semi"
        )
        initial_matches = matcher.by_broadcast(queries, shard)
        lower_bounds = initial_matches.select(
            "query_id", F.get("scores", spec.k - 1).alias("floor")
        )

        def can_reach_lower_bound(cell: Column) -> Column:
            upper_bound = self.measure.ceiling(F.col("length"), cell["longest"])
            return upper_bound >= F.col("floor") - spec.tie_width

        probes = (
            queries.select("query_id", query_norm.alias("length"))
            .repartition(matcher.count_blocks(queries), "query_id")
            .join(lower_bounds, "query_id", "left")
            .fillna(spec.above, "floor")
            .withColumn("cells", F.array(all_cells))
            .withColumn(
                "cell", F.explode(F.filter("cells", can_reach_lower_bound)["cell"])
            )
        )
        return matcher.in_cells(queries, probes, items, self.shard_items)


def _norm_bucket(norm: Column) -> Column:
    """Return the rounded, clamped log2 of the norm, negated so the largest norms sort first."""
    exponent = F.least(
        F.greatest(F.log2(norm), F.lit(-MAX_NORM_BUCKET)), F.lit(MAX_NORM_BUCKET)
    )
    return -F.rint(exponent).cast("long")
