"""Approximate top-k search that probes only the item clusters nearest to each query."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import to_matrix
from reelrank.operators.lists import explode_lists
from reelrank.operators.sweeps import iter_chunks
from reelrank.search.base import Index, TopKSpec
from reelrank.search.exact import ExactIndex
from reelrank.search.measures import SimilarityMeasure, NegativeDistance
from reelrank.search.tiles import Matcher, materialize_items
from reelrank.session import broadcast_with_code
from reelrank.settings import SEED
from reelrank.sources.scratch import materialize

log = logging.getLogger(__name__)

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 512

# Roughly balances the cost of scoring the centroids against scanning the selected clusters.
CLUSTERS_PER_SQRT_ITEMS = 4

TRAINING_ITEMS_PER_CLUSTER = 128
TRAINING_ITERATIONS = 2
VECTOR_BATCH_SIZE = 256


def build_index(
    items: DataFrame,
    measure: type[SimilarityMeasure],
    k: int,
    recall: float = TARGET_RECALL,
) -> Index:
    """Build an index for about ``k`` results per query: exact if ``recall`` is 1, else clustered."""
    exact_index = ExactIndex(items, measure)
    if recall >= 1 or exact_index.count == 0:
        return exact_index
    return ClusteredIndex(
        exact_index,
        math.ceil(CLUSTERS_PER_SQRT_ITEMS * math.sqrt(exact_index.count / k)),
        recall,
    )


@dataclass(frozen=True)
class _Centroids:
    """Cluster centroids and sizes, broadcast to every task for query routing."""

    vectors: np.ndarray
    sizes: np.ndarray
    measure: type[SimilarityMeasure]

    def detours(self, queries: pa.Array, items_needed: pa.Array) -> np.ndarray:
        """Return the similarity gap between each query's nearest centroid and every centroid.

        The gap is set to zero for as many of the nearest clusters as cover ``items_needed`` items.
        """
        similarities = self.measure.closeness(to_matrix(queries), self.vectors)
        gaps = similarities.max(axis=1, keepdims=True) - similarities
        order = gaps.argsort(axis=1)
        preceding_counts = self.sizes[order].cumsum(axis=1) - self.sizes[order]
        query_indices, ranks = np.nonzero(
            preceding_counts < items_needed.to_numpy()[:, None]
        )
        gaps[query_indices, order[query_indices, ranks]] = 0
        return gaps


def _split_into_batches(values: pa.Array) -> list[pa.Array]:
    starts = range(0, len(values), VECTOR_BATCH_SIZE)
    return [values.slice(start, VECTOR_BATCH_SIZE) for start in starts]


class ClusteredIndex(Index):
    """An inverted file (IVF) index over k-means clusters, calibrated to a target recall.

    Each query probes enough of its nearest clusters to return k results, plus all others within a
    shared similarity gap. The gap is calibrated for each search by running a few hundred queries
    exactly and choosing a value that covers a ``recall`` fraction of their matches.
    Scores are always exact. The clusters are broadcast if they fit in one shard and streamed in
    chunks otherwise; both strategies return the same results.
    """

    def __init__(
        self, exact_index: ExactIndex, num_clusters: int, recall: float = TARGET_RECALL
    ):
        self.exact, self.recall = exact_index, recall
        centroids = self._train_centres(num_clusters)
        assignments = _with_nearest_centroid(exact_index.items, centroids)
        self.chunks = None
        if exact_index.shards > 1:
            self.chunks = materialize_items(
                assignments.hint("rebalance", "cell"), exact_index.shard_items
            )
            assignments = self.chunks.mapInArrow(
                _iter_cell_assignments, "cell long, item_id long"
            )
        self.items = materialize(assignments, "items")
        cluster_counts = dict(self.items.groupBy("cell").count().collect())
        sizes = np.array(
            [cluster_counts.get(cluster, 0) for cluster in range(len(centroids))]
        )
        self.centres = _Centroids(centroids, sizes, exact_index.measure)

    def search(
        self, queries: DataFrame, spec: TopKSpec, excluded: DataFrame | None = None
    ) -> DataFrame:
        cells = self._clusters_within(self._calibrate(queries, spec, excluded), spec.k)
        matcher = Matcher(self.exact.measure, spec, excluded)
        if self.chunks is not None:
            return matcher.by_sweep(queries, self.chunks, cells)
        queries_with_counts = materialize(
            _with_exclusion_counts(queries, excluded), "queries"
        )
        return matcher.by_broadcast(queries_with_counts, self.items, cells)

    def _search_everywhere(
        self, queries: DataFrame, spec: TopKSpec, excluded: DataFrame | None
    ) -> DataFrame:
        """Run an exact search, reusing the materialized cluster chunks if available."""
        if self.chunks is None:
            return self.exact.search(queries, spec, excluded)
        cells = F.sequence(F.lit(0), F.lit(len(self.centres.sizes) - 1).cast("long"))
        return Matcher(self.exact.measure, spec, excluded).by_sweep(
            queries, self.chunks, cells
        )

    def _clusters_within(self, max_gap: float, k: int) -> Column:
        """Return an array column of the clusters to probe for each query."""
        centroids_bc = broadcast_with_code(self.items.sparkSession, self.centres)

        @F.arrow_udf("array<long>")
        def select_clusters(vectors: pa.Array, items_needed: pa.Array) -> pa.Array:
            gap_batches = map(
                centroids_bc.value.detours,
                _split_into_batches(vectors),
                _split_into_batches(items_needed),
            )
            probes = [
                np.flatnonzero(gaps <= max_gap)
                for batch in gap_batches
                for gaps in batch
            ]
            return pa.array(probes)

        return select_clusters("vector", _min_items_to_scan(k))

    def _train_centres(self, num_clusters: int) -> np.ndarray:
        """Train centroids on a sample. They only route queries, so all items remain searchable."""
        one_in = max(1, self.exact.count // (num_clusters * TRAINING_ITEMS_PER_CLUSTER))
        sample = self.exact.items.where(F.xxhash64("item_id") % one_in == 0)
        seeds = sample.orderBy(F.xxhash64("item_id", F.lit(SEED))).limit(num_clusters)
        centroids = to_matrix(seeds.toArrow()["vector"])
        mean = vector_to_array(Summarizer.mean(array_to_vector(F.col("vector")))).alias(
            "mean"
        )
        for _ in range(TRAINING_ITERATIONS):
            means = _with_nearest_centroid(sample, centroids).groupBy("cell").agg(mean)
            centroids = to_matrix(means.toArrow().sort_by("cell")["mean"])
        return centroids

    def _calibrate(
        self, queries: DataFrame, spec: TopKSpec, excluded: DataFrame | None
    ) -> float:
        """Return the smallest similarity gap that achieves the target recall on a query sample."""
        sample = queries.orderBy(F.xxhash64("query_id")).limit(CALIBRATION_QUERIES)
        calibration_queries = queries.sparkSession.createDataFrame(sample.toArrow())
        if excluded is not None:
            excluded = excluded.join(
                F.broadcast(calibration_queries), "query_id", "left_semi"
            )
        ground_truth = explode_lists(
            self._search_everywhere(calibration_queries, spec, excluded)
        )
        matches = (
            ground_truth.join(self.items, "item_id")
            .select("query_id", "cell")
            .toArrow()
        )
        if matches.num_rows == 0:
            return math.inf

        queries_with_counts = _with_exclusion_counts(
            calibration_queries, excluded
        ).select("*", _min_items_to_scan(spec.k))
        query_table = queries_with_counts.toArrow().sort_by("query_id")
        gaps = self.centres.detours(query_table["vector"], query_table["items_needed"])
        query_indices = np.searchsorted(
            query_table["query_id"].to_numpy(), matches["query_id"].to_numpy()
        )
        match_gaps = gaps[query_indices, matches["cell"].to_numpy()]
        max_gap = (
            float(np.quantile(match_gaps, self.recall, method="higher"))
            + spec.tie_width
        )
        scanned_fraction = (
            (gaps <= max_gap) @ self.centres.sizes
        ).mean() / self.exact.count
        log.info(
            "a recall of %s visits %.1f%% of the items",
            self.recall,
            100 * scanned_fraction,
        )
        return max_gap


def _with_nearest_centroid(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = broadcast_with_code(items.sparkSession, centroids)

    @F.arrow_udf("long")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        batches = map(to_matrix, _split_into_batches(vectors))
        cluster_ids = [
            NegativeDistance.closeness(batch, centroids_bc.value).argmax(1)
            for batch in batches
        ]
        return pa.array(np.concatenate(cluster_ids))

    return items.withColumn("cell", find_nearest_centroid("vector"))


def _iter_cell_assignments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for cells, item_ids, _ in iter_chunks(batches):
        yield pa.record_batch([cells, item_ids], ["cell", "item_id"])


def _with_exclusion_counts(queries: DataFrame, excluded: DataFrame | None) -> DataFrame:
    if excluded is None:
        return queries.withColumn("excluded_rows", F.lit(0))
    counts = excluded.groupBy("query_id").agg(F.count("*").alias("excluded_rows"))
    return queries.join(counts, "query_id", "left")


def _min_items_to_scan(k: int) -> Column:
    """Return the number of items a query must scan so that ``k`` remain after exclusions."""
    return (
        (F.coalesce("excluded_rows", F.lit(0)) + k).cast("long").alias("items_needed")
    )
