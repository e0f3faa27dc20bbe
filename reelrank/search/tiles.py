"""Distributed matching of queries to items in tiles of bounded size."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import to_matrix
from reelrank.functions.vectors import l2_norm
from reelrank.operators.skew import (
    join_skewed,
    estimate_partition_count,
    get_compute_heavy_partition_count,
)
from reelrank.operators.sweeps import (
    CHUNK_SCHEMA,
    Chunks,
    materialize_chunks,
    map_partitions_with_chunks,
    serialize_chunk,
)
from reelrank.search.base import MATCHES_SCHEMA, TopKSpec
from reelrank.search.measures import SimilarityMeasure
from reelrank.search.selection import Shard, merge_sorted
from reelrank.search.shortlists import CandidateBuffers, get_buffer_capacity

# Maximum size of the broadcast item vectors. Every Python worker holds several copies of them.
SHARD_BYTES = 16 * 2**20

# Maximum number of items in each chunk that a task scans.
CHUNK_ITEMS = 4096

# Candidate buffer slots per task, which determine how many queries the task handles.
TASK_PLACES = 2**22

# Each query block costs another scan of the items, so smaller blocks are used only when required.
MIN_BLOCK_QUERIES = 2048

# Each join partition has its own sort buffers, so coalesce at most this many into one task.
MAX_JOINS_PER_TASK = 4


@dataclass(frozen=True)
class Matcher:
    """Runs the steps of a top-k search. ``excluded`` holds the pairs that must not be matched."""

    measure: type[SimilarityMeasure]
    wanted: TopKSpec
    excluded: DataFrame | None

    def by_broadcast(
        self, queries: DataFrame, shard: DataFrame, cells: Column | None = None
    ) -> DataFrame:
        """Match all queries against one non-empty shard, whose size the caller must bound.

        ``cells`` restricts each query to the items whose ``cell`` it lists.
        """
        measure, spec = self.measure, self.wanted
        context = shard.sparkSession.sparkContext
        item_cell, query_cells = (
            ([], []) if cells is None else (["cell"], [cells.alias("cells")])
        )
        items = context.broadcast(
            shard.select("item_id", "vector", *item_cell).toArrow()
        )

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shard = None
            for batch in batches:
                loaded_shard = loaded_shard or Shard(items.value, measure, spec)
                yield from loaded_shard.matches(batch)

        requests = queries.select(
            "query_id", "vector", no_score_threshold(), *query_cells
        )
        num_tasks = get_compute_heavy_partition_count(queries)
        num_blocks = self.count_blocks(queries)
        requests = requests.repartition(num_tasks, "query_id")
        requests = self._with_excluded(
            requests, F.broadcast(shard.select("item_id")), []
        )
        if num_blocks > num_tasks:
            requests = requests.repartition(num_blocks, "query_id")
        return requests.mapInArrow(match_partition, MATCHES_SCHEMA)

    def by_sweep(
        self, queries: DataFrame, chunks: DataFrame, cells: Column
    ) -> DataFrame:
        """Match each query against its ``cells`` in the chunks from :func:`materialize_items`.

        Each task buffers candidates for a block of queries while scanning the items, so it emits
        only final top-k lists. ``cells`` may reference the query's ``excluded_rows`` count.
        """
        num_tasks = self.count_blocks(queries)
        requests = self._requests(queries, num_tasks).select(
            "*", no_score_threshold(), cells.alias("cells")
        )
        return self._swept(requests, num_tasks, chunks)

    def in_cells(
        self,
        queries: DataFrame,
        probes: DataFrame,
        items: DataFrame,
        items_per_shard: int,
    ) -> DataFrame:
        """Like :meth:`by_sweep`, with ``probes`` as rows of ``query_id``, ``cell`` and ``floor``."""
        probes_by_query = probes.groupBy("query_id").agg(
            F.collect_set("cell").alias("cells"), F.min("floor").alias("floor")
        )
        num_tasks = self.count_blocks(queries)
        requests = self._requests(queries, num_tasks).join(
            probes_by_query.hint("merge"), "query_id", "left"
        )
        chunks = materialize_items(items, items_per_shard)
        return self._swept(requests.fillna(-math.inf, "floor"), num_tasks, chunks)

    def merge(self, lists: DataFrame) -> DataFrame:
        """Merge each query's top-k lists into one, deduplicating items."""
        spec = self.wanted
        by_query = lists.repartition(
            get_compute_heavy_partition_count(lists), "query_id"
        )
        return by_query.sortWithinPartitions("query_id").mapInArrow(
            lambda batches: merge_sorted(batches, spec), MATCHES_SCHEMA
        )

    def count_blocks(self, queries: DataFrame) -> int:
        """Return the number of query blocks to use so that each fits in one task."""
        num_queries = queries.count()
        min_blocks = estimate_partition_count(
            queries, num_queries * get_buffer_capacity(self.wanted.k), TASK_PLACES
        )
        return max(
            min_blocks,
            min(
                get_compute_heavy_partition_count(queries),
                num_queries // MIN_BLOCK_QUERIES,
            ),
        )

    def _requests(self, queries: DataFrame, num_tasks: int) -> DataFrame:
        """Partition the queries into blocks and add each query's distinct ``excluded`` item ids."""
        blocks = queries.repartition(num_tasks, "query_id")
        if self.excluded is None:
            null_array = F.lit(None).cast("array<long>")
            return blocks.withColumns(
                {"excluded": null_array, "excluded_rows": F.lit(0)}
            )
        exclusions = self.excluded.groupBy("query_id").agg(
            F.collect_set("item_id").alias("excluded"),
            F.count("*").alias("excluded_rows"),
        )
        # Co-partition both sides, or the join inherits the partitioning of the exclusions.
        return blocks.join(
            exclusions.repartition(num_tasks, "query_id").hint("merge"),
            "query_id",
            "left",
        )

    def _swept(
        self, requests: DataFrame, num_tasks: int, chunks: DataFrame
    ) -> DataFrame:
        measure, spec = self.measure, self.wanted

        def match_block(block: pa.Table, chunks: Chunks) -> Iterator[pa.RecordBatch]:
            buffers = CandidateBuffers(block, measure, spec)
            for chunk in chunks:
                buffers.offer(*chunk)
            return buffers.lists()

        requests = requests.select("query_id", "vector", "floor", "cells", "excluded")
        # A join spreads a few blocks over all shuffle partitions, and each would scan every item.
        if get_compute_heavy_partition_count(requests) > MAX_JOINS_PER_TASK * num_tasks:
            requests = requests.repartition(num_tasks, "query_id")
        return map_partitions_with_chunks(
            requests.coalesce(num_tasks), chunks, match_block, MATCHES_SCHEMA
        )

    def _with_excluded(
        self, requests: DataFrame, items: DataFrame, shard_keys: list[str]
    ) -> DataFrame:
        """Add the list of excluded items to each request.

        A list holds only one shard's distinct items, so it stays bounded for very active users.
        """
        if self.excluded is None:
            return requests.withColumn("excluded", F.lit(None).cast("array<long>"))
        join_keys = ["query_id", *shard_keys]
        excluded_pairs = join_skewed(
            self.excluded, items.select("item_id", *shard_keys), "item_id"
        )
        exclusions = excluded_pairs.groupBy(*join_keys).agg(
            F.collect_set("item_id").alias("excluded")
        )
        return requests.join(exclusions, join_keys, "left")


def materialize_items(items: DataFrame, items_per_shard: int) -> DataFrame:
    """Materialize chunks of ``cell``, ``item_id`` and ``vector``, by descending norm per cell."""
    chunk_size = min(items_per_shard, CHUNK_ITEMS)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                cells, item_ids, vectors = batch.slice(start, chunk_size).columns
                yield serialize_chunk(
                    cells.to_numpy(), item_ids.to_numpy(), to_matrix(vectors)
                )

    sorted_items = (
        items.withColumn("length", l2_norm(F.col("vector")))
        .sortWithinPartitions("cell", F.desc("length"))
        .select("cell", "item_id", "vector")
    )
    return materialize_chunks(
        sorted_items.mapInArrow(serialize_batches, CHUNK_SCHEMA), "item-chunks"
    )


def no_score_threshold() -> Column:
    """Return the ``floor`` column for requests with no minimum score."""
    return F.lit(-math.inf).alias("floor")
