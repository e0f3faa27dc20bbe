"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import coalesce_batches
from reelrank.operators.skew import join_skewed
from reelrank.sources.scratch import materialize

EDGE_SCHEMA = "id long, other long"

LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return (id, component) for the edges in ``links`` (id, other), labelled by minimum id.

    The minimum id of each component is omitted. Each iteration hooks every node to its smallest
    neighbour and applies path halving (Liu and Tarjan, 2019). Tasks first contract a million edges
    each, so a graph up to that size converges immediately. The edge count never grows, no node's
    adjacency list is collected in one place, and every iteration is materialized, so losing an
    executor only requires recomputing part of one iteration.
    """
    while True:
        links = materialize(links, "links")
        num_tasks = max(1, math.ceil(links.count() / LINKS_PER_TASK))
        links = materialize(
            links.coalesce(num_tasks).mapInArrow(_contract_edges, EDGE_SCHEMA), "links"
        )
        if num_tasks == 1 or _is_star_forest(links):
            return links.withColumnRenamed("other", "component")
        links = _hook_and_shortcut(links).distinct()


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Left join component labels onto ``rows``, defaulting to the row's own id if unmatched."""
    joined = join_skewed(rows, components, "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable index after adding the (``left``, ``right``) edges."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each node at the minimum id of its local component, never increasing the edge count."""
    for links in coalesce_batches(batches, LINKS_PER_TASK):
        ids, endpoints = np.unique(
            np.concatenate([links["id"], links["other"]]), return_inverse=True
        )
        root_ids = ids[merge_labels(np.arange(len(ids)), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"id": ids, "other": root_ids}).filter(ids != root_ids)


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node that points to a smaller id has degree one."""
    endpoints = links.select(F.posexplode(F.array("id", "other")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return nodes.where((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _hook_and_shortcut(links: DataFrame) -> DataFrame:
    """Shortcut each node's parent edge to its grandparent; move its other edges to the parent."""
    parents = links.groupBy("id").agg(F.min("other").alias("parent"))
    joined = join_skewed(links, parents, "id")
    joined = join_skewed(joined, parents.toDF("other", "beyond"), "other", "left")
    src = F.when(F.col("other") == F.col("parent"), F.col("id")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("beyond", "other")
    rewired = joined.select(
        F.greatest(src, dst).alias("id"), F.least(src, dst).alias("other")
    )
    return rewired.where(F.col("id") != F.col("other"))
