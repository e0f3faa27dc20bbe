"""Executor-side top-k selection within a shard, and merging of partial results."""

import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.arrow import flatten, from_rows, to_matrix, to_rows
from reelrank.operators.lists import top_k_indices
from reelrank.search.base import TopKSpec
from reelrank.search.measures import SimilarityMeasure

MAX_SCORES_PER_BATCH = 2**22
MAX_LISTS_PER_BATCH = 128

# Fraction of a shard scored up front to find a lower bound on each query's top-k scores.
PRESCAN_FRACTION = 1 / 16
PRESCAN_ITEMS_PER_MATCH = 2


class _Matches(NamedTuple):
    query_id: int
    item_ids: np.ndarray
    scores: np.ndarray


class Shard:
    """A bounded in-memory set of items to score against batches of queries.

    Items with a ``cell`` are scored only for requests that list it in their ``cells``. Otherwise,
    items are sorted by descending norm, and a query's scan stops once the norms are too small to
    beat its matches among the highest-norm items.
    """

    def __init__(
        self, items: pa.Table, measure: type[SimilarityMeasure], wanted: TopKSpec
    ):
        self.measure, self.wanted = measure, wanted
        rows = measure.item_rows(to_matrix(items["vector"]))
        has_cells = "cell" in items.column_names
        keys = items["cell"].to_numpy() if has_cells else -np.linalg.norm(rows, axis=1)
        order = np.argsort(keys)
        self.rows = rows[order]
        self.sort_keys = keys[order]
        self.item_ids = items["item_id"].to_numpy()[order]
        self.by_id = np.argsort(self.item_ids)

    def matches(self, requests: pa.Table | pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of top-k results, with one row per request that has a match.

        Each request has a ``query_id``, a ``vector``, its ``excluded`` items in this shard, and
        a score lower bound (``floor``) below which items can be safely pruned.
        """
        batch_size = min(
            MAX_LISTS_PER_BATCH, math.ceil(MAX_SCORES_PER_BATCH / len(self.item_ids))
        )
        batch_slices = [
            slice(start, start + batch_size)
            for start in range(0, len(requests), batch_size)
        ]
        if "cells" in requests.column_names:
            similarity_batches = (
                self._in_cells(requests[batch_slice]) for batch_slice in batch_slices
            )
        else:
            depths = np.concatenate(
                [self._depths(requests[batch_slice]) for batch_slice in batch_slices]
            )
            requests, depths = requests.take(np.argsort(depths)), np.sort(depths)
            similarity_batches = (
                self._down_to(requests[batch_slice], depths[batch_slice][-1])
                for batch_slice in batch_slices
            )
        for batch_slice, similarities in zip(batch_slices, similarity_batches):
            query_ids, lower_bounds = (
                requests[name][batch_slice].to_pylist()
                for name in ("query_id", "floor")
            )
            yield _to_record_batch(
                map(self._best, query_ids, similarities, lower_bounds)
            )

    def _in_cells(self, requests: pa.Table) -> np.ndarray:
        """Return raw similarities for all items, with -inf for those outside a request's cells."""
        queries = self._query_rows(requests)
        similarities = np.full((len(queries), len(self.rows)), -np.inf)
        cells, request_indices = flatten(requests["cells"])
        for cell in np.unique(cells):
            item_slice = slice(*np.searchsorted(self.sort_keys, [cell, cell + 1]))
            query_indices = request_indices[cells == cell]
            similarities[query_indices, item_slice] = (
                queries[query_indices] @ self.rows[item_slice].T
            )
        return self._without_excluded(similarities, requests)

    def _depths(self, requests: pa.Table) -> np.ndarray:
        """Return each request's scan depth: how many highest-norm items could be in its top k."""
        prescan_size = int(len(self.rows) * PRESCAN_FRACTION)
        if prescan_size < PRESCAN_ITEMS_PER_MATCH * self.wanted.k:
            return np.full(len(requests), len(self.rows))
        lower_bounds = map(
            self._floor,
            self._down_to(requests, prescan_size),
            requests["floor"].to_pylist(),
        )
        query_norms = np.linalg.norm(self._query_rows(requests), axis=1)
        min_item_norms = np.divide(
            list(lower_bounds),
            query_norms,
            out=np.zeros(len(requests)),
            where=query_norms > 0,
        )
        return np.searchsorted(self.sort_keys, -min_item_norms, side="right")

    def _down_to(self, requests: pa.Table, depth: int) -> np.ndarray:
        """Return raw similarities for the ``depth`` highest-norm items."""
        return self._without_excluded(
            self._query_rows(requests) @ self.rows[:depth].T, requests
        )

    def _query_rows(self, requests: pa.Table) -> np.ndarray:
        return self.measure.query_rows(to_matrix(requests["vector"]))

    def _without_excluded(
        self, similarities: np.ndarray, requests: pa.Table
    ) -> np.ndarray:
        excluded_ids, request_indices = flatten(requests["excluded"])
        item_indices = self.by_id[
            np.searchsorted(self.item_ids, excluded_ids, sorter=self.by_id)
        ]
        is_scored = item_indices < similarities.shape[1]
        similarities[request_indices[is_scored], item_indices[is_scored]] = -np.inf
        return similarities

    def _floor(self, similarities: np.ndarray, lower_bound: float) -> float:
        """Return a strict lower bound on the top-k raw similarities, given those seen so far."""
        measure, spec = self.measure, self.wanted
        lower_bound = max(
            lower_bound,
            spec.above,
            measure.to_score(_kth_largest_lower_bound(similarities, spec.k)),
        )
        return measure.to_closeness(lower_bound - spec.tie_width)

    def _best(
        self, query_id: int, similarities: np.ndarray, lower_bound: float
    ) -> _Matches:
        spec = self.wanted
        item_indices = np.flatnonzero(
            similarities > self._floor(similarities, lower_bound)
        )
        item_indices = item_indices[np.argsort(self.item_ids[item_indices])]
        scores = self.measure.to_score(similarities[item_indices])
        item_indices = item_indices[scores > spec.above]
        scores = scores[scores > spec.above]
        top_indices = top_k_indices(scores, spec.k, spec.decimals)
        return _Matches(
            query_id, self.item_ids[item_indices[top_indices]], scores[top_indices]
        )


def merge_sorted(
    batches: Iterator[pa.RecordBatch], wanted: TopKSpec
) -> Iterator[pa.RecordBatch]:
    """Merge partial top-k lists into one per query. The input must be sorted by ``query_id``."""
    lists = itertools.chain.from_iterable(map(_from_record_batch, batches))
    by_query = itertools.groupby(lists, key=lambda matches: matches.query_id)
    merged = (_merge_top_k(group, wanted) for _, group in by_query)
    return map(_to_record_batch, itertools.batched(merged, MAX_LISTS_PER_BATCH))


def _merge_top_k(lists: Iterator[_Matches], wanted: TopKSpec) -> _Matches:
    """Merge one query's lists into a deduplicated top k, in batches to bound memory use."""
    merged = next(lists)
    for batch in itertools.batched(lists, MAX_LISTS_PER_BATCH):
        _, item_ids, scores = zip(merged, *batch)
        item_ids, unique_indices = np.unique(
            np.concatenate(item_ids), return_index=True
        )
        scores = np.concatenate(scores)[unique_indices]
        top_indices = top_k_indices(scores, wanted.k, wanted.decimals)
        merged = _Matches(merged.query_id, item_ids[top_indices], scores[top_indices])
    return merged


def _kth_largest_lower_bound(values: np.ndarray, k: int) -> float:
    """Return a close lower bound on the k-th largest value, or -inf for fewer than ``k`` values.

    The bound is the k-th largest of the maxima of roughly ``8 * k`` groups. This takes one
    vectorized pass, whereas exact selection over all values would take several.
    """
    if len(values) < k:
        return -math.inf
    group_size = max(1, len(values) // max(8 * k, 512))
    maxima = (
        values[: len(values) - len(values) % group_size]
        .reshape(group_size, -1)
        .max(axis=0)
    )
    return np.partition(maxima, -k)[-k]


def _to_record_batch(lists: Iterable[_Matches]) -> pa.RecordBatch:
    query_ids, item_ids, scores = zip(*lists)
    columns = [pa.array(query_ids, pa.int64()), from_rows(item_ids), from_rows(scores)]
    return pa.record_batch(columns, _Matches._fields).filter(
        [len(ids) > 0 for ids in item_ids]
    )


def _from_record_batch(batch: pa.RecordBatch) -> Iterator[_Matches]:
    query_ids = batch["query_id"].to_pylist()
    return map(
        _Matches, query_ids, to_rows(batch["item_ids"]), to_rows(batch["scores"])
    )
