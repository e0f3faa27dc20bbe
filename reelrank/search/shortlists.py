"""Per-task top-k candidate buffers for a block of queries, updated while scanning all items."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelrank.functions.arrow import (
    flatten,
    from_rows,
    find_in_sorted,
    concat_ranges,
    run_boundaries,
    to_matrix,
)
from reelrank.operators.lists import top_k_indices
from reelrank.search.base import TopKSpec
from reelrank.search.measures import SimilarityMeasure

SCORES_PER_BATCH = 2**20
LISTS_PER_BATCH = 128

# A buffer is pruned when it overflows its spare capacity: k extra items, but at least this many.
MIN_SPARE_CAPACITY = 256


def get_buffer_capacity(k: int) -> int:
    """Return the maximum number of candidates buffered for a top-``k`` list."""
    return k + max(k, MIN_SPARE_CAPACITY)


class CandidateBuffers:
    """Per-request buffers of the items seen so far that may still rank in the top k.

    A request has a ``query_id``, a ``vector``, its ``excluded`` items, the ``cells`` to probe,
    and a score threshold, ``floor``, below which items can safely be discarded.
    """

    def __init__(
        self, requests: pa.Table, measure: type[SimilarityMeasure], wanted: TopKSpec
    ):
        self.measure, self.wanted = measure, wanted
        self.query_ids = requests["query_id"].to_numpy()
        self.rows = measure.query_rows(to_matrix(requests["vector"]))
        self.lengths = np.linalg.norm(self.rows, axis=1)
        self.visitors = _InvertedIndex(requests["cells"])
        self.excluders = _InvertedIndex(requests["excluded"])
        thresholds = np.maximum(requests["floor"].to_numpy(), wanted.above)
        self.floors = measure.to_closeness(thresholds - wanted.tie_width)
        self.held = np.zeros(len(requests), np.int64)
        self.item_ids = np.empty(
            (len(requests), get_buffer_capacity(wanted.k)), np.int64
        )
        self.closeness = np.empty(self.item_ids.shape)

    def offer(
        self, cells: np.ndarray, item_ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score items for the queries probing their cells, unless the norm bound rules them out."""
        item_matrix = self.measure.item_rows(vectors)
        for start, end in itertools.pairwise(run_boundaries(cells)):
            ids = item_ids[start:end]
            items = item_matrix[start:end]
            cell_queries, _ = self.visitors.of(cells[start : start + 1])
            max_norm = np.sqrt(np.einsum("ij,ij->i", items, items).max())
            cell_queries = cell_queries[
                self.lengths[cell_queries] * max_norm >= self.floors[cell_queries]
            ]
            excluding_queries, excluded_items = self.excluders.of(ids)
            batch_size = max(1, SCORES_PER_BATCH // len(ids))
            for offset in range(0, len(cell_queries), batch_size):
                queries = cell_queries[offset : offset + batch_size]
                closeness = self.rows[queries] @ items.T
                found, positions = find_in_sorted(excluding_queries, queries)
                closeness[positions, excluded_items[found]] = -np.inf
                self._add(queries, ids, closeness)

    def lists(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of packed top-k lists, omitting requests with no matches."""
        for queries in itertools.batched(np.flatnonzero(self.held), LISTS_PER_BATCH):
            item_ids, closeness = zip(
                *(self._ranked(*self._held_by(query)) for query in queries)
            )
            scores = [self.measure.to_score(values) for values in closeness]
            columns = [
                self.query_ids[list(queries)],
                from_rows(item_ids),
                from_rows(scores),
            ]
            batch = pa.record_batch(columns, ["query_id", "item_ids", "scores"])
            yield batch.filter([len(ids) > 0 for ids in item_ids])

    def _add(
        self, queries: np.ndarray, item_ids: np.ndarray, closeness: np.ndarray
    ) -> None:
        hits = np.flatnonzero(closeness > self.floors[queries, None])
        bounds = hits.searchsorted(np.arange(len(queries) + 1) * len(item_ids))
        ids = item_ids[hits % len(item_ids)]
        values = closeness.take(hits)
        counts = np.diff(bounds)
        capacity = self.item_ids.shape[1]
        fits = self.held[queries] + counts <= capacity
        for row in np.flatnonzero(~fits):
            row_slice = slice(bounds[row], bounds[row + 1])
            self._cut_back(queries[row], ids[row_slice], values[row_slice])

        queries, counts = queries[fits], counts[fits]
        source_indices = concat_ranges(bounds[:-1][fits], counts)
        target_indices = concat_ranges(queries * capacity + self.held[queries], counts)
        self.item_ids.put(target_indices, ids[source_indices])
        self.closeness.put(target_indices, values[source_indices])
        self.held[queries] += counts

    def _cut_back(self, query: int, *incoming: np.ndarray) -> None:
        """Prune the buffered and incoming items to the top ``k`` and raise the threshold to match."""
        measure, spec = self.measure, self.wanted
        item_ids, closeness = map(np.concatenate, zip(self._held_by(query), incoming))
        kth_score = measure.to_score(np.partition(closeness, -spec.k)[-spec.k])
        threshold = max(
            self.floors[query], measure.to_closeness(kth_score - spec.tie_width)
        )
        keep_indices = np.flatnonzero(closeness >= threshold)
        item_ids = item_ids[keep_indices]
        closeness = closeness[keep_indices]
        if len(keep_indices) > spec.k:
            item_ids, closeness = self._ranked(item_ids, closeness)
        self.floors[query], self.held[query] = threshold, len(item_ids)
        self.item_ids[query, : len(item_ids)] = item_ids
        self.closeness[query, : len(item_ids)] = closeness

    def _held_by(self, query: int) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.item_ids[query, : self.held[query]],
            self.closeness[query, : self.held[query]],
        )

    def _ranked(
        self, item_ids: np.ndarray, closeness: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = self.measure.to_score(closeness)
        indices = np.argsort(item_ids)
        indices = indices[scores[indices] > self.wanted.above]
        top_indices = indices[
            top_k_indices(scores[indices], self.wanted.k, self.wanted.decimals)
        ]
        return item_ids[top_indices], closeness[top_indices]


class _InvertedIndex:
    """An index from each value in a list column to the rows that contain it."""

    def __init__(self, lists: pa.ChunkedArray):
        values, row_indices = flatten(lists)
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.owners = row_indices[order]

    def of(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching rows, ascending per value, and each match's index in ``values``."""
        starts = self.values.searchsorted(values)
        counts = self.values.searchsorted(values, "right") - starts
        return self.owners[concat_ranges(starts, counts)], np.repeat(
            np.arange(len(values)), counts
        )
