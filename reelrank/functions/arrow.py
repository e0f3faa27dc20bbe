"""Executor-side conversions between Arrow list columns and NumPy, without boxing each value."""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

ListColumn = pa.Array | pa.ChunkedArray


def flatten(lists: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the row index of each value."""
    values, lengths = _values_and_lengths(lists)
    return values, np.repeat(np.arange(len(lengths)), lengths)


def to_rows(lists: ListColumn) -> list[np.ndarray]:
    """Return a NumPy view of each row's values. Null rows become empty arrays."""
    values, lengths = _values_and_lengths(lists)
    return [
        values[start:end]
        for start, end in itertools.pairwise(_offsets(lengths).tolist())
    ]


def from_rows(rows: Sequence[np.ndarray], null: int | None = None) -> pa.ListArray:
    """Build a list column from one or more rows, treating ``null`` as the null sentinel."""
    values = np.concatenate(rows)
    null_mask = None if null is None else values == null
    offsets = _offsets([len(row) for row in rows])
    return pa.ListArray.from_arrays(offsets, pa.array(values, mask=null_mask))


def to_matrix(vectors: ListColumn) -> np.ndarray:
    """Stack a non-empty column of equal-length vectors as the rows of a float64 matrix."""
    values, _ = _values_and_lengths(vectors)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to a list column, preserving the dtype."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(_offsets(np.full(num_rows, width)), matrix.ravel())


def group_sorted(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group batches that are sorted by numeric ``keys``, like ``itertools.groupby``.

    Each group is streamed as batch slices, so it does not need to fit in memory.
    """

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries, batch.num_rows]):
            yield batch.slice(start, end - start)

    return itertools.groupby(
        itertools.chain.from_iterable(map(split_by_key, batches)),
        lambda batch_slice: tuple(batch_slice[key][0].as_py() for key in keys),
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by a numeric ``key`` so that no group is split across tables."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(keys.searchsorted(keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


def run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in both arrays. ``sorted_values`` must be sorted and unique."""
    positions = sorted_values.searchsorted(values)
    if not len(sorted_values):
        return positions[:0], positions[:0]
    match_indices = np.flatnonzero(sorted_values.take(positions, mode="clip") == values)
    return match_indices, positions[match_indices]


def _values_and_lengths(lists: ListColumn) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def _offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
