"""Arrow and NumPy helpers for executor-side batch processing."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.functions.arrow import group_sorted
from reelrank.operators.skew import get_compute_heavy_partition_count

# Vectorized text operations use many times the input size in memory, so process batches in slices.
SLICE_BYTES = 2**20
ROW_OVERHEAD_BYTES = 256

TILES_PER_BATCH = 256


def slice_bounds(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` over a string or binary column, never splitting a value.

    Unused memory is released to the OS before and after iterating. Otherwise Arrow and NumPy would
    each retain their peak allocation for the lifetime of the Python worker.
    """
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // max_bytes)).tolist()
    _release_memory()
    yield from itertools.starmap(slice, itertools.pairwise([*starts, len(values)]))
    _release_memory()


def _release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` of ``column`` data."""
    for batch in batches:
        for row_slice in slice_bounds(batch[column], max_bytes):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until each reaches ``min_rows``. The last may be smaller."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(buffered)
            buffered, num_rows = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes_and_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a single binary value."""
    return from_bytes_and_offsets(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def unpack_rows(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack the output of ``pack_rows`` into a matrix."""
    return to_bytes_and_offsets(packed)[0].view(dtype).reshape(len(packed), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and rows where any column differs from the prior row."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective hash of unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
) -> DataFrame:
    """Group rows into tiles by integer ``keys`` and apply ``func``, which returns a column dict.

    The caller must bound the tile size. Unlike ``applyInArrow``, this sends many tiles to Python
    at once, which matters because most have only two or three rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            pa.concat_batches(list(group)) for _, group in group_sorted(batches, keys)
        )
        for results in itertools.batched(map(func, tiles), TILES_PER_BATCH):
            yield pa.concat_batches([pa.record_batch(columns) for columns in results])
        _release_memory()

    partitioned = df.repartition(
        get_compute_heavy_partition_count(df), *keys
    ).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(process_partition, schema)
