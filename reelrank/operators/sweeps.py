"""Join each partition of one table with all of another, without replicating either in a shuffle.

When every task needs much of a table that is too large to broadcast, a shuffle writes that table
once per task. Here it is materialized once, as *chunks* of NumPy arrays, and a cross join streams
the chunks to each partition. A task holds its partition and one batch of chunks in memory. Disk
usage is the size of the two tables; the trade-off is one scan of the chunks per partition.
"""

import io
import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import find_in_sorted
from reelrank.sources.scratch import materialize

CHUNK_SCHEMA = "chunk binary"

# Write one chunk per row group, since a Parquet reader decodes up to one row group at a time.
_STORAGE_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
}

# monotonically_increasing_id() starts every partition at a multiple of this.
_PARTITION_STRIDE = 2**33

Chunks = Iterator[list[np.ndarray]]


def serialize_chunk(*arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize arrays of bounded size into a single-row batch. Runs on executors."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return pa.record_batch([pa.array([buffer.getvalue()], pa.binary())], ["chunk"])


def deserialize_chunk(chunk: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`serialize_chunk`. Runs on executors."""
    data = chunk.as_py()
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return arrays


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Chunks:
    """Lazily deserialize each chunk in ``batches``. Runs on executors."""
    return (deserialize_chunk(chunk) for batch in batches for chunk in batch["chunk"])


def lookup_vectors(ids: np.ndarray, chunks: Chunks) -> np.ndarray:
    """Look up the vectors for sorted ``ids`` in chunks of IDs and vectors.

    Missing IDs get a vector of NaNs. Runs on executors.
    """
    result = None
    for chunk_ids, vectors, *_ in chunks:
        if result is None:
            result = np.full((len(ids), vectors.shape[1]), np.nan, vectors.dtype)
        chunk_indices, result_indices = find_in_sorted(chunk_ids, ids)
        result[result_indices] = vectors.take(chunk_indices, axis=0)
    return result


def materialize_chunks(
    chunks: DataFrame, label: str, compression: str = "snappy"
) -> DataFrame:
    """Eagerly write the chunks to a scratch table and return a DataFrame that reads it.

    ``compression`` defaults to a fast codec because every task of
    :func:`map_partitions_with_chunks` decodes all chunks.
    """
    return materialize(chunks, label, _STORAGE_OPTIONS | {"compression": compression})


def map_partitions_with_chunks(
    df: DataFrame,
    chunks: DataFrame,
    func: Callable[[pa.Table, Chunks], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each partition of ``df`` and all materialized ``chunks``, in any order.

    The caller must bound the partition size. ``func`` is not called for empty partitions or when
    there are no chunks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_batches, batches = [], iter(batches)
        for batch in batches:
            num_rows = batch["chunk"].null_count
            row_batches.append(batch.drop_columns("chunk").take(np.arange(num_rows)))
            if num_rows < len(batch):
                chunk_iter = iter_chunks(
                    itertools.chain([batch.slice(num_rows)], batches)
                )
                yield from func(pa.Table.from_batches(row_batches), chunk_iter)

    # Rows and chunks match only the other side's sentinel row, so each appears once, rows first.
    chunk_side = _prepend_sentinel_row(chunks.select("chunk").coalesce(1), "_no_chunk")
    row_side = _prepend_sentinel_row(df, "_no_row").hint("shuffle_replicate_nl")
    joined = chunk_side.join(row_side, F.col("_no_chunk") != F.col("_no_row"), "cross")
    return joined.select(*df.columns, "chunk").mapInArrow(process_partition, schema)


def _prepend_sentinel_row(df: DataFrame, flag_col: str) -> DataFrame:
    """Prepend a row of nulls to each partition, with ``flag_col`` true only for that row."""
    is_first = F.monotonically_increasing_id() % _PARTITION_STRIDE == 0
    flags = F.when(F.col(flag_col), F.lit([True, False])).otherwise(F.lit([False]))
    flagged = df.withColumn(flag_col, is_first).withColumn(flag_col, F.explode(flags))
    value_cols = [
        F.when(~F.col(flag_col), F.col(name)).alias(name) for name in df.columns
    ]
    return flagged.select(flag_col, *value_cols)
