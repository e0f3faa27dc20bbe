"""Ranked lists, stored as one row per list with parallel arrays in rank order.

List length is bounded, so row size is too, and a shuffle or join moves one row instead of a
thousand. Array columns have plural names, such as ``movie_ids`` and ``scores``, and are never
empty: a key with no entries has no row.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelrank.functions.arrow import flatten, find_in_sorted, run_boundaries
from reelrank.operators.skew import estimate_partition_count, union_all
from reelrank.operators.sweeps import (
    CHUNK_SCHEMA,
    Chunks,
    materialize_chunks,
    map_partitions_with_chunks,
    serialize_chunk,
)
from reelrank.sources.scratch import materialize

# Readers decode up to one row group at a time, so large rows need small row groups.
_STORAGE_OPTIONS = {
    "parquet.block.row.count.limit": 512,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}

# Number of long lists that a task can sort in memory.
LISTS_PER_TASK = 4096


def pack_lists(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collect rows into one list per key, ordered by ``rank``. Input must already be top-k."""
    entries = F.sort_array(F.collect_list(F.struct("rank", *value_cols)))
    return from_entries(df.groupBy(*key_cols).agg(entries.alias("entries"))).drop(
        "ranks"
    )


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per entry, with singular column names and a 1-based ``rank``."""
    array_cols = [
        field.name for field in lists.schema if isinstance(field.dataType, ArrayType)
    ]
    key_cols = [name for name in lists.columns if name not in array_cols]
    value_cols = [
        F.col("entry")[name].alias(name.removesuffix("s")) for name in array_cols
    ]
    entries = lists.select(
        *key_cols, F.posexplode(F.arrays_zip(*array_cols)).alias("index", "entry")
    )
    return entries.select(*key_cols, *value_cols, (F.col("index") + 1).alias("rank"))


def from_entries(lists: DataFrame) -> DataFrame:
    """Replace ``entries``, an ordered array of structs, with one array per field."""
    fields = lists.schema["entries"].dataType.elementType.names
    array_cols = {f"{name}s": F.col("entries")[name] for name in fields}
    return lists.withColumns(array_cols).drop("entries")


def union_lists(**lists: DataFrame) -> DataFrame:
    """Union per-user ``movie_ids`` lists, using each keyword as the ``recommender`` value."""
    return union_all(
        df.select(F.lit(name).alias("recommender"), "user_id", "movie_ids")
        for name, df in lists.items()
    )


def materialise_lists(lists: DataFrame, ids_only: bool = False) -> DataFrame:
    """Eagerly write the lists to a scratch table and return a scan of it.

    ``ids_only`` keeps just ``user_id`` and ``movie_ids``, which is all that fusion and metrics
    need and takes a third of the space.
    """
    projected = lists.select("user_id", "movie_ids") if ids_only else lists
    return materialize(projected, "lists", _STORAGE_OPTIONS)


def repartition_by_user(lists: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Repartition lists (one row each) so that grouping by user does not spill.

    Without the ``max_rows`` upper bound this triggers a count, so the input should be materialized.
    """
    row_count = lists.count() if max_rows is None else max_rows
    return lists.repartition(
        estimate_partition_count(lists, row_count, LISTS_PER_TASK), "user_id"
    )


def filter_lists_by_pairs(lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter each user's ``movie_ids`` to those with a matching user-movie row in ``pairs``.

    Pairs are streamed in chunks, so long lists are neither materialized nor shuffled. Each task
    holds one partition of lists in memory, so partitions must be bounded, as search results are.
    """
    serialized_pairs = (
        pairs.select("user_id", "movie_id")
        .dropna()
        .mapInArrow(_pack_pairs, CHUNK_SCHEMA)
    )
    chunks = materialize_chunks(serialized_pairs, "pairs")
    id_lists = lists.select("user_id", "movie_ids")
    return map_partitions_with_chunks(
        id_lists,
        chunks,
        _filter_matching_entries,
        "user_id long, movie_ids array<long>",
    )


def _pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        serialize_chunk(*(column.to_numpy() for column in batch.columns))
        for batch in batches
    )


def _filter_matching_entries(
    lists: pa.Table, pairs: Chunks
) -> Iterator[pa.RecordBatch]:
    """Keep only the list entries that match a streamed pair. Runs on executors."""
    movie_ids, row_indices = flatten(lists["movie_ids"])
    user_ids = lists["user_id"].to_numpy()
    unique_users, user_indices = np.unique(user_ids, return_inverse=True)
    unique_movies, keys = np.unique(movie_ids, return_inverse=True)
    keys, key_indices = np.unique(
        user_indices[row_indices] * len(unique_movies) + keys, return_inverse=True
    )
    is_matched = np.zeros(len(keys), bool)
    for chunk_users, chunk_movies in pairs:
        user_matches, user_positions = find_in_sorted(chunk_users, unique_users)
        movie_matches, movie_positions = find_in_sorted(
            chunk_movies[user_matches], unique_movies
        )
        _, key_positions = find_in_sorted(
            user_positions[movie_matches] * len(unique_movies) + movie_positions, keys
        )
        is_matched[key_positions] = True
    entry_mask = is_matched[key_indices]
    if entry_mask.any():
        row_indices = row_indices[entry_mask]
        bounds = run_boundaries(row_indices)
        entries = pa.ListArray.from_arrays(
            bounds.astype(np.int32), movie_ids[entry_mask]
        )
        yield pa.record_batch(
            [user_ids[row_indices[bounds[:-1]]], entries], ["user_id", "movie_ids"]
        )


def top_k_indices(scores: np.ndarray, k: int, decimals: int | None) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by lower index.

    Runs on executors. Scores are quantised as in :func:`reelrank.functions.numbers.quantise_score`.
    """
    quantised_scores = (
        scores if decimals is None else np.floor(scores * 10.0**decimals + 0.5)
    )
    return np.argsort(-quantised_scores, kind="stable")[:k]
