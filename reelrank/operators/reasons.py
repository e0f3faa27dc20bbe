"""Recommendation explanations based on the most similar movie a user liked."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import flatten, to_rows
from reelrank.functions.numbers import quantise_score, is_liked, total
from reelrank.operators.profiles import MovieProfiles
from reelrank.operators.skew import (
    join_skewed,
    materialize_lookup,
    estimate_partition_count,
)
from reelrank.operators.sweeps import Chunks, lookup_vectors, map_partitions_with_chunks
from reelrank.settings import SCORE_DECIMALS
from reelrank.sources.scratch import materialize

# Target number of liked movies per block, so that a very active user is split across tasks.
BLOCK_MOVIES = 4096

# Approximate per-task memory budget for movie vectors.
TASK_BYTES = 128 * 2**20

_COLUMNS = {
    "user_id": "long",
    "movie_id": "long",
    "because_movie_id": "long",
    "cosine": "double",
}


def add_closest_liked_movie(
    recommendations: DataFrame, train: DataFrame, movies: MovieProfiles
) -> DataFrame:
    """Add the most similar liked movie as ``because_movie_id``, with its ``cosine`` similarity.

    ``recommendations`` holds a short list per user, as ``user_id`` and ``movie_id`` rows. Ties are
    broken by lowest id. Both new columns are null if the recommended movie has no content vector
    or none of the user's liked movies has one. Only ids are shuffled: each task looks up the
    vectors it needs in the materialized chunks.
    """
    join_keys = ["user_id", "movie_id"]
    liked = train.where(is_liked()).select(*join_keys)
    block_counts = liked.groupBy("user_id").agg(
        F.ceil(F.count("*") / BLOCK_MOVIES).alias("blocks")
    )
    block_counts = materialize_lookup(
        block_counts.join(recommendations, "user_id", "left_semi"), "liked-counts"
    )
    recs_by_user = recommendations.groupBy("user_id").agg(
        F.collect_set("movie_id").alias("listed")
    )
    blocks = (
        join_skewed(liked, block_counts, "user_id")
        .groupBy(
            "user_id", F.pmod(F.xxhash64("movie_id"), F.col("blocks")).alias("block")
        )
        .agg(F.sort_array(F.collect_set("movie_id")).alias("liked"))
    )
    blocks = materialize(
        join_skewed(blocks, recs_by_user.hint("merge"), "user_id"), "liked-blocks"
    )
    (num_vectors,) = blocks.agg(total(F.size("liked") + F.size("listed"))).first()
    num_partitions = estimate_partition_count(
        blocks, num_vectors * movies.width * 8, TASK_BYTES
    )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
    scored = map_partitions_with_chunks(
        blocks.repartition(num_partitions, "user_id", "block"),
        movies.chunks(),
        _find_closest_liked,
        schema,
    )
    sort_key = F.struct(
        -quantise_score(F.col("cosine"), SCORE_DECIMALS), "because_movie_id", "cosine"
    )
    best_matches = scored.groupBy(*join_keys).agg(F.min(sort_key).alias("best"))
    return recommendations.join(
        best_matches.select(*join_keys, "best.because_movie_id", "best.cosine"),
        join_keys,
        "left",
    )


def _find_closest_liked(blocks: pa.Table, movies: Chunks) -> Iterator[pa.RecordBatch]:
    """Find the most similar ``liked`` movie for each block and ``listed`` movie in a partition."""
    ids = np.union1d(flatten(blocks["listed"])[0], flatten(blocks["liked"])[0]).astype(
        np.int64
    )
    vectors, matches = lookup_vectors(ids, movies), []
    has_vector = ~np.isnan(vectors[:, 0])
    id_lists = zip(to_rows(blocks["listed"]), to_rows(blocks["liked"]))
    for user_id, block_id_lists in zip(blocks["user_id"].to_pylist(), id_lists):
        rec_indices, liked_indices = (
            indices[has_vector[indices]]
            for indices in map(ids.searchsorted, block_id_lists)
        )
        if len(rec_indices) and len(liked_indices):
            cosines = vectors[rec_indices] @ vectors[liked_indices].T
            best_indices = np.floor(cosines * 10.0**SCORE_DECIMALS + 0.5).argmax(axis=1)
            best_cosines = cosines[np.arange(len(rec_indices)), best_indices]
            matches.append(
                (
                    np.full(len(rec_indices), user_id),
                    ids[rec_indices],
                    ids[liked_indices[best_indices]],
                    best_cosines,
                )
            )
    if matches:
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*matches)], list(_COLUMNS)
        )
