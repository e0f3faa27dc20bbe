"""Item-item similarity based on the co-occurrence of likes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import flatten, run_boundaries, rebatch_by_key
from reelrank.functions.numbers import quantised_desc, is_liked
from reelrank.operators.ranking import number_rows, top_k_per_group
from reelrank.operators.skew import (
    join_skewed,
    materialize_lookup,
    estimate_partition_count,
)
from reelrank.settings import SCORE_DECIMALS, SHORT_LIST_SIZE
from reelrank.sources.scratch import materialize

MIN_SHARED_FANS = 2

# Approximate block size for pairing a user's movies. Blocking spreads heavy users across tasks.
BLOCK_MOVIES = 2048

# Target number of pairs per task. Movies with more pairs are partitioned by neighbour.
TASK_PAIRS = 16_000_000

_COUNTS_SCHEMA = "number int, neighbour int, shared_fans long, cosine double"


def find_co_liked_movies(
    ratings: DataFrame, k: int = SHORT_LIST_SIZE, block_movies: int = BLOCK_MOVIES
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by cosine similarity of their fan sets.

    Neighbours need at least two ``shared_fans``. Pairs are never exploded into rows: each movie
    receives its fans' liked movies as int32 arrays, and each task emits only the top candidates.

    Pair generation is quadratic in a user's likes, and a shared account may like most of the
    catalogue. Since one shared fan is not enough, such an account skips pairs of movies for which
    it is the most active fan, and is instead added to the counts of pairs generated by other
    users. The result is exact.
    """
    fans = materialize(
        ratings.where(is_liked()).select("user_id", "movie_id").distinct(), "fans"
    )
    like_counts = materialize_lookup(
        fans.groupBy("user_id").agg(F.count("*").alias("likes")), "likes"
    )
    fans = join_skewed(fans, like_counts, "user_id")
    movies = _index_movies(fans, block_movies)
    # Safe to collect: there are fewer than sqrt(2 * total likes) distinct fan counts.
    fan_count_groups = movies.groupBy("fans").agg(
        F.min("number").alias("first"), F.sum("pairs").alias("pairs")
    )
    fan_count_groups = fan_count_groups.toArrow().sort_by("fans")
    num_partitions = estimate_partition_count(
        ratings, sum(fan_count_groups["pairs"].to_pylist()), TASK_PAIRS
    )

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _select_top_k_candidates(rows, fan_count_groups, k)
            for rows in rebatch_by_key(batches, "number")
        )

    candidates = (
        _collect_co_liked_blocks(
            join_skewed(fans, movies, "movie_id"), block_movies, num_partitions
        )
        .repartition(num_partitions, "number", "part")
        .sortWithinPartitions("number")
        .mapInArrow(count_pairs, _COUNTS_SCHEMA)
    )
    for index_col, id_col in (("neighbour", "neighbour_id"), ("number", "movie_id")):
        candidates = join_skewed(
            candidates,
            movies.select("number", "movie_id").toDF(index_col, id_col),
            index_col,
        )
    neighbours = candidates.select("movie_id", "neighbour_id", "shared_fans", "cosine")
    return top_k_per_group(
        neighbours, ["movie_id"], [quantised_desc("cosine"), "neighbour_id"], k
    )


def _index_movies(fans: DataFrame, block_movies: int) -> DataFrame:
    """Index movies with at least ``MIN_SHARED_FANS`` fans, ordered by fan count and then id.

    ``account`` is the movie's most active fan if they have over ``block_movies`` likes, else null.
    """
    heaviest_user = F.max(
        F.when(F.col("likes") > block_movies, F.struct("likes", "user_id"))
    )["user_id"]
    pair_count = (
        F.sum("likes") - F.max("likes") + F.least(F.max("likes"), F.lit(block_movies))
    )
    movies = (
        fans.groupBy("movie_id")
        .agg(
            F.count("*").alias("fans"),
            pair_count.alias("pairs"),
            heaviest_user.alias("account"),
        )
        .where(F.col("fans") >= MIN_SHARED_FANS)
    )
    indexed = number_rows(movies, ["fans", "movie_id"], "number")
    return materialize_lookup(
        indexed.withColumn("number", F.col("number").cast("int")), "fan-counts"
    )


def _collect_co_liked_blocks(
    fans: DataFrame, block_movies: int, num_partitions: int
) -> DataFrame:
    """Collect a fan's liked movies into ``others``, per movie ``number``, fan and block.

    ``same_account`` marks blocks with the same ``account`` as the movie. That account's own
    contribution to those pairs is skipped here and must be added back when counting.
    """
    block = F.pmod(F.xxhash64("movie_id"), F.ceil(F.col("likes") / block_movies)).alias(
        "block"
    )
    num_parts = F.ceil(F.col("pairs") / TASK_PAIRS).cast("int").alias("parts")
    blocks = fans.groupBy("user_id", "account", block).agg(
        F.collect_list(F.struct("number", num_parts)).alias("movies")
    )
    blocks = materialize(blocks, "liked-blocks").withColumn(
        "is_own", F.expr("account <=> user_id")
    )
    other_blocks = blocks.selectExpr(
        "user_id",
        "is_own",
        "account AS other_account",
        "block AS other",
        "movies.number AS others",
    )
    join_flags = F.when(F.col("is_own"), F.lit([False])).otherwise(F.lit([False, True]))
    others_in_part = F.filter(
        "others", lambda other: other % F.col("parts") == F.col("part")
    )
    return (
        blocks.withColumn("is_own", F.explode(join_flags))
        .select(
            "user_id", "is_own", "account", "block", "movies.number", "movies.parts"
        )
        .join(other_blocks.hint("merge"), ["user_id", "is_own"])
        .repartition(num_partitions, "user_id", "block", "other")
        .selectExpr(
            "inline(arrays_zip(number, parts))", "others", "account", "other_account"
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "number",
            "part",
            F.when(F.col("parts") == 1, F.col("others"))
            .otherwise(others_in_part)
            .alias("others"),
            F.expr("(account = other_account) IS TRUE").alias("same_account"),
        )
    )


def _select_top_k_candidates(
    rows: pa.Table, fan_count_groups: pa.Table, k: int
) -> pa.RecordBatch:
    """Count co-occurrences and keep each movie's top-``k`` candidates. Runs on executors."""
    neighbours, row_indices = flatten(rows["others"])
    same_account = rows["same_account"].to_numpy()
    base_keys = rows["number"].to_numpy().astype(np.int64) << 32 | same_account
    pair_keys = base_keys[row_indices] | neighbours.astype(np.int64) << 1
    pair_keys.sort()
    bounds = run_boundaries(pair_keys)
    pair_keys = pair_keys[bounds[:-1]]
    shared_fans = np.diff(bounds) + (pair_keys & 1)
    movies, neighbours = pair_keys >> 32, (pair_keys & 0xFFFFFFFF) >> 1
    is_valid = (shared_fans >= MIN_SHARED_FANS) & (movies != neighbours)
    movies, neighbours, shared_fans = (
        movies[is_valid],
        neighbours[is_valid],
        shared_fans[is_valid],
    )

    group_starts = fan_count_groups["first"].to_numpy()
    fan_counts = fan_count_groups["fans"].to_numpy().astype(np.float64)
    movie_fans, neighbour_fans = (
        fan_counts[group_starts.searchsorted(indices, "right") - 1]
        for indices in (movies, neighbours)
    )
    cosines = shared_fans / np.sqrt(movie_fans * neighbour_fans)
    quantised_scores = np.floor(cosines * 10.0**SCORE_DECIMALS + 0.5).astype(np.int64)
    sort_keys = (movies << 32) - quantised_scores
    bounds = run_boundaries(movies)
    cutoffs = np.sort(sort_keys)[np.minimum(bounds[:-1] + k, bounds[1:]) - 1]
    selected = np.flatnonzero(sort_keys <= np.repeat(cutoffs, np.diff(bounds)))

    # Index order matches id order only for equal fan counts, so keep up to k ties per fan count.
    selected = selected[np.argsort(sort_keys[selected], kind="stable")]
    bounds = run_boundaries(sort_keys[selected], neighbour_fans[selected])
    selected = selected[
        np.arange(len(selected)) - np.repeat(bounds[:-1], np.diff(bounds)) < k
    ]
    index_columns = [
        indices[selected].astype(np.int32) for indices in (movies, neighbours)
    ]
    return pa.record_batch(
        [*index_columns, shared_fans[selected], cosines[selected]],
        ["number", "neighbour", "shared_fans", "cosine"],
    )
