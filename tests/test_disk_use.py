"""Tests that limit how often large intermediate results are written to disk."""

import numpy as np
import pytest
from reelrank.operators.holdout import Holdout
from reelrank.operators.lists import filter_lists_by_pairs
from reelrank.operators.profiles import MovieProfiles
from reelrank.recommenders.base import Recommender
from reelrank.search.base import TopKSpec
from reelrank.search.clustered import ClusteredIndex
from reelrank.search.exact import ExactIndex
from reelrank.search.measures import NegativeDistance
from reelrank.sources.scratch import drop_materialized, materialize
from tests.support import (
    measure_disk_bytes,
    measure_scratch_bytes,
    session_settings,
    collect_tuples,
)
from tests.test_search import make_vectors_df, make_pairs_df

LONG_LISTS_EXPR = "transform(sequence(1, 1000), n -> xxhash64(user_id, n)) AS movie_ids"


@pytest.fixture(autouse=True)
def large_table_joins(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def points() -> np.ndarray:
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_sharded_index(spark, points: np.ndarray) -> ExactIndex:
    return ExactIndex(
        make_vectors_df(spark, "item_id", points), NegativeDistance, points.nbytes // 20
    )


def test_exact_search_writes_items_and_queries_once(spark, points):
    index = make_sharded_index(spark, points)
    queries = make_vectors_df(spark, "query_id", points)
    disk_bytes = measure_disk_bytes(
        spark, lambda: index.search(queries, TopKSpec(10)).toArrow()
    )
    assert disk_bytes < 2.5 * points.nbytes


def test_small_query_set_scans_items_once_per_core(spark, points):
    queries = make_vectors_df(spark, "query_id", points[:50])
    excluded = make_pairs_df(spark, [(0, 0)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        results = make_sharded_index(spark, points).search(
            queries, TopKSpec(10), excluded
        )
        assert results.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_clustered_search_materializes_items_once(spark, points):
    exact_index = make_sharded_index(spark, points)
    queries = make_vectors_df(spark, "query_id", points)
    search_args = queries, TopKSpec(10), make_pairs_df(spark, [(0, 0)])
    disk_bytes = measure_disk_bytes(
        spark, lambda: ClusteredIndex(exact_index, 8).search(*search_args).toArrow()
    )
    assert disk_bytes < 5 * points.nbytes


def test_filtering_by_pairs_does_not_write_long_lists_to_disk(spark):
    lists = spark.range(200).toDF("user_id").selectExpr("user_id", LONG_LISTS_EXPR)
    actual = []
    user_movies = dict(collect_tuples(lists))
    rows = [
        (1, user_movies[1][999]),
        (1, user_movies[1][0]),
        (1, user_movies[1][0]),
        (7, user_movies[7][5]),
    ]
    rows += [(2, user_movies[1][3]), (3, None), (500, user_movies[1][4])]
    pairs = make_pairs_df(spark, rows).toDF("user_id", "movie_id")
    disk_bytes = measure_disk_bytes(
        spark,
        lambda: actual.extend(collect_tuples(filter_lists_by_pairs(lists, pairs))),
    )
    assert actual == [
        (1, [user_movies[1][0], user_movies[1][999]]),
        (7, [user_movies[7][5]]),
    ]
    assert disk_bytes < 200 * 1000 / 4


class StubRecommender(Recommender):
    """Recommender stub that returns long lists of incompressible IDs."""

    def _fit(self, train):
        pass

    def _recommend(self, users, k):
        return users.selectExpr("user_id", LONG_LISTS_EXPR)


def random_ratings(spark, num_ratings: int, num_users: int, num_movies: int):
    return spark.range(num_ratings).selectExpr(
        f"id % {num_users} AS user_id",
        f"pmod(xxhash64(id), {num_movies}) AS movie_id",
        "int(pmod(xxhash64(id, 1), 5) + 1) AS rating",
    )


def test_materialized_split_uses_few_bytes_per_rating(spark):
    ratings = random_ratings(spark, 100_000, 100_000, 1_000_000)
    assert (
        measure_disk_bytes(spark, Holdout.of_sides(ratings, ratings.limit(0)).stored)
        < 6 * 100_000
    )


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    bytes_before = measure_scratch_bytes(spark)
    drop_materialized(input_df.union(materialize(input_df, "copy")))
    assert measure_scratch_bytes(spark) == bytes_before and collect_tuples(
        input_df
    ) == [(0,), (1,), (2,)]
