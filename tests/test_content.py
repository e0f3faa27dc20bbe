import numpy as np
import pytest
from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from reelrank.operators import profiles
from reelrank.operators.co_likes import find_co_liked_movies
from reelrank.plans import features, features_sql
from reelrank.plans.common_sql import SPLIT
from reelrank.settings import SEED
from reelrank.sources.tables import constant_table
from tests.support import run_sql, collect_tuples, write_tables


@pytest.fixture
def two_movies(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0])]
    return profiles.MovieProfiles.of(
        constant_table(spark, rows, "movie_id long, features array<double>")
    )


@pytest.fixture(scope="module")
def points(spark, awkward_dir):
    """Return the test-set user profiles and the movie profiles as DataFrames of MLlib vectors."""
    test_users_sql = f"WITH {SPLIT} FROM ({features_sql.USER_PROFILES}) SEMI JOIN test USING (user_id)"
    vector = array_to_vector(F.col("features")).alias("vector")
    return [
        spark.createDataFrame(run_sql(awkward_dir, query)).select(id_col, vector)
        for query, id_col in (
            (test_users_sql, "user_id"),
            (features_sql.MOVIE_PROFILES, "movie_id"),
        )
    ]


def make_lsh(bucket_length: float, num_tables: int) -> BucketedRandomProjectionLSH:
    return BucketedRandomProjectionLSH(
        inputCol="vector",
        outputCol="hashes",
        bucketLength=bucket_length,
        numHashTables=num_tables,
        seed=SEED,
    )


def test_user_profile_is_weighted_mean_of_liked_movies(spark, two_movies):
    rows = [(7, 1, 5), (7, 2, 4), (7, 2, 3), (7, 3, 5), (8, 1, None)]
    ratings = constant_table(spark, rows, "user_id long, movie_id long, rating int")
    expected = pytest.approx([0.780869, 0.624695], abs=1e-6)
    assert collect_tuples(two_movies.user_profiles(ratings)) == [(7, 2, expected)]


def test_genre_flags_support_thousands_of_genres(spark, tmp_path):
    movies = [
        (n, "M (2000)", "|".join(f"g{n}-{i}" for i in range(2100))) for n in (1, 2)
    ]
    movie_features = features.movie_attribute_features(
        spark, write_tables(tmp_path, movies=movies)
    )
    ones, zeros = [1] * 2100, [0] * 2100
    assert collect_tuples(movie_features.select("movie_id", "genre_flags")) == [
        (1, ones + zeros),
        (2, zeros + ones),
    ]


def test_counts_scores_and_ranks_co_liked_movies(spark):
    likes = {1: range(30), 2: [0, 1, 2], 3: [0, 1], 4: [5]}
    rows = [
        (user_id, movie_id, 4)
        for user_id, movie_ids in likes.items()
        for movie_id in movie_ids
    ]
    rows += [(3, 0, 5), (3, 0, 1), (4, 0, 3), (4, 1, None)]
    ratings = constant_table(spark, rows, "user_id long, movie_id long, rating int")
    similarity = pytest.approx(2 / 6**0.5)
    assert collect_tuples(find_co_liked_movies(ratings, block_movies=2)) == [
        *[
            (0, 1, 3, 1.0, 1),
            (0, 2, 2, similarity, 2),
            (1, 0, 3, 1.0, 1),
            (1, 2, 2, similarity, 2),
        ],
        *[(2, 0, 2, similarity, 1), (2, 1, 2, similarity, 2)],
    ]
