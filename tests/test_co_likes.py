import numpy as np
import pyarrow as pa

from reelrank.operators import co_likes
from reelrank.plans import features_sql
from reelrank.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_sql,
    session_settings,
    measure_shuffle_bytes,
    write_tables,
)


def test_movie_pairs_are_not_shuffled_as_rows(spark):
    rng = np.random.default_rng(1)
    movie_ids = np.concatenate([rng.permutation(3000)[:200] for _ in range(100)])
    columns = {
        "user_id": np.arange(100).repeat(200),
        "movie_id": movie_ids,
        "rating": [5] * len(movie_ids),
    }
    ratings = spark.createDataFrame(pa.table(columns))
    assert (
        measure_shuffle_bytes(
            spark, lambda: co_likes.find_co_liked_movies(ratings).toArrow()
        )
        < 2 * 100 * 200**2
    )


def test_counts_are_exact_with_heavy_users_popular_movies_and_ties(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(co_likes, "TASK_PAIRS", 500)
    rng = np.random.default_rng(2)
    likes = [range(60), range(30, 80), range(100, 130), range(100, 130)]
    likes += [[0, *rng.integers(0, 90, 6).tolist()] for _ in range(90)]
    rows = [
        (user_id, movie_id, 4, 1)
        for user_id, movie_ids in enumerate(likes)
        for movie_id in movie_ids
    ]
    folder = write_tables(tmp_path, ratings=rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = co_likes.find_co_liked_movies(
            read_table(spark, folder, "ratings"), block_movies=8
        ).toArrow()
    assert_same_rows(actual, run_sql(folder, features_sql.CO_LIKED_MOVIES))
