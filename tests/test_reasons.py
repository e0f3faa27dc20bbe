import numpy as np
import pyarrow as pa

from reelrank.operators import reasons
from reelrank.operators.profiles import MovieProfiles
from tests.support import session_settings, measure_shuffle_bytes, collect_tuples


def test_finds_closest_liked_movie_without_shuffling_vectors(spark, monkeypatch):
    monkeypatch.setattr(reasons, "BLOCK_MOVIES", 30, raising=False)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1000, 64))
    liked_ids = rng.integers(10, 1000, (100, 50))
    features_table = pa.table({"movie_id": np.arange(1000), "features": list(vectors)})
    profiles = MovieProfiles(spark.createDataFrame(features_table), 10**9, 64)
    id_columns = {"user_id": np.arange(100).repeat(50), "movie_id": liked_ids.ravel()}
    train_df = spark.createDataFrame(
        pa.table(id_columns | {"rating": [5] * liked_ids.size})
    )
    recs_df = spark.range(1000).selectExpr(
        "id div 10 AS user_id", "id % 10 AS movie_id"
    )
    actual = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: actual.extend(
                collect_tuples(
                    reasons.add_closest_liked_movie(recs_df, train_df, profiles)
                )
            ),
        )
    similarities = [
        (u, m, vectors[liked_ids[u]] @ vectors[m])
        for u in range(100)
        for m in range(10)
    ]
    expected = [
        (u, m, liked_ids[u, scores.argmax()], scores.max())
        for u, m, scores in similarities
    ]
    np.testing.assert_allclose(actual, expected)
    assert shuffle_bytes < vectors.nbytes
