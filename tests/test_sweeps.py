import dataclasses

import numpy as np
import pyarrow as pa

from reelrank.operators.profiles import MovieProfiles
from reelrank.operators.sweeps import (
    CHUNK_SCHEMA,
    materialize_chunks,
    map_partitions_with_chunks,
    serialize_chunk,
)
from tests.support import (
    assert_same_rows,
    session_settings,
    measure_shuffle_bytes,
    collect_tuples,
)


def test_each_partition_receives_every_chunk_once(spark):
    def serialize_batches(batches):
        return (serialize_chunk(batch["id"].to_numpy()) for batch in batches)

    def collect_ids(partition, chunks):
        chunk_values = sorted(int(value) for (values,) in chunks for value in values)
        yield pa.record_batch(
            {"own": [partition["id"].to_pylist()], "passed": [chunk_values]}
        )

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        chunks = materialize_chunks(
            spark.range(0, 9, 1, 3).mapInArrow(serialize_batches, CHUNK_SCHEMA),
            "numbers",
        )
        result_df = map_partitions_with_chunks(
            spark.range(0, 7, 1, 2),
            chunks,
            collect_ids,
            "own array<long>, passed array<long>",
        )
        assert collect_tuples(result_df) == [
            ([0, 1, 2], [*range(9)]),
            ([3, 4, 5, 6], [*range(9)]),
        ]


def test_user_profiles_avoid_shuffling_a_vector_per_rating(spark):
    rng = np.random.default_rng(1)
    num_ratings = 40_000
    vectors = pa.table(
        {"movie_id": np.arange(3000), "features": list(rng.random((3000, 64)))}
    )
    small_profiles = MovieProfiles.of(spark.createDataFrame(vectors))
    large_profiles = dataclasses.replace(small_profiles, count=10**9)
    id_columns = {
        "user_id": rng.integers(0, 1000, num_ratings),
        "movie_id": rng.integers(0, 3100, num_ratings),
    }
    ratings_df = spark.createDataFrame(
        pa.table(id_columns | {"rating": rng.integers(3, 6, num_ratings)})
    )
    results = []
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: results.append(large_profiles.user_profiles(ratings_df).toArrow()),
        )
    assert_same_rows(
        results[0],
        small_profiles.user_profiles(ratings_df).toArrow().cast(results[0].schema),
    )
    assert shuffle_bytes < 3 * 1000 * 64 * 8
