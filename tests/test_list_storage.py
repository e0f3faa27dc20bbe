from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from reelrank.operators.lists import (
    LISTS_PER_TASK,
    repartition_by_user,
    materialise_lists,
)


def test_materialised_lists_compress_to_under_half_of_raw_size(spark):
    movie_ids_expr = (
        "transform(sequence(1, 1000), n -> pmod(xxhash64(id, n), 1000000)) AS movie_ids"
    )
    stored_df = materialise_lists(
        spark.range(200).selectExpr("id AS user_id", movie_ids_expr)
    )
    size_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in stored_df.inputFiles()
    )
    assert size_bytes < 3.5 * 200 * 1000


def test_repartition_by_user_limits_lists_per_partition(spark):
    lists_df = repartition_by_user(spark.range(10 * LISTS_PER_TASK).toDF("user_id"))
    partition_sizes_df = lists_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= LISTS_PER_TASK
