import pytest
from pyspark.sql import functions as F

from reelrank.llm.sampling import hash_sample
from reelrank.settings import SEED


@pytest.mark.parametrize(
    "total, size", [(0, 5), (3, 5), (5, 5), (100_000, 1), (100_000, 700)]
)
def test_sample_matches_prefix_of_full_hash_sort(spark, total, size):
    df = spark.range(total, numPartitions=7)
    expected = df.orderBy(F.xxhash64("id", F.lit(SEED))).take(size)
    assert hash_sample(df, ["id"], size, total).collect() == expected


def test_sort_input_size_does_not_grow_with_partition_count(spark):
    sample = hash_sample(spark.range(200_000, numPartitions=100), ["id"], 2000, 200_000)
    assert len(sample.collect()) == 2000
    sort_input = sample._jdf.queryExecution().executedPlan().child().child()
    assert sort_input.metrics().apply("numOutputRows").value() < 3000
