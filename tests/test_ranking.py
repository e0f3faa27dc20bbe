import random

import pytest
from pyspark.sql import functions as F

from reelrank.operators.ranking import (
    number_rows,
    number_within_groups,
    top_k_per_group,
)
from reelrank.operators.skew import find_hot_keys
from tests.support import get_executed_plan, session_settings, collect_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: keys 1 and 2 each hold a third of the rows, and key 2's rows are identical."""
    rng = random.Random(1)
    rows = [(1, rng.choice([None, *range(200)])) for _ in range(1000)] + [(2, 5)] * 1000
    rows += [(rng.choice([None, *range(3, 60)]), rng.randrange(9)) for _ in range(1000)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key long, value long")


def test_detects_hot_keys(skewed):
    assert collect_tuples(find_hot_keys(skewed, "key", heavy_rows=500)) == [(1,), (2,)]
    assert find_hot_keys(skewed, "key").isEmpty()


def test_handles_large_number_of_hot_keys(spark):
    df = spark.range(36_000).selectExpr("id div 3 AS key", "id")
    assert find_hot_keys(df, "key", heavy_rows=3).count() == 12_000
    numbered_df = number_within_groups(df, "key", ["id"], heavy_rows=3)
    assert (
        numbered_df.where("position = id % 3 + 1 AND group_size = 3").count() == 36_000
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_rows(spark.range(1000), [F.col("id") % 7, F.desc("id")])
    expected = sorted(range(1000), key=lambda value: (value % 7, -value))
    assert collect_tuples(numbered_df.select("rank", "id")) == list(
        enumerate(expected, 1)
    )


def test_skew_handling_preserves_row_numbers(spark, skewed):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_within_groups(
            skewed, "key", [F.desc("value")], heavy_rows=500
        )
    assert collect_tuples(numbered_df) == collect_tuples(
        number_within_groups(skewed, "key", [F.desc("value")])
    )


@pytest.mark.parametrize("key", [1, 2])
def test_hot_key_sort_is_split_across_tasks(spark, skewed, key):
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_within_groups(skewed, "key", ["value"], heavy_rows=500)
    hot_key_df = spark.read.parquet(*numbered_df.inputFiles()).where(
        F.col("key") == key
    )
    task_counts_df = hot_key_df.groupBy("_metadata.file_path").count()
    assert task_counts_df.agg(F.max("count")).first()[0] < 600


@pytest.mark.parametrize(
    "threshold", ["1000", "-1"], ids=["limited by Spark", "salted"]
)
def test_top_k_per_group(spark, threshold):
    df = spark.range(3000).selectExpr("if(id < 2998, id % 2, 2) AS key", "id")
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        actual = collect_tuples(
            top_k_per_group(df, ["key"], [F.desc("id")], 3).select("key", "rank", "id")
        )
    expected = {0: [2996, 2994, 2992], 1: [2997, 2995, 2993], 2: [2999, 2998]}
    assert actual == [
        (key, *ranked) for key, ids in expected.items() for ranked in enumerate(ids, 1)
    ]


def test_top_k_applies_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(top_k_per_group(skewed, ["key"], ["value"], 1000))
    assert "row_number(), 1000, Partial" in plan
