"""Tests for the query plan properties that scalability depends on."""

import pytest
from pyspark.sql import functions as F
from reelrank.operators.popularity import once_per_genre
from reelrank.operators.profiles import MovieProfiles
from reelrank.operators.skew import MAX_BROADCAST_BYTES, broadcast_if_small, join_skewed
from reelrank.plans import candidates, exploration, sketching
from reelrank.search.base import TopKSpec
from reelrank.search.measures import DotProduct
from reelrank.search.tiles import Matcher
from tests.support import get_executed_plan, session_settings


@pytest.fixture(autouse=True)
def large_table_joins(spark):
    """Simulate large-table joins by disabling auto-broadcast and scaling down AQE partition sizes."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, conf):
        yield


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = facts_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        facts_df.join(counts_df, "key").agg(F.sum("id"))
    )
    assert "skew=true" in get_executed_plan(
        join_skewed(facts_df, counts_df, "key").agg(F.sum("id"))
    )


def profile_sums(ratings, movies):
    return MovieProfiles(movies.select("movie_id", "features"), 10**9, 1).liked_sums(
        ratings
    )


def seen_items(ratings, movies):
    seen_df = ratings.toDF("query_id", "item_id", "rating")
    requests_df, items_df = (
        movies.selectExpr(f"movie_id AS {id_col}") for id_col in ("query_id", "item_id")
    )
    return Matcher(DotProduct, TopKSpec(1), seen_df)._with_excluded(
        requests_df, items_df, []
    )


@pytest.mark.parametrize("step", [profile_sums, seen_items, once_per_genre])
def test_hot_movie_key_uses_skew_join_when_catalogue_is_not_broadcast(spark, step):
    ratings_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 0, id) AS movie_id", "4 + rand(1) AS rating"
    )
    movies_df = spark.range(60_000).selectExpr(
        "id AS movie_id", "array(1D) AS features", "'A' genres"
    )
    assert "skew=true" in get_executed_plan(step(ratings_df, movies_df))


@pytest.mark.parametrize(
    ("size", "is_broadcast"), [(1, True), (MAX_BROADCAST_BYTES + 1, False)]
)
def test_table_is_broadcast_only_within_size_limit(spark, size, is_broadcast):
    joined_df = spark.range(9).join(broadcast_if_small(spark.range(5), size), "id")
    assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast


def test_ratings_are_column_pruned_and_aggregated_before_catalogue_join(
    spark, awkward_dir
):
    plan = get_executed_plan(exploration.top_movies_weighted(spark, awkward_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:int>" in plan
    assert (
        plan.index("TakeOrderedAndProject")
        < plan.index("Join")
        < plan.index("HashAggregate")
    )


def test_sampling_needs_no_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_executed_plan(
        sketching.sample_ratings_by_movie(spark, awkward_dir)
    )


def test_logged_candidates_apply_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(candidates.rank_candidates(spark, awkward_dir))
    assert "row_number(), 1000, Partial" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan
