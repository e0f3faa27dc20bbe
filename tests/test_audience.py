import re

from reelrank.operators import audience
from tests.support import get_executed_plan, collect_tuples


def test_genre_stats_scale_partitions_with_input_and_count_skewed_user_once(spark):
    ratings = spark.range(4_200_000).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS user_id", "id % 7 AS movie_id", "4 AS rating"
    )
    movies = spark.range(7).selectExpr("id AS movie_id", "'Drama' AS genres")
    raters = spark.range(1000).selectExpr(
        "id AS user_id", "'F' AS gender", "'18' AS age"
    )
    genre_stats = audience.genre_stats_by_demographic(ratings, movies, raters)
    partition_counts = re.findall(
        r"hashpartitioning\(user_id[^)]*, (\d+)\), REPART",
        get_executed_plan(genre_stats),
    )
    assert partition_counts == ["8", "8"]
    assert collect_tuples(genre_stats) == [("F", "18", "Drama", 4_200_000, 501, 4.0)]
