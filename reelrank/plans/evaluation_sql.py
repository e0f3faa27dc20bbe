"""DuckDB reference queries for the evaluation jobs that can be expressed in SQL."""

from reelrank.plans import common_sql as shared
from reelrank.plans.recommendation_sql import (
    CONTENT_LISTS,
    HYBRID_LISTS,
    POPULARITY_LISTS,
)

MEAN_PREDICTOR_ERRORS = f"""
WITH {shared.SPLIT},
scored AS (
    SELECT rating, (SELECT avg(rating) FROM train) AS global_mean, movie_mean, user_mean
    FROM test
    JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL) USING (movie_id)
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL) USING (user_id)
    WHERE rating + movie_mean + user_mean IS NOT NULL
)
SELECT unnest(['global_mean', 'movie_mean', 'user_mean']) AS predictor, count(*) AS scored_rows,
       unnest([sqrt(avg((rating - global_mean) ** 2)), sqrt(avg((rating - movie_mean) ** 2)),
               sqrt(avg((rating - user_mean) ** 2))]) AS rmse
FROM scored
"""

BASELINE_QUALITY = f"""
WITH {shared.SPLIT}, {shared.MOVIE_PROFILES}, {shared.LIKED_IN_TRAINING}, {shared.USER_PROFILES},
{CONTENT_LISTS}, {POPULARITY_LISTS},
lists AS (
    SELECT 'popularity' AS model, user_id, movie_id, rank FROM popularity_lists
    UNION ALL SELECT 'content', user_id, movie_id, rank FROM content_lists
),
judged_lists AS (
    FROM lists
    UNION ALL
    SELECT 'hybrid', user_id, movie_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(sum(1 / (60 + rank)), 12) DESC, movie_id) AS place
    FROM lists GROUP BY user_id, movie_id QUALIFY place <= 1000
), {shared.RANKING_QUALITY}
SELECT model, {shared.MEAN_QUALITY}
FROM (SELECT unnest(['popularity', 'content', 'hybrid']) AS model)
LEFT JOIN user_quality USING (model)
GROUP BY model
"""

# Uses exact search, whereas the job uses approximate search.
CONTENT_PROTOTYPE_HIT_RATES = f"""
WITH {shared.SPLIT}, {shared.build_movie_profiles_sql(18, 64, 30)},
liked AS (SELECT * FROM train WHERE rating > 0),
{shared.USER_PROFILES}, {CONTENT_LISTS},
lists AS (SELECT 'content' AS recommender, * FROM content_lists), {shared.USER_HITS}
SELECT count(*) AS users, avg(hits / 1000) AS avg_precision, avg(recall) AS avg_recall
FROM user_hits
"""

# Requires the collaborative model's `factors` table. Timing columns are omitted.
RECOMMENDER_QUALITY = f"""
WITH {shared.SPLIT}, {HYBRID_LISTS},
judged_lists AS (
    SELECT * FROM member_lists
    UNION ALL SELECT 'hybrid', user_id, movie_id, rank FROM hybrid_lists
), {shared.RANKING_QUALITY}
SELECT model, {shared.MEAN_QUALITY}
FROM (SELECT unnest(['als', 'content', 'hybrid']) AS model) LEFT JOIN user_quality USING (model)
GROUP BY model
"""


def _build_feature_size_quality_sql(
    num_genres: int, embedding_width: int, num_actors: int
) -> str:
    profiles_sql = shared.build_movie_profiles_sql(
        num_genres, embedding_width, num_actors
    )
    return f"""(
WITH {shared.SPLIT}, {profiles_sql}, {shared.LIKED_IN_TRAINING}, {shared.USER_PROFILES},
{CONTENT_LISTS},
judged_lists AS (SELECT 'content' AS model, * FROM content_lists), {shared.RANKING_QUALITY}
SELECT {num_genres} AS num_genres, {embedding_width} AS embedding_width, {num_actors} AS num_actors,
       (SELECT count(*) FROM movie_profiles) AS profiled_movies,
       (SELECT count(*) FROM user_profiles) AS profiled_users,
       (SELECT count(*) FROM user_profiles SEMI JOIN test USING (user_id)) AS profiled_test_users,
       count(*) AS users, avg(precision_at_10) AS precision_at_10, avg(ndcg_at_10) AS ndcg_at_10
FROM user_quality)"""


QUALITY_PER_FEATURE_SIZES = " UNION ALL ".join(
    _build_feature_size_quality_sql(*sizes)
    for sizes in [(18, 64, 30), (9, 64, 30), (18, 16, 30), (18, 64, 10)]
)
