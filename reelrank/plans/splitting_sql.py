"""DuckDB SQL reference queries for the train/test split jobs."""

from reelrank.plans.common_sql import SPLIT

RATINGS_WITH_SIDE = f"WITH {SPLIT} SELECT * FROM split"

CONTROL_TOTALS = f"""
WITH {SPLIT}
SELECT side, count(user_id) AS row_count, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies, count(user_id) - count(rating) AS null_ratings,
       count(user_id) - count(rated_epoch) AS null_times, sum(rating)::BIGINT AS rating_sum,
       min(rated_epoch) AS first_epoch, max(rated_epoch) AS last_epoch
FROM (SELECT unnest(['train', 'test']) AS side) LEFT JOIN split USING (side)
GROUP BY side
"""

HOLDOUT_PROFILE = f"""
WITH {SPLIT}
SELECT count(*) AS test_users, coalesce(sum(n), 0)::BIGINT AS test_rows, avg(n) AS mean_rows,
       stddev_samp(n) AS stddev_rows, min(n) AS min_rows, max(n) AS max_rows,
       count(r) AS relevant_users, avg(r) AS mean_relevant, min(r) AS min_relevant,
       max(r) AS max_relevant, count(*) FILTER (r < 10) AS few_relevant_users,
       100 * few_relevant_users / nullif(relevant_users, 0) AS few_relevant_percent
FROM (
    SELECT count(*) AS n, nullif(count(*) FILTER (rating >= 4), 0) AS r FROM test GROUP BY user_id
)
"""

COLD_START_REPORT = f"""
WITH {SPLIT},
judged AS (
    SELECT *, CASE
        WHEN EXISTS (FROM train WHERE user_id = test.user_id AND movie_id = test.movie_id)
            THEN 'already_seen'
        WHEN movie_id NOT IN (SELECT movie_id FROM train WHERE rating IS NOT NULL) THEN 'cold_movie'
        WHEN user_id NOT IN (SELECT user_id FROM train WHERE rating IS NOT NULL) THEN 'cold_user'
        WHEN user_id NOT IN (SELECT user_id FROM train WHERE rating >= 4) THEN 'no_liked_movie'
        ELSE 'reachable' END AS cause
    FROM test
),
causes AS (
    SELECT unnest(['already_seen', 'cold_movie', 'cold_user', 'no_liked_movie', 'reachable'])
        AS cause
)
SELECT cause, count(user_id) AS test_rows, count(*) FILTER (rating >= 4) AS relevant_rows,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM causes LEFT JOIN judged USING (cause) GROUP BY cause
"""
