"""DuckDB SQL reference queries for the sampling and sketching jobs."""

from reelrank.plans.common_sql import HASHED_USERS, LOGLOG_ESTIMATE, MOVIE_GENRES

RATINGS_OF_SAMPLED_MOVIES = """
SELECT * FROM ratings WHERE ('0x' || left(md5(movie_id::VARCHAR), 15))::BIGINT % 10 = 0
"""

USERS_PER_PERIOD = f"""
WITH months AS (
    SELECT user_id, strftime(make_timestamp(rated_epoch * 1000000), '%Y-%m') AS month
    FROM ratings WHERE rated_epoch BETWEEN 0 AND 253402300799
),
user_texts AS (
    SELECT DISTINCT user_id::VARCHAR AS user_text, unnest([month, left(month, 4), 'all']) AS period
    FROM months
), {HASHED_USERS}
SELECT period, sum(users)::BIGINT AS exact_users, {LOGLOG_ESTIMATE} AS loglog_estimate,
       (loglog_estimate - exact_users) / exact_users AS relative_error
FROM (SELECT period, bucket, max(zeros) AS zeros, count(*) AS users FROM hashed_users GROUP BY ALL)
GROUP BY period
"""

EXACT_USERS_PER_GENRE = f"""
WITH {MOVIE_GENRES}
SELECT genre, count(*) AS num_ratings, count(DISTINCT user_id) AS users
FROM ratings JOIN movie_genres USING (movie_id) GROUP BY genre
"""
