"""DuckDB reference queries for the streaming jobs' output after processing the whole feed."""

from reelrank.plans.common_sql import (
    FEED,
    HASHED_USERS,
    LOGLOG_ESTIMATE,
    MOVIE_PROFILES,
    USER_PROFILES,
)

_FOUR_FIELDS = """
four_fields AS (
    SELECT line_id, f[1] AS user_text, f[2] AS movie_text, f[3] AS rating_text, f[4] AS time_text
    FROM (SELECT line_id, string_split(line, '::') AS f FROM rating_lines) WHERE len(f) = 4
)"""

SAMPLED_LINES = f"""
WITH {_FOUR_FIELDS}
SELECT * FROM four_fields WHERE ('0x' || left(md5(movie_text), 15))::BIGINT % 10 = 0
"""

DISTINCT_USERS = f"""
WITH {_FOUR_FIELDS}, user_texts AS (SELECT DISTINCT user_text FROM four_fields), {HASHED_USERS}
SELECT (SELECT count(*) FROM user_texts) AS exact_users,
       (SELECT pow(2, coalesce(max(hash_zeros), 0))::BIGINT FROM hashed_users) AS fm_estimate,
       {LOGLOG_ESTIMATE} AS loglog_estimate
FROM (SELECT max(zeros) AS zeros FROM hashed_users GROUP BY bucket)
"""

SKETCH_REGISTERS = f"""
WITH {_FOUR_FIELDS},
user_texts AS (SELECT user_text FROM four_fields UNION SELECT user_id::VARCHAR FROM ratings),
{HASHED_USERS}
SELECT bucket::INT AS bucket, coalesce(max(zeros), 0)::INT AS max_zeros
FROM range(1024) AS registers(bucket) LEFT JOIN hashed_users USING (bucket) GROUP BY ALL
"""

MOVIE_STATISTICS = f"""
WITH {FEED}
SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating,
       avg(rating) * log10(count(*)) AS score, max(rated_epoch) AS last_epoch
FROM feed GROUP BY movie_id
"""

EXACT_DAILY_USERS = f"""
WITH {FEED}
SELECT make_timestamp(rated_epoch * 1000000)::DATE AS rated_on, count(*) AS num_ratings,
       count(DISTINCT user_id) AS users
FROM feed GROUP BY rated_on
"""

RECENT_TASTE_PROFILES = f"""
WITH {FEED}, {MOVIE_PROFILES}, liked AS (SELECT * FROM feed WHERE rating >= 4), {USER_PROFILES}
SELECT user_id, liked_rows AS liked_lines, features FROM user_profiles
"""
