"""DuckDB reference queries for the descriptive reports."""

from reelrank.plans.common_sql import MOVIE_GENRES, RELEASE_YEAR

_SIZE_STATISTICS = """
    avg(size) AS mean_size, stddev_samp(size) AS stddev_size, min(size) AS min_size,
    quantile_disc(size, 0.25) AS p25, quantile_disc(size, 0.5) AS p50,
    quantile_disc(size, 0.75) AS p75, max(size) AS max_size"""

_RATED_MOVIES = """
rated_movies AS (
    SELECT movie_id, title, count(*) AS num_ratings, avg(rating) AS avg_rating,
           avg(rating) * log10(count(*)) AS score
    FROM ratings JOIN movies USING (movie_id) GROUP BY movie_id, title
)"""

USERS_WITH_OCCUPATION = """
SELECT user_id, gender, try_cast(regexp_extract(age, '^[0-9]{1,9}$') AS INT) AS age,
       occupation, occupation_name, zip_code
FROM raters LEFT JOIN occupations USING (occupation)
"""

USER_DEMOGRAPHIC_COUNTS = f"WITH users AS ({USERS_WITH_OCCUPATION})" + """
SELECT breakdown, gender, age, occupation_name, count(*) AS user_rows
FROM (
    SELECT 'gender' AS breakdown, gender FROM users
    UNION ALL BY NAME SELECT 'age' AS breakdown, age FROM users
    UNION ALL BY NAME SELECT 'occupation' AS breakdown, occupation_name FROM users
    UNION ALL BY NAME SELECT 'gender_age' AS breakdown, gender, age FROM users
    UNION ALL BY NAME SELECT 'gender_occupation' AS breakdown, gender, occupation_name FROM users
)
GROUP BY ALL
"""

MOVIES_PER_YEAR_SUMMARY = f"""
SELECT count(*) AS group_count, min(year) AS first_year, max(year) AS last_year,
       coalesce(max(size) FILTER (year IS NULL), 0) AS without_year, {_SIZE_STATISTICS}
FROM (SELECT {RELEASE_YEAR} AS year, count(*) AS size FROM movies GROUP BY 1)
"""

ACTIVITY_SUMMARY = f"""
WITH users AS (SELECT count(*) AS size FROM ratings GROUP BY user_id)
SELECT 'users' AS population, count(*) AS members, {_SIZE_STATISTICS} FROM users
UNION ALL
SELECT 'users_min_4', count(*), {_SIZE_STATISTICS} FROM users WHERE size >= 4
UNION ALL
SELECT 'movies', count(*), {_SIZE_STATISTICS}
FROM (SELECT count(*) AS size FROM ratings GROUP BY movie_id)
"""

RATINGS_PER_USER = """
SELECT user_id, count(*) AS num_ratings, row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
FROM ratings GROUP BY user_id
"""

RATINGS_PER_MOVIE = """
SELECT movie_id, count(*) AS num_ratings, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
FROM ratings GROUP BY movie_id
"""

RATINGS_BY_CALENDAR = """
WITH timed AS (
    SELECT rating, CASE WHEN rated_epoch BETWEEN -62135596800 AND 253402300799
                        THEN make_timestamp(rated_epoch * 1000000) END AS moment
    FROM ratings
)
SELECT unit, unit_value::INT AS unit_value, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM (
    SELECT rating, unnest(['year', 'month', 'hour']) AS unit,
           unnest([year(moment), month(moment), hour(moment)]) AS unit_value
    FROM timed
)
GROUP BY ALL
"""

RATINGS_WITH_GENRES = f"""
WITH {MOVIE_GENRES}
SELECT user_id, movie_id, rating, rated_epoch, title, {RELEASE_YEAR} AS release_year, genre
FROM ratings JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id)
"""

TOP_MOVIES_BY_COUNT = f"""
WITH {_RATED_MOVIES}
SELECT row_number() OVER (ORDER BY num_ratings DESC, movie_id)::INT AS rank, * EXCLUDE (score)
FROM rated_movies QUALIFY rank <= 10
"""

TOP_MOVIES_BY_GENRE_ROWS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS rank,
       movie_id, title, count(*) AS genre_rows, avg(rating) AS avg_rating
FROM ({RATINGS_WITH_GENRES}) GROUP BY movie_id, title QUALIFY rank <= 10
"""

TOP_MOVIES_WEIGHTED = f"""
WITH {_RATED_MOVIES}
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, movie_id)::INT AS rank, *
FROM rated_movies WHERE score IS NOT NULL QUALIFY rank <= 10
"""

TOP_MOVIES_PER_GENRE = f"""
WITH {_RATED_MOVIES}, {MOVIE_GENRES}
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, num_ratings, score
FROM rated_movies JOIN movie_genres USING (movie_id)
WHERE score IS NOT NULL QUALIFY rank <= 10
"""

GENRE_RATING_STATS = f"""
SELECT genre, count(*) AS num_ratings, avg(rating) AS avg_rating,
       row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS count_rank,
       row_number() OVER (ORDER BY avg(rating) DESC NULLS LAST, genre)::INT AS rating_rank
FROM ({RATINGS_WITH_GENRES}) GROUP BY genre
"""

GENRE_TASTE_BY_DEMOGRAPHIC = f"""
SELECT gender, age, genre, count(*) AS num_ratings, count(DISTINCT user_id) AS users,
       avg(rating) AS avg_rating
FROM ({RATINGS_WITH_GENRES}) JOIN (SELECT DISTINCT user_id, gender, age FROM raters) USING (user_id)
GROUP BY ALL
"""

HEADLINE_FACTS = f"""
WITH genres AS ({GENRE_RATING_STATS}),
top_user AS (FROM ({RATINGS_PER_USER}) WHERE rank = 1),
top_movie AS (FROM ({RATINGS_PER_MOVIE}) WHERE rank = 1)
SELECT (SELECT count(*) FROM raters) AS user_rows,
       (SELECT count(*) FROM movies) AS movie_rows,
       (SELECT count(*) FROM ratings) AS rating_rows,
       (SELECT min({RELEASE_YEAR}) FROM movies) AS first_year,
       (SELECT max({RELEASE_YEAR}) FROM movies) AS last_year,
       (SELECT avg(rating) FROM ratings) AS mean_rating,
       (SELECT user_id FROM top_user) AS top_user_id,
       (SELECT num_ratings FROM top_user) AS top_user_rows,
       (SELECT movie_id FROM top_movie) AS top_movie_id,
       (SELECT num_ratings FROM top_movie) AS top_movie_rows,
       (SELECT string_agg(genre, '|' ORDER BY count_rank) FROM genres
        WHERE count_rank <= 3) AS most_rated_genres,
       (SELECT string_agg(genre, '|' ORDER BY rating_rank) FROM genres
        WHERE rating_rank <= 3 AND avg_rating IS NOT NULL) AS best_rated_genres
"""
