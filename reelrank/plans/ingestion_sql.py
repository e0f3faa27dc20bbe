"""DuckDB reference queries for the ingestion jobs."""

from reelrank.plans.common_sql import BARE_TITLE, FEED, RELEASE_YEAR

_DELIVERED = """
decoded AS (
    SELECT file_name, line_id, CASE WHEN line_bytes IS NOT NULL THEN coalesce(array_to_string(
        list_transform(regexp_extract_all(hex(line_bytes), '..'), lambda b: chr(('0x' || b)::INT)),
        ''), '') END AS line
    FROM delivery_lines
),
delivered AS (
    SELECT *, string_split(line, '::') AS f FROM decoded
    WHERE regexp_full_match(string_split(line, '::')[1], '[0-9]{1,18}')
),
delivered_movies AS (
    SELECT line_id, try_cast(f[1] AS BIGINT) AS movie_id,
           nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM delivered WHERE file_name = 'movies.dat' AND len(f) = 3
)"""

LOADED_RATINGS = f"""
WITH {FEED} SELECT *, make_timestamp(rated_epoch * 1000000) AS rated_at FROM feed
"""

LOADED_MOVIES = f"""
WITH {_DELIVERED}
SELECT movie_id, nullif({BARE_TITLE}, '') AS title, {RELEASE_YEAR} AS release_year,
       list_filter(names, lambda g, i: g <> '' AND list_position(names, g) = i) AS genres
FROM (SELECT *, string_split(coalesce(genres, ''), '|') AS names FROM delivered_movies)
"""

LOADED_USERS = f"""
WITH {_DELIVERED}
SELECT try_cast(f[1] AS BIGINT) AS user_id, (f[2] <> 'F')::INT AS gender_code,
       nullif(f[3], '') AS age,
       try_cast(regexp_extract(f[4], '^[0-9]{{1,18}}$') AS BIGINT) AS occupation,
       nullif(f[5], '') AS zip_code
FROM delivered WHERE file_name = 'users.dat' AND len(f) = 5
"""

REJECTED_LINES = f"""
WITH {_DELIVERED},
all_lines AS (
    SELECT 'ratings.dat' AS file_name, line_id, line, 4 AS fields FROM rating_lines
    UNION ALL
    SELECT *, if(file_name = 'movies.dat', 3, 5) FROM decoded
    WHERE file_name IN ('movies.dat', 'users.dat')
)
SELECT file_name, line_id,
       CASE WHEN coalesce(line, '') = '' THEN 'empty'
            WHEN len(f) <> fields THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_id'
            WHEN fields <> 4 THEN NULL
            WHEN NOT regexp_full_match(f[2], '[0-9]{{1,18}}') THEN 'bad_id'
            WHEN NOT regexp_full_match(f[3], '[1-5]') THEN 'bad_rating'
            WHEN NOT regexp_full_match(f[4], '[0-9]{{1,10}}') THEN 'bad_time'
       END AS reason,
       line
FROM (SELECT *, string_split(line, '::') AS f FROM all_lines)
WHERE reason IS NOT NULL
"""

MERGED_RATINGS = f"""
WITH {FEED},
before AS (
    SELECT DISTINCT ON (user_id, movie_id) * FROM ratings
    ORDER BY rated_epoch DESC NULLS LAST, rating DESC NULLS LAST
),
after AS (
    SELECT DISTINCT ON (user_id, movie_id) * FROM (FROM ratings UNION ALL FROM feed)
    ORDER BY rated_epoch DESC NULLS LAST, rating DESC NULLS LAST
)
SELECT after.*,
       CASE WHEN before.user_id IS NULL THEN 'inserted'
            WHEN after.rating IS DISTINCT FROM before.rating
              OR after.rated_epoch IS DISTINCT FROM before.rated_epoch THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM after LEFT JOIN before USING (user_id, movie_id)
"""

MERGED_CATALOGUE = f"""
WITH {_DELIVERED},
winners AS (SELECT DISTINCT ON (movie_id) * FROM delivered_movies ORDER BY line_id DESC)
SELECT movie_id, winners.title, winners.genres,
       CASE WHEN movies.movie_id IS NULL THEN 'inserted'
            WHEN winners.title IS DISTINCT FROM movies.title
              OR winners.genres IS DISTINCT FROM movies.genres THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM winners LEFT JOIN movies USING (movie_id)
UNION ALL
SELECT *, 'unchanged' FROM movies ANTI JOIN winners USING (movie_id)
"""
