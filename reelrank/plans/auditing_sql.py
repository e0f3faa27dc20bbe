"""DuckDB reference queries for the audit jobs."""

from reelrank.plans.common_sql import RELEASE_YEAR

NULL_AUDIT = f"""
WITH counts AS (
    SELECT 'raters' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raters
    UNION ALL BY NAME
    SELECT 'ratings' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ratings
    UNION ALL BY NAME
    SELECT 'movies' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT *, {RELEASE_YEAR} AS release_year FROM movies)
)
SELECT table_name, name AS column_name, row_count, row_count - value AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)))
"""

DUPLICATE_KEY_AUDIT = """
SELECT 'raters' AS table_name, user_id, NULL::BIGINT AS movie_id, count(*) AS row_count,
       count(DISTINCT raters) AS versions
FROM raters GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'movies', NULL, movie_id, count(*), count(DISTINCT movies)
FROM movies GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT 'ratings', user_id, movie_id, count(*), count(DISTINCT ratings)
FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1
"""

ORPHAN_AUDIT = "UNION ALL".join(
    f"""
SELECT '{source}' AS from_table, '{target}' AS to_table,
       (SELECT count(*) FROM {source}) AS row_count,
       count(*) AS orphan_rows, count(DISTINCT {key}) AS orphan_keys
FROM {source} ANTI JOIN {target} USING ({key})
"""
    for source, target, key in [
        ("ratings", "raters", "user_id"),
        ("raters", "occupations", "occupation"),
        ("ratings", "movies", "movie_id"),
        ("movies", "movie_links", "movie_id"),
        ("movies", "enriched_movies", "movie_id"),
        ("movies", "overview_embeddings", "movie_id"),
        ("overview_embeddings", "movies", "movie_id"),
    ]
)
