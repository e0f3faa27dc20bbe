"""DuckDB reference queries for the feature jobs that can be expressed in SQL."""

from reelrank.plans import common_sql as shared

TOP_ACTORS = f"""
WITH {shared.TOP_ACTORS}
SELECT rank, actor, listings,
       if(rank = min(rank) OVER (PARTITION BY lower(name)), name, name || '_' || rank)
           AS column_name
FROM (
    SELECT *, 'actor_' || regexp_replace(actor, '[^A-Za-z0-9_]', '_', 'g') AS name FROM top_actors
)
"""

MOVIE_ATTRIBUTES = f"""
WITH {shared.MOVIE_GENRES}, {shared.ALL_GENRES}, {shared.ATTRIBUTES} SELECT * FROM attributes
"""

MOVIE_PROFILES = f"WITH {shared.MOVIE_PROFILES} SELECT * FROM movie_profiles"

MOVIE_PROFILE_LOSSES = f"""
WITH {shared.PLOT_VECTORS}
SELECT movie_id, title,
       CASE WHEN {shared.RELEASE_YEAR} IS NULL THEN 'no_year'
            WHEN usable IS NULL THEN 'no_embedding'
            WHEN NOT usable THEN 'bad_embedding'
       END AS reason,
       (SELECT count(*) FROM ratings WHERE ratings.movie_id = movies.movie_id) AS num_ratings
FROM movies LEFT JOIN plot_vectors USING (movie_id)
WHERE reason IS NOT NULL
"""

USER_PROFILES = f"""
WITH {shared.SPLIT}, {shared.MOVIE_PROFILES}, {shared.LIKED_IN_TRAINING}, {shared.USER_PROFILES}
SELECT * FROM user_profiles
"""

OVERVIEW_TFIDF = r"""
WITH counts AS (
    SELECT movie_id, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS movie_count
    FROM (
        SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\p{L}\p{N}]+')) AS term
        FROM enriched_movies
    )
    GROUP BY movie_id, term
),
weighed AS (
    SELECT *, term_count * ln((SELECT count(*) + 1 FROM enriched_movies) / (movie_count + 1)) AS raw
    FROM counts
)
SELECT * EXCLUDE (raw),
       coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY movie_id)), 0), 0) AS weight
FROM weighed
"""

# Uses exact search, whereas the job uses approximate search.
NEAREST_MOVIES = f"""
WITH {shared.MOVIE_PROFILES}
SELECT a.movie_id, b.movie_id AS neighbour_id, list_dot_product(a.features, b.features) AS cosine,
       row_number() OVER (PARTITION BY a.movie_id ORDER BY round(cosine, 9) DESC, b.movie_id)::INT
           AS rank
FROM movie_profiles AS a, movie_profiles AS b WHERE a.movie_id <> b.movie_id QUALIFY rank <= 10
"""

IDENTICAL_PLOT_GROUPS = r"""
WITH sets AS (
    SELECT movie_id, list_sort(list_distinct(
        regexp_extract_all(lower(coalesce(overview, '')), '[\p{L}\p{N}]+'))) AS terms
    FROM enriched_movies
)
SELECT movie_id, min(movie_id) OVER alike AS group_id, count(*) OVER alike AS group_size
FROM sets WINDOW alike AS (PARTITION BY terms, if(terms = [], movie_id, NULL))
"""

CO_LIKED_MOVIES = """
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings WHERE rating >= 4)
)
SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS shared_fans,
       count(*) / sqrt(a.size * b.size) AS cosine,
       row_number() OVER (PARTITION BY a.movie_id ORDER BY round(cosine, 9) DESC, b.movie_id)::INT
           AS rank
FROM fans AS a JOIN fans AS b USING (user_id) WHERE a.movie_id <> b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size HAVING shared_fans >= 2 QUALIFY rank <= 10
"""
