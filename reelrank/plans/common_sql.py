"""CTEs and expressions shared by the DuckDB reference queries."""

RELEASE_YEAR = r"try_cast(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INT)"

BARE_TITLE = r"regexp_replace(title, ' *\([0-9]{4}\)$', '')"

SPLIT = """
split AS (
    SELECT *, if(
        5 * row_number() OVER (
            PARTITION BY user_id
            ORDER BY rated_epoch DESC NULLS LAST, movie_id, rating DESC NULLS LAST
        ) <= count(*) OVER (PARTITION BY user_id), 'test', 'train') AS side
    FROM ratings
),
train AS (SELECT * EXCLUDE (side) FROM split WHERE side = 'train'),
test AS (SELECT * EXCLUDE (side) FROM split WHERE side = 'test')"""

MOVIE_GENRES = """
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
)"""

FEED = """
feed AS (
    SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS INT) AS rating, try_cast(f[4] AS BIGINT) AS rated_epoch
    FROM (SELECT line, string_split(line, '::') AS f FROM rating_lines)
    WHERE regexp_full_match(line, '[0-9]{1,18}::[0-9]{1,18}::[1-5]::[0-9]{1,10}')
)"""


def _build_top_actors_sql(num_actors: int) -> str:
    return f"""
listings AS (
    SELECT * FROM (SELECT movie_id, unnest(string_split(actors, '|')) AS actor FROM enriched_movies)
    WHERE actor <> ''
),
top_actors AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, actor)::INT AS rank,
           actor, count(*) AS listings
    FROM listings GROUP BY actor QUALIFY rank <= {num_actors}
)"""


def _build_plot_vectors_sql(width: int) -> str:
    embedding_cols = ", ".join(f"emb_{i}" for i in range(width))
    return f"""
plot_vectors AS (
    SELECT *, len(list_filter(embedding, lambda x: isfinite(x))) = {width} AS usable
    FROM (SELECT movie_id, [{embedding_cols}] AS embedding FROM overview_embeddings)
)"""


TOP_ACTORS = _build_top_actors_sql(30)
PLOT_VECTORS = _build_plot_vectors_sql(64)

ALL_GENRES = "flagged_genres AS (SELECT DISTINCT genre FROM movie_genres)"

# Requires the `flagged_genres` and `top_actors` CTEs.
_ATTRIBUTES = f"""
vocabulary AS (
    SELECT (SELECT coalesce(list(genre ORDER BY genre), []) FROM flagged_genres) AS all_genres,
           (SELECT coalesce(list(actor ORDER BY rank), []) FROM top_actors) AS all_actors
),
dated AS (
    SELECT movie_id, {BARE_TITLE} AS bare_title, {RELEASE_YEAR} AS release_year, genres FROM movies
),
attributes AS (
    SELECT movie_id, bare_title AS title, release_year,
           (release_year - min(release_year) OVER ())
               / greatest(max(release_year) OVER () - min(release_year) OVER (), 1) AS year_norm,
           list_transform(all_genres, lambda g:
               list_contains(string_split(coalesce(dated.genres, ''), '|'), g)::INT) AS genre_flags,
           list_transform(all_actors, lambda a:
               list_contains(string_split(coalesce(actors, ''), '|'), a)::INT) AS actor_flags
    FROM dated LEFT JOIN enriched_movies USING (movie_id), vocabulary
)"""

ATTRIBUTES = f"{TOP_ACTORS}, {_ATTRIBUTES}"

# L2-normalizes the list `v`.
UNIT_VECTOR = """
    list_transform(v, lambda x: coalesce(x / nullif(sqrt(list_dot_product(v, v)), 0), 0))"""

# Requires the `attributes` and `plot_vectors` CTEs.
_PROFILES = f"""
movie_profiles AS (
    SELECT movie_id, {UNIT_VECTOR} AS features
    FROM (
        SELECT movie_id,
               genre_flags::DOUBLE[] || [year_norm] || embedding::DOUBLE[]
                   || actor_flags::DOUBLE[] AS v
        FROM attributes JOIN plot_vectors USING (movie_id)
        WHERE usable AND release_year IS NOT NULL
    )
)"""

MOVIE_PROFILES = (
    f"{MOVIE_GENRES}, {ALL_GENRES}, {ATTRIBUTES}, {PLOT_VECTORS}, {_PROFILES}"
)


def build_movie_profiles_sql(
    num_genres: int, embedding_width: int, num_actors: int
) -> str:
    """Build the ``MOVIE_PROFILES`` CTEs with a reduced feature set."""
    return f"""{MOVIE_GENRES},
flagged_genres AS (
    SELECT genre FROM movie_genres GROUP BY genre ORDER BY count(*) DESC, genre LIMIT {num_genres}
),
{_build_top_actors_sql(num_actors)}, {_ATTRIBUTES}, {_build_plot_vectors_sql(embedding_width)}, {_PROFILES}"""


LIKED_IN_TRAINING = "liked AS (SELECT * FROM train WHERE rating >= 4)"

# Requires the `liked` and `movie_profiles` CTEs.
USER_PROFILES = f"""
user_sums AS (
    SELECT user_id, position, count(*) AS liked_rows, sum(rating * x) / sum(rating) AS x
    FROM (
        SELECT user_id, rating, unnest(features) AS x, generate_subscripts(features, 1) AS position
        FROM liked JOIN movie_profiles USING (movie_id)
    )
    GROUP BY user_id, position
),
user_profiles AS (
    SELECT user_id, liked_rows, {UNIT_VECTOR} AS features
    FROM (SELECT user_id, liked_rows, list(x ORDER BY position) AS v FROM user_sums GROUP BY ALL)
)"""

# Requires `test` and `judged_lists` (model, user_id, movie_id, rank).
RANKING_QUALITY = """
relevant AS (SELECT DISTINCT user_id, movie_id, true AS hit FROM test WHERE rating >= 4),
eligible AS (
    SELECT user_id, count(DISTINCT movie_id) FILTER (rating >= 4) AS relevant
    FROM test GROUP BY user_id HAVING count(*) >= 10 AND relevant > 0
),
user_quality AS (
    SELECT model, user_id, eligible.relevant,
           count(*) FILTER (hit AND rank <= 10) / 10 AS precision_at_10,
           count(*) FILTER (hit AND rank <= 1000) / eligible.relevant AS recall_at_1000,
           sum(if(hit AND rank <= 10, 1 / log2(rank + 1), 0)) / list_sum(list_transform(
               range(least(eligible.relevant, 10)), lambda i: 1 / log2(i + 2))) AS ndcg_at_10
    FROM judged_lists JOIN eligible USING (user_id) LEFT JOIN relevant USING (user_id, movie_id)
    GROUP BY model, user_id, eligible.relevant
)"""

MEAN_QUALITY = """
    count(user_id) AS users, avg(precision_at_10) AS precision_at_10,
    avg(recall_at_1000) AS recall_at_1000, avg(ndcg_at_10) AS ndcg_at_10"""

# Requires `test` and `lists` (recommender, user_id, movie_id).
USER_HITS = """
user_hits AS (
    SELECT recommender, user_id, count(*) FILTER (rating >= 4) AS hits,
           coalesce(hits / nullif(any_value(relevant_rows), 0), 0) AS recall
    FROM lists JOIN test USING (user_id, movie_id)
    JOIN (SELECT user_id, count(*) FILTER (rating >= 4) AS relevant_rows FROM test GROUP BY ALL)
        USING (user_id)
    GROUP BY recommender, user_id
)"""

# Requires `user_texts` with a user_text column.
HASHED_USERS = """
hashed_users AS (
    SELECT *, (h % 1024)::INT AS bucket,
           if(h >> 10 = 0, 32, length(bin(h >> 10)) - length(rtrim(bin(h >> 10), '0'))) AS zeros,
           if(h = 0, 32, length(bin(h)) - length(rtrim(bin(h), '0'))) AS hash_zeros
    FROM (SELECT *, ('0x' || left(md5(user_text), 15))::BIGINT AS h FROM user_texts)
)"""

# Aggregate expression that expects one row per register.
LOGLOG_ESTIMATE = (
    "floor(1024 * pow(2, coalesce(sum(zeros), 0) / 1024) * 0.77351)::BIGINT"
)
