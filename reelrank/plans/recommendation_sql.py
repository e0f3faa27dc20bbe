"""The lists of the recommenders, by brute force in DuckDB SQL.

Statements about the collaborative model need its fitted ``factors`` as a further table.
"""

from reelrank.plans.common_sql import (
    LIKED_IN_TRAINING,
    MOVIE_PROFILES,
    SPLIT,
    USER_PROFILES,
)
from reelrank.plans.features_sql import OVERVIEW_TFIDF

# Needs train, user_profiles and movie_profiles.
CONTENT_LISTS = """
distances AS (
    SELECT user_id, movie_id, list_distance(users.features, films.features) AS exact_distance
    FROM user_profiles AS users, movie_profiles AS films
),
content_lists AS (
    SELECT user_id, movie_id, round(exact_distance, 6) AS distance,
           row_number() OVER (PARTITION BY user_id ORDER BY distance, movie_id)::INT AS rank
    FROM distances ANTI JOIN train USING (user_id, movie_id)
    WHERE exact_distance < 1.5 QUALIFY rank <= 1000
)"""

# Needs train.
POPULARITY_LISTS = """
offers AS (
    FROM (SELECT user_id FROM ratings UNION SELECT user_id FROM raters),
         (SELECT movie_id, avg(rating) * log10(count(*)) AS score FROM train GROUP BY movie_id)
    WHERE score IS NOT NULL
),
popularity_lists AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT
               AS rank,
           movie_id, score
    FROM offers ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 1000
)"""

NEAREST_UNSEEN_MOVIES = f"""
WITH {SPLIT}, {MOVIE_PROFILES}, {LIKED_IN_TRAINING}, {USER_PROFILES}, {CONTENT_LISTS}
SELECT * FROM content_lists SEMI JOIN test USING (user_id)
"""

POPULAR_UNSEEN_MOVIES = f"""
WITH {SPLIT}, {POPULARITY_LISTS} SELECT * FROM popularity_lists WHERE rank <= 10
"""

# With exact search, which the job approximates.
NEAREST_UNSEEN_PLOTS = f"""
WITH {SPLIT}, weights AS ({OVERVIEW_TFIDF}),
tastes AS (
    SELECT user_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY user_id)) AS taste
    FROM (
        SELECT user_id, term, sum(rating * weight) AS w FROM train JOIN weights USING (movie_id)
        WHERE rating >= 4 AND user_id IN (SELECT user_id FROM test) GROUP BY ALL HAVING w > 0
    )
),
cosines AS (
    SELECT user_id, movie_id, sum(taste * weight) AS cosine
    FROM tastes JOIN weights USING (term) GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY user_id ORDER BY round(cosine, 9) DESC, movie_id)::INT
           AS rank
FROM cosines ANTI JOIN train USING (user_id, movie_id) WHERE cosine > 0 QUALIFY rank <= 10
"""

RATED_TRAINING_ROWS_PER_ID = f"""
WITH {SPLIT}, rated AS (SELECT * FROM train WHERE rating IS NOT NULL)
SELECT 'user' AS kind, user_id AS id, count(*) AS train_rows FROM rated GROUP BY ALL
UNION ALL SELECT 'movie', movie_id, count(*) FROM rated GROUP BY ALL
"""

_FACTOR_SCORES = """
scores AS (
    SELECT users.id AS user_id, films.id AS movie_id,
           list_dot_product(users.factors::DOUBLE[], films.factors::DOUBLE[]) AS score
    FROM factors AS users, factors AS films WHERE users.kind = 'user' AND films.kind = 'movie'
)"""

_RANK_BY_SCORE = (
    "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT"
)

PREDICTED_TEST_RATINGS = f"""
WITH {SPLIT}, {_FACTOR_SCORES}
SELECT test.*, score AS prediction FROM test JOIN scores USING (user_id, movie_id)
"""

BEST_PREDICTED_UNSEEN_MOVIES = f"""
WITH {SPLIT}, {_FACTOR_SCORES}
SELECT user_id, {_RANK_BY_SCORE} AS rank, movie_id, score
FROM scores SEMI JOIN test USING (user_id) ANTI JOIN train USING (user_id, movie_id)
QUALIFY rank <= 1000
"""

ERRORS_AND_TOP_TENS = f"""
WITH {SPLIT},
errors AS (
    SELECT kind, id, count(rating) AS scored_rows, sqrt(avg((rating - prediction) ** 2)) AS rmse
    FROM (
        SELECT *, unnest(['user', 'movie']) AS kind, unnest([user_id, movie_id]) AS id
        FROM ({PREDICTED_TEST_RATINGS})
    ) GROUP BY ALL
),
top_tens AS (
    SELECT 'user' AS kind, user_id AS id,
           coalesce(list(movie_id ORDER BY rank) FILTER (rank <= 10), []) AS top_movies
    FROM (SELECT DISTINCT user_id FROM test)
    LEFT JOIN ({BEST_PREDICTED_UNSEEN_MOVIES}) USING (user_id) GROUP BY user_id
)
SELECT factors.*, coalesce(scored_rows, 0) AS scored_rows, rmse, top_movies
FROM factors LEFT JOIN errors USING (kind, id) LEFT JOIN top_tens USING (kind, id)
"""

TITLED_UNSEEN_FAVOURITES = f"""
WITH {SPLIT}, {_FACTOR_SCORES},
favourites AS (
    SELECT *, {_RANK_BY_SCORE} AS rank FROM scores SEMI JOIN test USING (user_id) QUALIFY rank <= 10
)
SELECT user_id, movie_id, title, score, rank
FROM favourites ANTI JOIN train USING (user_id, movie_id) LEFT JOIN movies USING (movie_id)
"""

# Needs train, and test for the users who get a list.
HYBRID_LISTS = f"""
{MOVIE_PROFILES}, {LIKED_IN_TRAINING}, {USER_PROFILES}, {CONTENT_LISTS}, {_FACTOR_SCORES},
member_lists AS (
    FROM (
        SELECT 'als' AS model, user_id, movie_id, {_RANK_BY_SCORE} AS rank
        FROM scores ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 1000
        UNION ALL SELECT 'content', user_id, movie_id, rank FROM content_lists
    ) SEMI JOIN test USING (user_id)
),
hybrid_lists AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, movie_id)::INT
               AS rank,
           * EXCLUDE (user_id)
    FROM (
        SELECT user_id, movie_id, sum(1 / (60 + rank)) AS score,
               min(rank) FILTER (model = 'als') AS als_rank,
               min(rank) FILTER (model = 'content') AS content_rank
        FROM member_lists GROUP BY ALL
    )
    QUALIFY rank <= 1000
)"""

FUSED_RECOMMENDATIONS = f"WITH {SPLIT}, {HYBRID_LISTS} SELECT * FROM hybrid_lists"

PUBLISHED_LISTS = f"""
WITH train AS (SELECT * FROM ratings), test AS (SELECT user_id FROM ratings),
{HYBRID_LISTS}, {POPULARITY_LISTS},
served AS (
    SELECT user_id, rank, movie_id, 'hybrid' AS recommender FROM hybrid_lists
    UNION ALL
    SELECT user_id, rank, movie_id, 'popularity'
    FROM popularity_lists ANTI JOIN hybrid_lists USING (user_id)
)
SELECT user_id, rank, movie_id, title, recommender
FROM served LEFT JOIN movies USING (movie_id) WHERE rank <= 10
"""
