"""DuckDB reference queries for the logged candidate jobs that can be expressed in SQL."""

from reelrank.plans.common_sql import (
    FEED,
    MEAN_QUALITY,
    MOVIE_PROFILES,
    RANKING_QUALITY,
    SPLIT,
    USER_HITS,
)

_LISTS = f"""{SPLIT},
best_values AS (
    SELECT recommender, user_id, movie_id, max(score) AS value FROM candidate_scores
    WHERE recommender = 'collab' AND isfinite(score) GROUP BY ALL
    UNION ALL
    SELECT recommender, user_id, movie_id, min(distance) FROM candidate_scores
    WHERE recommender = 'content' AND isfinite(distance) GROUP BY ALL
),
lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY recommender, user_id
        ORDER BY if(recommender = 'collab', -value, value), movie_id)::INT AS rank
    FROM best_values ANTI JOIN train USING (user_id, movie_id) QUALIFY rank <= 1000
)"""

_FUSED = f"""{_LISTS},
summed AS (
    SELECT fusion_k, user_id, movie_id,
           min(rank) FILTER (recommender = 'collab') AS collab_rank,
           min(rank) FILTER (recommender = 'content') AS content_rank,
           sum(1 / (fusion_k + rank)) AS score
    FROM (SELECT *, unnest([1, 10, 60, 200]) AS fusion_k FROM lists) GROUP BY ALL
),
fusions AS (
    SELECT *, row_number() OVER (
        PARTITION BY fusion_k, user_id ORDER BY round(score, 12) DESC, movie_id)::INT AS rank
    FROM summed QUALIFY rank <= 1000
),
fused AS (SELECT * EXCLUDE (fusion_k) FROM fusions WHERE fusion_k = 60)"""

RANKED_CANDIDATES = f"WITH {_LISTS} SELECT * FROM lists"

FUSED_CANDIDATES = f"WITH {_FUSED} SELECT * FROM fused"

UNSEEN_FUSED_TOP_TENS = f"""
WITH {_FUSED}, {FEED}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY fused_rank)::INT AS rank,
       movie_id, fused_rank, score
FROM (SELECT * RENAME (rank AS fused_rank) FROM fused)
ANTI JOIN (FROM ratings UNION ALL FROM feed) USING (user_id, movie_id)
QUALIFY rank <= 10
"""

CLOSEST_LIKED_MOVIES = f"""
WITH {_FUSED}, {MOVIE_PROFILES},
listed AS (SELECT user_id, rank, movie_id FROM fused WHERE rank <= 10),
reasons AS (
    SELECT user_id, rank, liked.movie_id AS because_movie_id, title AS because_title,
           list_dot_product(shown.features, liked.features) AS cosine
    FROM (FROM listed JOIN movie_profiles USING (movie_id)) AS shown
    JOIN (FROM train JOIN movie_profiles USING (movie_id) JOIN movies USING (movie_id)
          WHERE rating >= 4) AS liked USING (user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, rank ORDER BY round(cosine, 9) DESC, because_movie_id) = 1
)
SELECT * FROM listed LEFT JOIN reasons USING (user_id, rank)
"""

RANKING_METRICS_PER_USER = f"""
WITH {_LISTS}, judged_lists AS (SELECT recommender AS model, * FROM lists), {RANKING_QUALITY}
SELECT * RENAME (model AS recommender) FROM user_quality
"""

_ALL_MODELS = f"""{_FUSED},
judged_lists AS (
    SELECT recommender AS model, user_id, movie_id, rank FROM lists
    UNION ALL SELECT 'hybrid', user_id, movie_id, rank FROM fused
)"""

RANKING_METRICS = f"""
WITH {_ALL_MODELS}, {RANKING_QUALITY}
SELECT model, {MEAN_QUALITY}
FROM (SELECT unnest(['collab', 'content', 'hybrid']) AS model) LEFT JOIN user_quality USING (model)
GROUP BY model
"""

HIT_METRICS = f"""
WITH {_LISTS}, {USER_HITS}
SELECT recommender, count(user_id) AS users, coalesce(sum(user_hits.hits), 0)::BIGINT AS hits,
       avg(user_hits.hits / 1000) AS avg_precision, avg(recall) AS avg_recall
FROM (SELECT unnest(['collab', 'content']) AS recommender) LEFT JOIN user_hits USING (recommender)
GROUP BY recommender
"""

QUALITY_PER_FUSION_CONSTANT = f"""
WITH {_FUSED}, judged_lists AS (SELECT fusion_k AS model, * FROM fusions), {RANKING_QUALITY}
SELECT model AS fusion_k, {MEAN_QUALITY}
FROM (SELECT unnest([1, 10, 60, 200]) AS model) LEFT JOIN user_quality USING (model)
GROUP BY model
"""

NDCG_GAIN_OF_FUSION = f"""
WITH {_ALL_MODELS}, {RANKING_QUALITY},
gains AS (
    SELECT other.model AS baseline, hybrid.ndcg_at_10 - other.ndcg_at_10 AS gain
    FROM user_quality AS hybrid JOIN user_quality AS other USING (user_id)
    WHERE hybrid.model = 'hybrid'
)
SELECT baseline, count(gain) AS users,
       count(*) FILTER (round(gain, 9) > 0) AS better,
       count(*) FILTER (round(gain, 9) < 0) AS worse,
       avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(gain)) AS standard_error
FROM (SELECT unnest(['collab', 'content']) AS baseline) LEFT JOIN gains USING (baseline)
GROUP BY baseline
"""

CATALOGUE_COVERAGE = f"""
WITH {_ALL_MODELS},
shown AS (
    SELECT model, movie_id, count(*) OVER (PARTITION BY model, movie_id) AS times_shown,
           (SELECT count(*) FROM train WHERE train.movie_id = judged_lists.movie_id) AS train_rows
    FROM judged_lists WHERE rank <= 10
)
SELECT model, count(movie_id) AS listings,
       count(DISTINCT movies.movie_id) AS catalogued_movies,
       count(movie_id) / avg(times_shown) AS effective_movies, avg(train_rows) AS mean_train_rows,
       count(DISTINCT movies.movie_id) / (SELECT nullif(count(*), 0) FROM movies) AS catalogue_share
FROM (SELECT unnest(['collab', 'content', 'hybrid']) AS model)
LEFT JOIN shown USING (model) LEFT JOIN movies USING (movie_id)
GROUP BY model
"""

RERANKER_FEATURES = f"""
WITH {_FUSED},
by_movie AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY movie_id),
by_user AS (SELECT user_id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY user_id)
SELECT user_id, movie_id, collab_rank, content_rank, score AS fused_score,
       coalesce(by_movie.n, 0) AS movie_rows, by_movie.mean AS movie_mean,
       coalesce(by_user.n, 0) AS user_rows, by_user.mean AS user_mean,
       EXISTS (
           FROM test
           WHERE test.user_id = fused.user_id AND test.movie_id = fused.movie_id AND rating >= 4
       )::INT AS label
FROM fused LEFT JOIN by_movie USING (movie_id) LEFT JOIN by_user USING (user_id)
"""

# Requires the `reranked` table, which holds each candidate's predicted probability.
CANDIDATES_BY_PROBABILITY = f"""
SELECT user_id, movie_id, features.label, probability,
       row_number() OVER (PARTITION BY user_id ORDER BY probability DESC, movie_id)::INT AS rank
FROM ({RERANKER_FEATURES}) AS features LEFT JOIN reranked USING (user_id, movie_id)
"""

# Requires the `reranked` table.
QUALITY_AFTER_RERANKING = f"""
WITH {_FUSED},
judged_lists AS (
    SELECT 'hybrid' AS model, user_id, movie_id, rank FROM fused
    UNION ALL SELECT 'reranked', user_id, movie_id, rank FROM reranked
), {RANKING_QUALITY}
SELECT model, {MEAN_QUALITY}
FROM (SELECT unnest(['hybrid', 'reranked']) AS model) LEFT JOIN user_quality USING (model)
GROUP BY model
"""
