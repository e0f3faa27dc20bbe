"""Ranking of candidates logged by external recommenders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_finite
from reelrank.operators.ranking import top_k_per_group
from reelrank.settings import LONG_LIST_SIZE

# Each external recommender's value column, and the sign that makes higher values better.
LOGGED_RECOMMENDERS = {"collab": ("score", 1), "content": ("distance", -1)}

_USER_MOVIE_KEY = ["user_id", "movie_id"]


def rank_logged_candidates(
    candidates: DataFrame, train: DataFrame, k: int = LONG_LIST_SIZE
) -> DataFrame:
    """Return the top ``k`` unseen movies per ``recommender`` and user, one row each.

    Non-finite values are ignored, and candidates are deduplicated by keeping the best value.
    """
    score_aggs, value_exprs = [], []
    for name, (column, sign) in LOGGED_RECOMMENDERS.items():
        matches_recommender = F.col("recommender") == name
        score = F.col(column) * sign
        score_aggs.append(
            F.max(F.when(matches_recommender & is_finite(score), score)).alias(name)
        )
        value_exprs.append(F.when(matches_recommender, F.col("merit") * sign))

    # Aggregate to one row per pair so that the anti-join reuses the aggregation's shuffle.
    unseen = (
        candidates.groupBy(*_USER_MOVIE_KEY)
        .agg(*score_aggs)
        .join(train.select(*_USER_MOVIE_KEY).distinct(), _USER_MOVIE_KEY, "left_anti")
        .unpivot(_USER_MOVIE_KEY, list(LOGGED_RECOMMENDERS), "recommender", "merit")
        .dropna(subset="merit")
    )
    ranked = top_k_per_group(
        unseen, ["user_id", "recommender"], [F.desc("merit"), "movie_id"], k
    )
    return ranked.select(
        "recommender", *_USER_MOVIE_KEY, F.coalesce(*value_exprs).alias("value"), "rank"
    )


def rank_scored_rows(candidates: DataFrame, k: int = LONG_LIST_SIZE) -> DataFrame:
    """Return each user's top ``k`` movies and their ``rank`` from one recommender's candidates.

    Ranks by ascending ``distance`` if that column exists, otherwise by descending ``score``.
    Non-finite values are ignored, and candidates are deduplicated by keeping the best value.
    """
    score = -F.col("distance") if "distance" in candidates.columns else F.col("score")
    best_scores = (
        candidates.where(is_finite(score))
        .groupBy(*_USER_MOVIE_KEY)
        .agg(F.max(score).alias("merit"))
    )
    return top_k_per_group(
        best_scores, ["user_id"], [F.desc("merit"), "movie_id"], k
    ).drop("merit")
