"""Second-stage reranking of fused candidate lists, trained on held-out ratings."""

import functools
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_liked
from reelrank.operators.holdout import Holdout
from reelrank.operators.popularity import aggregate_ratings
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.skew import join_skewed, union_all
from reelrank.session import run_concurrently
from reelrank.settings import LONG_LIST_SIZE, SEED
from reelrank.sources.scratch import enable_checkpoints, materialize

NUM_FOLDS = 3
NEUTRAL_RATING = 3.0

# Boosted trees capture feature interactions but need several times as many passes over the data.
RANKERS = {
    "logistic": functools.partial(LogisticRegression, maxIter=20, regParam=1e-4),
    "boosted_trees": functools.partial(
        GBTClassifier, maxIter=10, maxDepth=3, seed=SEED
    ),
}


def build_candidate_features(candidates: DataFrame, holdout: Holdout) -> DataFrame:
    """Return each fused candidate with its ranks, movie and user training statistics, and a
    ``label`` for whether the user liked it in the test set. Only the label uses test data.
    """
    rank_columns = _rank_columns(candidates)
    features = candidates.withColumnRenamed("score", "fused_score")
    for entity in ("movie", "user"):
        statistics = aggregate_ratings(holdout.train, f"{entity}_id").selectExpr(
            f"{entity}_id",
            f"num_ratings AS {entity}_rows",
            f"avg_rating AS {entity}_mean",
        )
        features = join_skewed(features, statistics, f"{entity}_id", "left")
    positives = holdout.test.where(is_liked()).selectExpr(
        "user_id", "movie_id", "1 AS label"
    )
    statistic_columns = ["movie_rows", "movie_mean", "user_rows", "user_mean"]
    return (
        features.join(positives.distinct(), ["user_id", "movie_id"], "left")
        .fillna(0, ["movie_rows", "user_rows", "label"])
        .select(
            "user_id",
            "movie_id",
            *rank_columns,
            "fused_score",
            *statistic_columns,
            "label",
        )
    )


def rerank(
    features: DataFrame,
    ranker: str = "logistic",
    folds: int = NUM_FOLDS,
    k: int = LONG_LIST_SIZE,
) -> DataFrame:
    """Return each user's top ``k`` candidates by predicted ``probability`` of label 1.

    Users are hashed into folds, and each fold is scored by a model from ``RANKERS`` fitted on the
    remaining folds. This prevents a user's labels from leaking into their own ranking.
    """
    if ranker not in RANKERS:
        raise ValueError(f"unknown ranker {ranker}; choose from {', '.join(RANKERS)}")
    enable_checkpoints(features.sparkSession)
    examples = materialize(
        features.select(
            "user_id",
            "movie_id",
            "label",
            F.pmod(F.xxhash64("user_id"), folds).alias("fold"),
            _build_feature_vector(_rank_columns(features)).alias("features"),
        ),
        "examples",
    ).withColumn("features", array_to_vector(F.col("features")))
    fold_tasks = (
        functools.partial(_score_fold, examples, fold, RANKERS[ranker]())
        for fold in range(folds)
    )
    scored_folds = run_concurrently(features.sparkSession, fold_tasks)
    return top_k_per_group(
        union_all(scored_folds), ["user_id"], [F.desc("probability"), "movie_id"], k
    )


def _rank_columns(candidates: DataFrame) -> list[str]:
    return [name for name in candidates.columns if name.endswith("_rank")]


def _build_feature_vector(rank_columns: Sequence[str]) -> Column:
    """Build the feature array, log-scaling ranks and counts and adding a null flag per rank."""
    features = [F.col("fused_score")]
    for rank_column in rank_columns:
        features += [
            F.isnull(rank_column).cast("double"),
            F.coalesce(F.ln(rank_column), F.lit(0.0)),
        ]
    for entity in ("movie", "user"):
        features += [
            F.log1p(f"{entity}_rows"),
            F.coalesce(f"{entity}_mean", F.lit(NEUTRAL_RATING)),
        ]
    return F.array(*features)


def _score_fold(examples: DataFrame, fold: int, classifier: Estimator) -> DataFrame:
    """Predict an out-of-fold ``probability``, or a constant if the other folds have one class."""
    test = examples.where(F.col("fold") == fold)
    train = examples.where(F.col("fold") != fold)
    base_rate = train.agg(F.avg("label")).first()[0] or 0.0
    if 0 < base_rate < 1:
        model = classifier.fit(train)
        test = model.transform(test)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit(base_rate)
    return test.select("user_id", "movie_id", "label", probability.alias("probability"))
