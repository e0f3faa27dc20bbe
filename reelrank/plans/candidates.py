"""Jobs that rank, fuse, evaluate and rerank the candidates logged by external recommenders."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.fusion import FUSION_CONSTANT, fuse_rows
from reelrank.operators.holdout import Holdout
from reelrank.operators.lists import pack_lists
from reelrank.operators.logged import LOGGED_RECOMMENDERS, rank_logged_candidates
from reelrank.operators.metrics import RankingEvaluator, exposure, hit_rates
from reelrank.operators.reasons import add_closest_liked_movie
from reelrank.operators.skew import join_skewed
from reelrank.plans.common import load_holdout, load_movie_profiles
from reelrank.recommenders.hybrid import HYBRID
from reelrank.recommenders.reranking import NUM_FOLDS, build_candidate_features, rerank
from reelrank.session import run_concurrently
from reelrank.settings import SHORT_LIST_SIZE
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import read_table

LOGGED_RECOMMENDER_NAMES = list(LOGGED_RECOMMENDERS)
RERANKED = "reranked"
FUSION_CONSTANTS = (1, 10, 60, 200)


def _load_ranked_candidates_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Holdout]:
    holdout = load_holdout(spark, data_dir).stored()
    candidates = read_table(spark, data_dir, "candidate_scores")
    return rank_logged_candidates(candidates, holdout.train).drop("value"), holdout


def _fuse_rankings(ranked: DataFrame, constant: int = FUSION_CONSTANT) -> DataFrame:
    return fuse_rows(ranked, LOGGED_RECOMMENDER_NAMES, [constant]).drop("fusion_k")


def _pack_lists(ranked: DataFrame, by: str = "recommender") -> DataFrame:
    return pack_lists(ranked, ["user_id", by], ["movie_id"])


def _pack_lists_as(name: str, ranked: DataFrame) -> DataFrame:
    return _pack_lists(ranked.withColumn("recommender", F.lit(name)))


def _build_logged_and_fused_lists(ranked: DataFrame) -> DataFrame:
    rankings = materialize(ranked, "ranked")
    return _pack_lists(rankings).unionByName(
        _pack_lists_as(HYBRID, _fuse_rankings(rankings))
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged scores and distances into ranked lists of up to 1000 unseen movies."""
    candidates = read_table(spark, data_dir, "candidate_scores")
    return rank_logged_candidates(candidates, load_holdout(spark, data_dir).train)


def fuse_candidates(
    spark: SparkSession, data_dir: str, constant: int = FUSION_CONSTANT
) -> DataFrame:
    """Combine each user's logged lists with reciprocal rank fusion, which ignores score scales."""
    return _fuse_rankings(rank_candidates(spark, data_dir), constant)


def explain_recommendations(
    spark: SparkSession, data_dir: str, k: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Explain each top-k fused candidate with the user's most similar liked movie by content."""
    loaders = (
        partial(loader, spark, data_dir)
        for loader in (_load_ranked_candidates_and_holdout, load_movie_profiles)
    )
    (ranked, holdout), profiles = run_concurrently(spark, loaders)
    top_k = (
        _fuse_rankings(ranked)
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "movie_id")
    )
    explained = add_closest_liked_movie(
        materialize(top_k, "listed"), holdout.train, profiles
    )
    titles = read_table(spark, data_dir, "movies").selectExpr(
        "movie_id AS because_movie_id", "title AS because_title"
    )
    with_titles = join_skewed(explained, titles, "because_movie_id", "left")
    return with_titles.select(*top_k.columns, *titles.columns, "cosine")


def ranking_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user precision, recall and NDCG of the logged lists on the test set."""
    ranked, holdout = _load_ranked_candidates_and_holdout(spark, data_dir)
    return RankingEvaluator(holdout.test).per_user(_pack_lists(ranked))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged recommenders and their fusion by mean precision, recall and NDCG."""
    ranked, holdout = _load_ranked_candidates_and_holdout(spark, data_dir)
    mean_metrics = RankingEvaluator(holdout.test).means(
        _build_logged_and_fused_lists(ranked), [*LOGGED_RECOMMENDER_NAMES, HYBRID]
    )
    return mean_metrics.withColumnRenamed("recommender", "model")


def hit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit metrics for the full logged lists against the liked movies in the test set."""
    ranked, holdout = _load_ranked_candidates_and_holdout(spark, data_dir)
    return hit_rates(_pack_lists(ranked), holdout.test, LOGGED_RECOMMENDER_NAMES)


def fusion_constant_sweep(
    spark: SparkSession, data_dir: str, constants: Sequence[int] = FUSION_CONSTANTS
) -> DataFrame:
    """Compute ranking metrics for each fusion constant; smaller constants favour top ranks."""
    ranked, holdout = _load_ranked_candidates_and_holdout(spark, data_dir)
    constants = sorted(set(constants))
    lists = _pack_lists(
        fuse_rows(ranked, LOGGED_RECOMMENDER_NAMES, constants), by="fusion_k"
    )
    return RankingEvaluator(holdout.test).means(lists, constants, by="fusion_k")


def fusion_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fusion's paired NDCG gain over each logged recommender, with its standard error."""
    ranked, holdout = _load_ranked_candidates_and_holdout(spark, data_dir)
    lists = _build_logged_and_fused_lists(ranked)
    return RankingEvaluator(holdout.test).ndcg_gains(
        lists, HYBRID, LOGGED_RECOMMENDER_NAMES
    )


def catalogue_coverage(
    spark: SparkSession, data_dir: str, k: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Measure catalogue coverage and exposure concentration of the logged and fused top-k lists.

    Accuracy alone rewards a recommender that shows every user the same few popular movies.
    """
    ranked, holdout = _load_ranked_candidates_and_holdout(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    coverage = exposure(
        _build_logged_and_fused_lists(ranked),
        holdout.train,
        movies,
        [*LOGGED_RECOMMENDER_NAMES, HYBRID],
        k,
    )
    return coverage.withColumnRenamed("recommender", "model")


def reranker_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rank, popularity and user activity features and a relevance label per fused candidate."""
    ranked, holdout = _load_ranked_candidates_and_holdout(spark, data_dir)
    return build_candidate_features(_fuse_rankings(ranked), holdout)


def rerank_candidates(
    spark: SparkSession, data_dir: str, ranker: str = "logistic", folds: int = NUM_FOLDS
) -> DataFrame:
    """Train a second-stage ranker on the fused candidates and use it to rerank every list.

    ``ranker`` must be ``logistic`` or ``boosted_trees``.
    """
    return rerank(reranker_features(spark, data_dir), ranker, folds)


def rerank_metrics(
    spark: SparkSession, data_dir: str, ranker: str = "logistic", folds: int = NUM_FOLDS
) -> DataFrame:
    """Compare the ranking metrics of the fused lists before and after reranking."""
    ranked, holdout = _load_ranked_candidates_and_holdout(spark, data_dir)
    fused = materialize(_fuse_rankings(ranked), "fused")
    reranked = rerank(build_candidate_features(fused, holdout), ranker, folds)
    lists = _pack_lists_as(HYBRID, fused).unionByName(
        _pack_lists_as(RERANKED, reranked)
    )
    mean_metrics = RankingEvaluator(holdout.test).means(lists, [HYBRID, RERANKED])
    return mean_metrics.withColumnRenamed("recommender", "model")
