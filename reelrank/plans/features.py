"""Jobs that build movie and user content features and compute movie similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import tokenize
from reelrank.operators import plot_terms, profiles
from reelrank.operators.co_likes import find_co_liked_movies
from reelrank.operators.minhash import BAND_LENGTH
from reelrank.operators.popularity import aggregate_ratings
from reelrank.operators.profiles import FeatureSizes
from reelrank.operators.set_similarity import (
    MIN_JACCARD,
    group_identical_sets,
    find_similar_pairs,
)
from reelrank.operators.skew import repartition_small_scan
from reelrank.plans.common import load_holdout, load_movie_profiles
from reelrank.recommenders.content import nearest_movies
from reelrank.search.clustered import TARGET_RECALL
from reelrank.session import run_concurrently
from reelrank.settings import SHORT_LIST_SIZE
from reelrank.sources.tables import read_table, read_tables


def top_actors(
    spark: SparkSession, data_dir: str, n: int = profiles.TOP_ACTORS
) -> DataFrame:
    """Return the most frequently listed actors, used as features, with sanitised column names."""
    return profiles.get_top_actors(read_table(spark, data_dir, "enriched_movies"), n)


def movie_attribute_features(
    spark: SparkSession, data_dir: str, sizes: FeatureSizes = FeatureSizes()
) -> DataFrame:
    """Return each movie's title without the year, scaled year, genre flags and top-actor flags."""
    movies, enriched_df = read_tables(spark, data_dir, "movies", "enriched_movies")
    return profiles.AttributeEncoder.fit(movies, enriched_df, sizes).transform(
        movies, enriched_df
    )


def movie_profiles(
    spark: SparkSession, data_dir: str, sizes: FeatureSizes = FeatureSizes()
) -> DataFrame:
    """Build each movie's unit-length vector from genres, year, plot embedding and top actors."""
    return load_movie_profiles(spark, data_dir, sizes).rows


def movie_profile_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies without a content profile, with the reason and the number of affected ratings."""
    movies, embeddings, ratings = read_tables(
        spark, data_dir, "movies", "overview_embeddings", "ratings"
    )
    rating_counts = aggregate_ratings(ratings, "movie_id").select(
        "movie_id", "num_ratings"
    )
    movies_without_profile = profiles.find_movies_without_profile(movies, embeddings)
    return movies_without_profile.join(rating_counts, "movie_id", "left").fillna(
        0, "num_ratings"
    )


def user_profiles(
    spark: SparkSession, data_dir: str, sizes: FeatureSizes = FeatureSizes()
) -> DataFrame:
    """Build each user's preference vector from the movies they liked in the training set."""
    load_tasks = [
        lambda: load_movie_profiles(spark, data_dir, sizes),
        lambda: load_holdout(spark, data_dir),
    ]
    movie_features, holdout = run_concurrently(spark, load_tasks)
    return movie_features.user_profiles(holdout.train)


def overview_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF term weights for movie plots."""
    return plot_terms.compute_tfidf_weights(
        read_table(spark, data_dir, "enriched_movies")
    )


def overview_hashed_terms(
    spark: SparkSession, data_dir: str, buckets: int = plot_terms.HASH_BUCKETS
) -> DataFrame:
    """Hash plot terms into count vectors of fixed width, so new movies need no vocabulary."""
    enriched_df = repartition_small_scan(read_table(spark, data_dir, "enriched_movies"))
    return plot_terms.compute_hashed_term_counts(enriched_df, buckets)


def similar_overviews(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: float = MIN_JACCARD,
    band_length: int = BAND_LENGTH,
) -> DataFrame:
    """Find movie pairs with near-duplicate plots, such as remakes, by Jaccard similarity."""
    pairs_df = find_similar_pairs(
        _load_plot_terms(spark, data_dir), min_jaccard, band_length
    )
    return pairs_df.toDF("movie_a", "movie_b", "jaccard")


def similar_overview_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies whose plots have identical term sets, without enumerating pairs."""
    return group_identical_sets(_load_plot_terms(spark, data_dir)).withColumnRenamed(
        "id", "movie_id"
    )


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    k: int = SHORT_LIST_SIZE,
    recall: float = TARGET_RECALL,
    sizes: FeatureSizes = FeatureSizes(),
) -> DataFrame:
    """Find each movie's nearest neighbours by content profile, for a more-like-this list."""
    return nearest_movies(load_movie_profiles(spark, data_dir, sizes), k, recall)


def co_liked_movies(
    spark: SparkSession, data_dir: str, k: int = SHORT_LIST_SIZE
) -> DataFrame:
    """For each movie, find the top movies liked by the same users in the full rating history."""
    return find_co_liked_movies(read_table(spark, data_dir, "ratings"), k)


def _load_plot_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched_df = repartition_small_scan(read_table(spark, data_dir, "enriched_movies"))
    return enriched_df.select(
        F.col("movie_id").alias("id"), tokenize("overview").alias("terms")
    )
