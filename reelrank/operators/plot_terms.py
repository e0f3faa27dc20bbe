"""Bag-of-words features of movie plots."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import tokenize
from reelrank.operators.skew import join_skewed

HASH_BUCKETS = 2**18


def compute_tfidf_weights(metadata: DataFrame) -> DataFrame:
    """Return one row per movie and distinct overview term, with an L2-normalised TF-IDF ``weight``.

    IDF is ln((N + 1) / (movie_count + 1)), where N is the number of movies and ``movie_count`` is
    the term's document frequency.
    """
    plots = metadata.select("movie_id", "overview").repartition("movie_id")
    term_counts = (
        plots.select("movie_id", F.explode(tokenize("overview")).alias("term"))
        .groupBy("movie_id", "term")
        .agg(F.count("*").alias("term_count"))
    )
    doc_frequencies = (
        plots.select(F.explode(F.array_distinct(tokenize("overview"))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("movie_count"))
    )
    num_movies = metadata.agg(F.count("*")).scalar()
    tfidf = F.col("term_count") * F.ln((num_movies + 1) / (F.col("movie_count") + 1))
    norm = F.sqrt(
        F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("movie_id"))
    )
    weight = F.coalesce(F.try_divide("raw", norm), F.lit(0.0))
    return (
        join_skewed(term_counts, doc_frequencies, "term")
        .withColumn("raw", tfidf)
        .select("movie_id", "term", "term_count", "movie_count", weight.alias("weight"))
    )


def compute_hashed_term_counts(
    metadata: DataFrame, num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Hash each overview into a sparse term-frequency vector. Needs no vocabulary or shuffle."""
    hasher = HashingTF(numFeatures=num_buckets, inputCol="terms", outputCol="vector")
    hashed = hasher.transform(
        metadata.select("movie_id", tokenize("overview").alias("terms"))
    )
    sparse_vector = F.unwrap_udt("vector")
    return hashed.select(
        "movie_id",
        F.size("terms").cast("long").alias("total_terms"),
        sparse_vector["indices"].alias("buckets"),
        sparse_vector["values"].cast("array<int>").alias("counts"),
    )
