"""Rating counts, average ratings and popularity rankings for movies and genres.

Ratings are aggregated to one row per movie before joining the catalogue, so heavily rated movies
do not skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.catalogue import split_list_distinct
from reelrank.functions.numbers import quantised_desc, popularity_score
from reelrank.operators.ranking import number_rows, top_k_per_group, top_n
from reelrank.operators.skew import join_skewed
from reelrank.settings import SHORT_LIST_SIZE


def aggregate_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ratings by ``keys`` and compute the popularity ``score``. ``num_ratings`` counts
    all rows, while ``rated``, ``stars`` and ``avg_rating`` ignore null ratings."""
    totals = ratings.groupBy(*keys).agg(
        F.count("*").alias("num_ratings"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("stars"),
    )
    avg_rating = F.try_divide("stars", "rated")
    score = popularity_score(avg_rating, F.col("num_ratings"))
    return totals.withColumns({"avg_rating": avg_rating, "score": score})


def rating_rollup_exprs() -> list[Column]:
    """Return ``num_ratings`` and ``avg_rating`` rollups over :func:`aggregate_ratings` output."""
    return [
        F.sum("num_ratings").alias("num_ratings"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
    ]


def order_by_rating_count(key: str) -> list[Column]:
    """Return sort expressions for descending rating count, breaking ties by lowest ``key``."""
    return [F.desc("num_ratings"), F.asc(key)]


def order_by_popularity() -> list[Column]:
    """Return sort expressions for descending popularity score, breaking ties by lowest movie id."""
    return [quantised_desc("score"), F.asc("movie_id")]


def rank_by_count(totals: DataFrame, key: str) -> DataFrame:
    """Add a ``rank`` column to ``totals``, ordered by descending rating count."""
    return number_rows(totals, order_by_rating_count(key))


def get_most_rated_movies(
    movie_totals: DataFrame, movies: DataFrame, n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the ``n`` catalogue movies with the most ratings."""
    rated_movies = movie_totals.join(movies, "movie_id")
    columns = ["movie_id", "title", "num_ratings", "avg_rating"]
    return top_n(rated_movies.select(*columns), order_by_rating_count("movie_id"), n)


def get_most_popular_movies(
    movie_totals: DataFrame, movies: DataFrame, n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the ``n`` catalogue movies with the highest popularity score."""
    scored_movies = movie_totals.dropna(subset="score").join(movies, "movie_id")
    columns = ["movie_id", "title", "num_ratings", "avg_rating", "score"]
    return top_n(scored_movies.select(*columns), order_by_popularity(), n)


def get_top_movies_by_genre_rows(
    movie_totals: DataFrame, movies: DataFrame, n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the top ``n`` movies by ``genre_rows`` (rating count times genre count)."""
    genre_rows = F.col("num_ratings") * F.size(split_list_distinct("genres"))
    weighted_counts = (
        movie_totals.join(movies, "movie_id")
        .select("movie_id", "title", genre_rows.alias("genre_rows"), "avg_rating")
        .where(F.col("genre_rows") > 0)
    )
    return top_n(weighted_counts, [F.desc("genre_rows"), F.asc("movie_id")], n)


def once_per_genre(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``rows`` to ``movies`` and explode each result into one row per ``genre``.

    Genres are parsed once per movie and exploded only after the join.
    """
    parsed_movies = movies.withColumn("genres", split_list_distinct("genres"))
    joined = join_skewed(rows, parsed_movies, "movie_id")
    return joined.withColumn("genre", F.explode("genres")).drop("genres")


def get_most_popular_per_genre(
    movie_totals: DataFrame, movies: DataFrame, n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the ``n`` movies with the highest popularity score in each genre."""
    candidates = once_per_genre(movie_totals.dropna(subset="score"), movies)
    top_movies = top_k_per_group(candidates, ["genre"], order_by_popularity(), n)
    return top_movies.select(
        "genre", "rank", "movie_id", "title", "num_ratings", "score"
    )


def aggregate_genre_ratings(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and average rating per genre, and rank genres by each.

    The unpartitioned ranking windows process only one row per genre.
    """
    genre_totals = (
        once_per_genre(movie_totals, movies)
        .groupBy("genre")
        .agg(*rating_rollup_exprs())
    )
    return genre_totals.withColumns(
        {
            "count_rank": F.row_number().over(
                Window.orderBy(*order_by_rating_count("genre"))
            ),
            "rating_rank": F.row_number().over(
                Window.orderBy(F.desc("avg_rating"), "genre")
            ),
        }
    )
