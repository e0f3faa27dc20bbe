"""Descriptive reports on users, movies and ratings.

Counts include duplicate rows and null ratings; means ignore null ratings.
"""

import functools
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.catalogue import LIST_SEPARATOR, release_year
from reelrank.functions.numbers import total
from reelrank.functions.text import null_if_empty
from reelrank.operators import audience, popularity, summaries
from reelrank.plans import auditing
from reelrank.plans.common import resolve_output_dir
from reelrank.session import run_concurrently
from reelrank.settings import SHORT_LIST_SIZE
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import read_table, read_tables, table_path, write_table

log = logging.getLogger(__name__)

HEADLINE_GENRES = 3


def _load_rating_totals(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return popularity.aggregate_ratings(read_table(spark, data_dir, "ratings"), key)


def _load_totals_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_rating_totals(spark, data_dir, "movie_id"), read_table(
        spark, data_dir, "movies"
    )


def users_with_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each user row with a numeric age and the occupation name."""
    return audience.with_occupation_names(
        *read_tables(spark, data_dir, "raters", "occupations")
    )


def user_demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user rows by gender, age, occupation, (gender, age) and (gender, occupation)."""
    return audience.demographic_counts(users_with_occupation(spark, data_dir))


def movies_per_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the number of catalogue movies per release year."""
    return summaries.describe_release_years(read_table(spark, data_dir, "movies"))


def rating_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and approximate quartiles for each ratings column."""
    return summaries.describe_integer_columns(read_table(spark, data_dir, "ratings"))


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rating counts per user, per user with at least four ratings, and per movie."""
    return summaries.describe_activity(
        _load_rating_totals(spark, data_dir, "user_id"),
        _load_rating_totals(spark, data_dir, "movie_id"),
    )


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings, and rank all users by activity."""
    totals_df = _load_rating_totals(spark, data_dir, "user_id").select(
        "user_id", "num_ratings"
    )
    return popularity.rank_by_count(totals_df, "user_id")


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average each movie's ratings, and rank all movies by that count."""
    totals_df = _load_rating_totals(spark, data_dir, "movie_id").select(
        "movie_id", "num_ratings", "avg_rating"
    )
    return popularity.rank_by_count(totals_df, "movie_id")


def ratings_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average ratings by year, by month of the year and by hour of the day, in UTC."""
    return summaries.aggregate_ratings_by_calendar(
        read_table(spark, data_dir, "ratings")
    )


def ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to movies to build the genre fact table, with one row per rating and genre."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    movies_with_year = movies.withColumn("release_year", release_year("title"))
    fact_df = popularity.once_per_genre(ratings, movies_with_year)
    return fact_df.select(*ratings.columns, "title", "release_year", "genre")


def top_movies_by_count(
    spark: SparkSession, data_dir: str, n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the most rated movies, with their titles and mean ratings."""
    return popularity.get_most_rated_movies(
        *_load_totals_and_catalogue(spark, data_dir), n
    )


def top_movies_by_genre_rows(
    spark: SparkSession, data_dir: str, n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the top movies by genre fact table rows, counting each rating once per genre."""
    return popularity.get_top_movies_by_genre_rows(
        *_load_totals_and_catalogue(spark, data_dir), n
    )


def top_movies_weighted(
    spark: SparkSession, data_dir: str, n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the top movies by mean rating times the logarithm of the rating count."""
    return popularity.get_most_popular_movies(
        *_load_totals_and_catalogue(spark, data_dir), n
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, n: int = SHORT_LIST_SIZE
) -> DataFrame:
    """Return the top movies per genre by mean rating times the logarithm of the rating count."""
    return popularity.get_most_popular_per_genre(
        *_load_totals_and_catalogue(spark, data_dir), n
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by number of ratings and by mean rating."""
    return popularity.aggregate_genre_ratings(
        *_load_totals_and_catalogue(spark, data_dir)
    )


def genre_taste_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how users of each gender and age band rate each genre."""
    return audience.genre_stats_by_demographic(
        *read_tables(spark, data_dir, "ratings", "movies", "raters")
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every audit and descriptive report as a table, and return the headline metrics.

    The sections run concurrently and reuse the materialized per-user and per-movie rating totals.
    """
    report_dir = resolve_output_dir(spark, output_dir, "exploration")
    raters, movies = read_tables(spark, data_dir, "raters", "movies")
    totals_dfs = (
        _load_rating_totals(spark, data_dir, key) for key in ("user_id", "movie_id")
    )
    user_totals, movie_totals = run_concurrently(
        spark, (functools.partial(materialize, df, "totals") for df in totals_dfs)
    )
    builders = {
        "null_audit": lambda: auditing.null_audit(spark, data_dir),
        "duplicate_key_audit": lambda: auditing.duplicate_key_audit(spark, data_dir),
        "user_demographic_counts": lambda: user_demographic_counts(spark, data_dir),
        "movies_per_year_summary": lambda: movies_per_year_summary(spark, data_dir),
        "rating_column_summary": lambda: rating_column_summary(spark, data_dir),
        "activity_summary": lambda: summaries.describe_activity(
            user_totals, movie_totals
        ),
        "ratings_by_calendar": lambda: ratings_by_calendar(spark, data_dir),
        "top_movies_by_count": lambda: popularity.get_most_rated_movies(
            movie_totals, movies
        ),
        "top_movies_by_genre_rows": lambda: popularity.get_top_movies_by_genre_rows(
            movie_totals, movies
        ),
        "top_movies_weighted": lambda: popularity.get_most_popular_movies(
            movie_totals, movies
        ),
        "genre_rating_stats": lambda: popularity.aggregate_genre_ratings(
            movie_totals, movies
        ),
    }

    def write_section(name: str) -> tuple[str, DataFrame]:
        return name, write_table(builders[name](), table_path(report_dir, name))

    write_tasks = (functools.partial(write_section, name) for name in builders)
    sections = dict(run_concurrently(spark, write_tasks))
    log.info("exploration: %d sections written to %s", len(sections), report_dir)
    headline_df = _build_headline_summary(
        raters, movies, user_totals, movie_totals, sections
    )
    return write_table(headline_df, table_path(report_dir, "headline"))


def _build_headline_summary(
    raters: DataFrame,
    movies: DataFrame,
    user_totals: DataFrame,
    movie_totals: DataFrame,
    sections: Mapping[str, DataFrame],
) -> DataFrame:
    """Build a one-row summary from the stored totals and sections, without rescanning ratings."""
    year_summary = sections["movies_per_year_summary"]
    genres = sections["genre_rating_stats"]
    rated_genres = genres.dropna(subset="avg_rating")
    top_user = _most_rated_subquery(user_totals, "user_id")
    top_movie = _most_rated_subquery(movie_totals, "movie_id")
    overall_stats = movie_totals.agg(
        total("num_ratings").alias("rating_rows"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
    )
    return overall_stats.select(
        raters.agg(F.count("*")).scalar().alias("user_rows"),
        movies.agg(F.count("*")).scalar().alias("movie_rows"),
        "rating_rows",
        year_summary.select("first_year").scalar().alias("first_year"),
        year_summary.select("last_year").scalar().alias("last_year"),
        "mean_rating",
        top_user["user_id"].alias("top_user_id"),
        top_user["num_ratings"].alias("top_user_rows"),
        top_movie["movie_id"].alias("top_movie_id"),
        top_movie["num_ratings"].alias("top_movie_rows"),
        _top_genres_subquery(genres, "count_rank").alias("most_rated_genres"),
        _top_genres_subquery(rated_genres, "rating_rank").alias("best_rated_genres"),
    )


def _most_rated_subquery(totals_df: DataFrame, key: str) -> Column:
    most_rated_df = totals_df.orderBy(*popularity.order_by_rating_count(key)).limit(1)
    return most_rated_df.select(F.struct(key, "num_ratings")).scalar()


def _top_genres_subquery(genres: DataFrame, rank_col: str) -> Column:
    genre_names = F.sort_array(F.collect_list(F.struct(rank_col, "genre")))["genre"]
    top_genres = genres.where(F.col(rank_col) <= HEADLINE_GENRES)
    return top_genres.agg(
        null_if_empty(F.array_join(genre_names, LIST_SEPARATOR))
    ).scalar()
