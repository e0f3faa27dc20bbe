"""User demographics and audience statistics by genre."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.control import first_matching_condition
from reelrank.functions.text import digits_to_number
from reelrank.operators.popularity import (
    rating_rollup_exprs,
    once_per_genre,
    aggregate_ratings,
)
from reelrank.operators.sketches import approx_distinct
from reelrank.operators.skew import estimate_partition_count, salt_hot_keys

AGE_DIGITS = 9

# Target number of ratings per task when aggregating by user and genre.
RATINGS_PER_TASK = 1_000_000

BREAKDOWNS = {
    "gender": {"gender"},
    "age": {"age"},
    "occupation": {"occupation_name"},
    "gender_age": {"gender", "age"},
    "gender_occupation": {"gender", "occupation_name"},
}


def gender_code(gender: Column) -> Column:
    """Encode gender as 0 for exactly ``F`` and 1 for anything else, including null."""
    return F.when(gender == "F", 0).otherwise(1)


def with_occupation_names(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Return all user rows with a numeric ``age`` and ``occupation_name``, null where unknown."""
    age = digits_to_number(F.col("age"), AGE_DIGITS).cast("int").alias("age")
    return users.join(occupations, "occupation", "left").select(
        "user_id", "gender", age, "occupation", "occupation_name", "zip_code"
    )


def demographic_counts(users: DataFrame) -> DataFrame:
    """Count the rows of :func:`with_occupation_names` for every breakdown in one aggregation."""
    dimensions = ["gender", "age", "occupation_name"]

    def is_grouped_by(group_cols: set[str]) -> Column:
        grouping_bits = "".join(
            "0" if dimension in group_cols else "1" for dimension in dimensions
        )
        return F.grouping_id() == int(grouping_bits, 2)

    breakdown = first_matching_condition(
        {name: is_grouped_by(cols) for name, cols in BREAKDOWNS.items()}
    )
    return (
        users.groupingSets([sorted(cols) for cols in BREAKDOWNS.values()], *dimensions)
        .agg(breakdown.alias("breakdown"), F.count("*").alias("user_rows"))
        .select("breakdown", *dimensions, "user_rows")
    )


def genre_stats_by_demographic(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute rating count, distinct users and mean rating per gender, age band and genre.

    A user is counted under each of their distinct (gender, age) pairs. Ratings are pre-aggregated
    by user and genre, so counting users needs no ``DISTINCT``. This runs after a shuffle by user
    into bounded partitions; before the shuffle, nearly every rating would be its own group.
    """
    num_partitions = estimate_partition_count(
        ratings, ratings.count(), RATINGS_PER_TASK
    )
    salted_ratings = salt_hot_keys(ratings, "user_id", "movie_id", num_partitions)
    genre_ratings = once_per_genre(
        salted_ratings, movies.hint("shuffle_hash")
    ).repartition(num_partitions, "user_id", "part")
    is_first = (
        F.row_number().over(Window.partitionBy("user_id", "genre").orderBy("part")) == 1
    )
    demographics = users.select("user_id", "gender", "age").distinct()
    num_ratings, avg_rating = rating_rollup_exprs()
    return (
        aggregate_ratings(genre_ratings, "user_id", "part", "genre")
        .repartition(num_partitions, "user_id")
        .withColumn("is_first", is_first)
        .join(demographics, "user_id")
        .groupBy("gender", "age", "genre")
        .agg(num_ratings, F.count_if("is_first").alias("users"), avg_rating)
    )


def genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the exact rating count and approximate distinct user count per genre."""
    return (
        once_per_genre(ratings, movies)
        .groupBy("genre")
        .agg(
            F.count("*").alias("num_ratings"),
            approx_distinct("user_id").alias("approx_users"),
        )
    )
