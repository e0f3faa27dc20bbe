"""Sampling and cardinality estimation jobs for the rating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.hashing import in_key_sample
from reelrank.operators.audience import genre_audience
from reelrank.operators.sketches import (
    LogLog,
    compare_period_estimates,
    get_distinct_user_months,
)
from reelrank.plans.common import resolve_output_dir
from reelrank.settings import SAMPLE_ONE_IN
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import read_table, read_tables, table_path, write_table


def sample_ratings_by_movie(
    spark: SparkSession, data_dir: str, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Return all ratings for a deterministic sample of about one in ``one_in`` movies.

    Sampling movies rather than rows keeps each sampled movie's statistics exact.
    """
    return read_table(spark, data_dir, "ratings").where(
        in_key_sample(F.col("movie_id"), one_in)
    )


def monthly_user_sketches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly LogLog sketches of users and merge them into yearly and overall estimates.

    Each estimate is returned with the exact distinct count to show the sketches' accuracy.
    """
    user_months = materialize(
        get_distinct_user_months(read_table(spark, data_dir, "ratings")), "user-months"
    )
    path = table_path(
        resolve_output_dir(spark, output_dir, "sketches"), "monthly_sketches"
    )
    sketches = write_table(LogLog().sketch(user_months, "user_id", by=["month"]), path)
    return compare_period_estimates(sketches, user_months)


def approx_users_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct user count using a few kilobytes of state per genre."""
    return genre_audience(*read_tables(spark, data_dir, "ratings", "movies"))
