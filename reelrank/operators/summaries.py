"""Descriptive statistics for ratings and the movie catalogue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.catalogue import release_year
from reelrank.functions.numbers import total
from reelrank.functions.time import utc_date, utc_hour
from reelrank.operators.reports import with_every_value
from reelrank.operators.skew import union_all

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Users with at least this many ratings are also reported as a separate population.
REGULAR_USER_MIN_RATINGS = 4

# A KLL quantile sketch of this size has a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
SUMMARY_PARTS = 512


def _size_statistics(size_col: str) -> list[Column]:
    """Return aggregate expressions that summarise group sizes, including exact quartiles.

    Exact quartiles need one counter per distinct size. Sizes that sum to n rows have fewer than
    sqrt(2n) distinct values, regardless of the number of groups.
    """
    quartiles = [
        F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {size_col})")
        .cast("long")
        .alias(name)
        for name, quantile in QUARTILES.items()
    ]
    return [
        F.avg(size_col).alias("mean_size"),
        F.stddev_samp(size_col).alias("stddev_size"),
        F.min(size_col).alias("min_size"),
        *quartiles,
        F.max(size_col).alias("max_size"),
    ]


def describe_activity(user_totals: DataFrame, movie_totals: DataFrame) -> DataFrame:
    """Summarise the distribution of ``num_ratings`` for all users, regular users and movies."""
    populations = {
        "users": user_totals,
        f"users_min_{REGULAR_USER_MIN_RATINGS}": user_totals.where(
            F.col("num_ratings") >= REGULAR_USER_MIN_RATINGS
        ),
        "movies": movie_totals,
    }
    return union_all(
        totals.agg(
            F.lit(name).alias("population"),
            F.count("*").alias("members"),
            *_size_statistics("num_ratings"),
        )
        for name, totals in populations.items()
    )


def describe_release_years(movies: DataFrame) -> DataFrame:
    """Summarise movie counts per release year. Movies without a year form one extra group."""
    year_counts = movies.groupBy(release_year("title").alias("year")).agg(
        F.count("*").alias("movies")
    )
    return year_counts.agg(
        F.count("*").alias("group_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        total(F.when(F.isnull("year"), F.col("movies"))).alias("without_year"),
        *_size_statistics("movies"),
    )


def describe_integer_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: exact count, mean, stddev, min and max, and approximate quartiles.

    The sketches store 64-bit integers, so each quartile is an actual column value, which
    ``percentile_approx`` does not guarantee for long ids. The input is scanned once and aggregated
    in two stages so that no single task has to merge the sketches of all partitions.
    """
    value = F.col("value").cast("long")
    partial_summaries = (
        df.withColumn("part", F.spark_partition_id() % SUMMARY_PARTS)
        .unpivot("part", df.columns, "column_name", "value")
        .dropna()
        .groupBy("column_name", "part")
        .agg(
            F.count("*").alias("count"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.kll_sketch_agg_bigint(value, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    return with_every_value(
        _merge_partial_summaries(partial_summaries),
        "column_name",
        df.columns,
        ["value_count"],
    )


def _merge_partial_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial summaries per column, combining within-group and between-group variance."""
    count = F.col("count")
    column_window = Window.partitionBy("column_name")
    overall_mean = F.sum(count * F.col("mean")).over(column_window) / F.sum(count).over(
        column_window
    )
    squared_deviations = count * (
        F.col("variance") + (F.col("mean") - F.col("overall_mean")) ** 2
    )
    sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    return (
        partial_summaries.withColumn("overall_mean", overall_mean)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("value_count"),
            F.first("overall_mean").alias("mean"),
            F.sqrt(F.try_divide(F.sum(squared_deviations), F.sum(count) - 1)).alias(
                "stddev"
            ),
            F.min("min_value").alias("min_value"),
            *(
                F.kll_sketch_get_quantile_bigint(sketch, F.lit(quantile)).alias(name)
                for name, quantile in QUARTILES.items()
            ),
            F.max("max_value").alias("max_value"),
        )
    )


def aggregate_ratings_by_calendar(ratings: DataFrame) -> DataFrame:
    """Count and average ratings by UTC year, month of year and hour of day.

    Ratings are scanned once: all three breakdowns roll up from one (year, month, hour) aggregate.
    """
    epoch = F.col("rated_epoch")
    time_units = {
        "year": F.year(utc_date(epoch)),
        "month": F.month(utc_date(epoch)),
        "hour": utc_hour(epoch),
    }
    base_totals = ratings.groupBy(
        *(expr.alias(unit) for unit, expr in time_units.items())
    ).agg(
        F.count("*").alias("rows"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("stars"),
    )
    return (
        base_totals.unpivot(
            ["rows", "rated", "stars"], list(time_units), "unit", "unit_value"
        )
        .groupBy("unit", "unit_value")
        .agg(
            F.sum("rows").alias("num_ratings"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        )
    )
