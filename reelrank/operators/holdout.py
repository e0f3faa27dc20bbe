"""Train/test splitting of the rating history, and split diagnostics."""

from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.control import first_matching_condition
from reelrank.functions.numbers import is_liked, total
from reelrank.operators.ranking import number_within_groups
from reelrank.operators.reports import with_every_value
from reelrank.operators.skew import HOT_KEY_MIN_ROWS, join_skewed
from reelrank.settings import SHORT_LIST_SIZE, TEST_RATIO
from reelrank.sources.scratch import materialize

TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class Holdout:
    """Ratings labelled ``'train'`` or ``'test'`` in the ``side`` column."""

    rows: DataFrame

    @classmethod
    def of_sides(cls, train: DataFrame, test: DataFrame) -> Self:
        """Create a holdout from existing training and test sets."""
        return cls(
            train.withColumn("side", F.lit(TRAIN)).unionByName(
                test.withColumn("side", F.lit(TEST))
            )
        )

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.where(_is_in_split(TRAIN)).drop("side")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.where(_is_in_split(TEST)).drop("side")

    @property
    def test_users(self) -> DataFrame:
        """The distinct ``user_id`` values in the test set."""
        return self.test.select("user_id").distinct()

    def stored(self) -> Self:
        """Materialize the split, partitioned by ``side``, for jobs that read it repeatedly."""
        return replace(
            self, rows=materialize(self.rows, "holdout", partition_by="side")
        )

    def sizes(self) -> tuple[int, int]:
        """Return the training and test row counts."""
        return tuple(
            self.rows.agg(
                F.count_if(_is_in_split(TRAIN)), F.count_if(_is_in_split(TEST))
            ).first()
        )


def _is_in_split(split: str) -> Column:
    return F.col("side") == split


def hold_out_newest(
    ratings: DataFrame,
    test_ratio: float = TEST_RATIO,
    heavy_rows: int = HOT_KEY_MIN_ROWS,
) -> Holdout:
    """Assign the latest ``floor(n * test_ratio)`` of each user's ``n`` rows to the test set.

    Null timestamps sort as oldest. Ties are broken by lower movie id, then higher rating, so the
    split is independent of input order. Duplicate rows are retained and counted.
    """
    if not 0 <= test_ratio <= 1:
        raise ValueError(f"test_ratio must lie between 0 and 1, not {test_ratio}")
    ratio = Fraction(test_ratio).limit_denominator(100_000)
    newest_first = [F.desc("rated_epoch"), F.asc("movie_id"), F.desc("rating")]
    numbered = number_within_groups(ratings, "user_id", newest_first, heavy_rows)
    is_test = (
        F.col("position") * ratio.denominator <= F.col("group_size") * ratio.numerator
    )
    split = F.when(is_test, TEST).otherwise(TRAIN).alias("side")
    return Holdout(numbered.select(*ratings.columns, split))


def control_totals(holdout: Holdout) -> DataFrame:
    """Return one row of control totals per ``side``, for reconciling copies of the split."""
    counts = {
        "row_count": F.count("*"),
        "users": F.count_distinct("user_id"),
        "movies": F.count_distinct("movie_id"),
        "null_ratings": F.count_if(F.isnull("rating")),
        "null_times": F.count_if(F.isnull("rated_epoch")),
    }
    totals = holdout.rows.groupBy("side").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum("rating").alias("rating_sum"),
        F.min("rated_epoch").alias("first_epoch"),
        F.max("rated_epoch").alias("last_epoch"),
    )
    return with_every_value(totals, "side", [TRAIN, TEST], list(counts))


def summarise_test_split(test: DataFrame, k: int = SHORT_LIST_SIZE) -> DataFrame:
    """Return a single row of summary statistics for test rows and relevant rows per user.

    A user with fewer than ``k`` relevant rows cannot reach a precision@k of 1.
    """
    per_user = test.groupBy("user_id").agg(
        F.count("*").alias("test_rows"), F.count_if(is_liked()).alias("relevant_rows")
    )
    relevant_count = F.nullif("relevant_rows", F.lit(0))
    users_below_k = F.count_if(relevant_count < k)
    return per_user.agg(
        F.count("*").alias("test_users"),
        total("test_rows").alias("test_rows"),
        F.avg("test_rows").alias("mean_rows"),
        F.stddev_samp("test_rows").alias("stddev_rows"),
        F.min("test_rows").alias("min_rows"),
        F.max("test_rows").alias("max_rows"),
        F.count(relevant_count).alias("relevant_users"),
        F.avg(relevant_count).alias("mean_relevant"),
        F.min(relevant_count).alias("min_relevant"),
        F.max(relevant_count).alias("max_relevant"),
        users_below_k.alias("few_relevant_users"),
        F.try_divide(users_below_k * 100.0, F.count(relevant_count)).alias(
            "few_relevant_percent"
        ),
    )


def cold_start_causes(holdout: Holdout) -> DataFrame:
    """Count test rows by the first cause, if any, that prevents them from being recommended."""
    train_ratings = holdout.train.dropna(subset="rating")
    pairs = holdout.rows.groupBy("user_id", "movie_id").agg(
        F.bool_or(_is_in_split(TRAIN)).alias("seen"),
        F.count_if(_is_in_split(TEST)).alias("test_rows"),
        F.count_if(_is_in_split(TEST) & is_liked()).alias("relevant_rows"),
    )
    movies = train_ratings.select(
        "movie_id", F.lit(True).alias("movie_is_rated")
    ).distinct()
    users = train_ratings.groupBy("user_id").agg(
        F.bool_or(is_liked()).alias("likes_a_movie")
    )
    test_pairs = pairs.where(F.col("test_rows") > 0)
    test_pairs = join_skewed(
        join_skewed(test_pairs, movies, "movie_id", "left"), users, "user_id", "left"
    )

    causes = {
        "already_seen": F.col("seen"),
        "cold_movie": F.isnull("movie_is_rated"),
        "cold_user": F.isnull("likes_a_movie"),
        "no_liked_movie": ~F.col("likes_a_movie"),
        "reachable": F.lit(True),
    }
    counts = test_pairs.groupBy(first_matching_condition(causes).alias("cause")).agg(
        F.sum("test_rows").alias("test_rows"),
        F.sum("relevant_rows").alias("relevant_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
    )
    return with_every_value(counts, "cause", causes, counts.columns[1:])
