"""Numeric expressions shared by reports and recommenders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.settings import MIN_LIKED_RATING, SCORE_DECIMALS


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def is_liked(threshold: int = MIN_LIKED_RATING) -> Column:
    """Check whether ``rating`` is at least ``threshold``; null for a null rating."""
    return F.col("rating") >= threshold


def total(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no rows."""
    return F.coalesce(F.sum(count), F.lit(0))


def popularity_score(avg_rating: Column, num_ratings: Column) -> Column:
    """Return the mean rating weighted by log10 of the rating count."""
    return avg_rating * F.log10(num_ratings)


def quantise_score(score: Column, decimals: int | None) -> Column:
    """Scale the score by ``10**decimals`` and round to an integer; no-op if ``decimals`` is None.

    This is much cheaper to compute and to sort on than ``round``.
    """
    return score if decimals is None else F.floor(score * 10.0**decimals + 0.5)


def quantised_desc(score_col: str, decimals: int | None = SCORE_DECIMALS) -> Column:
    """Return a descending sort key that treats scores equal to ``decimals`` places as ties."""
    return quantise_score(F.col(score_col), decimals).desc()
