"""Column expressions for vectors stored as plain arrays."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.control import evaluate_once


def all_finite(vector: Column | str) -> Column:
    """Check that no element is null, NaN or infinite; null for a null vector.

    Unlike a per-element lambda, ``arrays_overlap`` supports codegen. It returns null when there is
    no match and the array contains a null.
    """
    non_finite = F.lit([math.nan, math.inf, -math.inf]).cast("array<float>")
    return F.when(
        F.isnotnull(vector), F.arrays_overlap(vector, non_finite).eqNullSafe(False)
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def unit_length(vector: Column) -> Column:
    """L2-normalise the vector. A zero vector is returned unchanged."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda sum_squares, value: sum_squares + value * value,
        lambda sum_squares: F.when(sum_squares == 0, vector).otherwise(
            F.transform(vector, lambda value: value / F.sqrt(sum_squares))
        ),
    )


def membership_flags(values: Column, vocabulary: Sequence[str]) -> Column:
    """Multi-hot encode the ``values`` array, with one 0/1 flag per vocabulary term."""
    terms = F.lit(list(vocabulary)).cast("array<string>")
    flags = evaluate_once(
        values,
        lambda array: F.transform(terms, lambda term: F.array_contains(array, term)),
    )
    return flags.cast("array<int>")


def weighted_sum(vector: str, weight: str, dimension: int) -> Column:
    """Aggregate rows into the element-wise sum of ``weight`` times ``vector``.

    Uses one built-in ``sum`` per element, which allows partial aggregation before the shuffle and
    keeps streaming state at a fixed size.
    """
    sums = ", ".join(
        f"sum(`{weight}` * `{vector}`[{index}])" for index in range(dimension)
    )
    return F.expr(f"array({sums})").cast("array<double>")
