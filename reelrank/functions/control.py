"""Helpers for conditional expressions and for avoiding recomputation of expensive ones."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark's subexpression elimination does not apply inside lambdas.
    """
    return F.transform(F.array(value), func)[0]


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expression so that downstream filters read its result instead of recomputing it.

    Spark inlines a column's expression into filters on that column, unless it was exploded.
    """
    return F.explode(F.array(value))
