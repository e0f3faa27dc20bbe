"""Column expressions for catalogue text: titles with a year suffix and pipe-delimited lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = "|"


def _ends_in_year(title: Column | str) -> Column:
    return F.right(title, F.lit(6)).rlike(r"^\([0-9]{4}\)\z")


def release_year(title: Column | str) -> Column:
    """Extract the year from a title like ``Name (1987)``; null without that exact suffix format."""
    return F.when(_ends_in_year(title), F.substring(title, -5, 4).try_cast("int"))


def title_without_year(title: Column) -> Column:
    """Strip the year suffix and preceding spaces. Titles without a year are unchanged."""
    name = F.left(title, F.length(title) - 6)
    return F.when(_ends_in_year(title), F.rtrim(name)).otherwise(title)


def split_list(delimited: Column | str) -> Column:
    """Split a pipe-delimited list into non-empty items, untrimmed and in order; empty for null."""
    return F.array_remove(F.split(F.coalesce(delimited, F.lit("")), r"\|"), "")


def split_list_distinct(delimited: Column | str) -> Column:
    """Split like :func:`split_list` and deduplicate, keeping each item's first occurrence."""
    return F.array_distinct(split_list(delimited))
