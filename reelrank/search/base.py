"""Base class and shared types for search indexes."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame

MATCHES_SCHEMA = "query_id long, item_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class TopKSpec:
    """Parameters for selecting the top ``k`` items with a score greater than ``above``.

    Scores are compared at ``decimals`` places (full precision if None). Ties go to the lower id.
    """

    k: int
    decimals: int | None = None
    above: float = -math.inf

    def __post_init__(self):
        if self.k < 1:
            raise ValueError(f"a list needs room for at least one item, not {self.k}")

    @property
    def tie_width(self) -> float:
        """Upper bound on the difference between tied scores, allowing for rounding error."""
        return 1e-9 if self.decimals is None else 2 * 10.0**-self.decimals


class Index(ABC):
    """A search index over a table with ``item_id`` and ``vector`` columns."""

    @abstractmethod
    def search(
        self, queries: DataFrame, spec: TopKSpec, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return one row of ``item_ids`` and ``scores`` arrays for each query that has a match.

        ``queries`` has ``query_id`` and ``vector`` columns. ``excluded`` lists the
        (``query_id``, ``item_id``) pairs to filter out and may contain duplicates.
        """
