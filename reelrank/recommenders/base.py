"""Base classes and shared helpers for recommenders."""

import functools
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from reelrank.operators.lists import materialise_lists
from reelrank.session import run_concurrently
from reelrank.settings import LONG_LIST_SIZE
from reelrank.timing import Stopwatch


class NotFittedError(RuntimeError):
    """Raised when a recommender is used before ``fit`` is called."""


class TimedRecommendations(NamedTuple):
    """Materialized ranked lists with wall-clock training and inference times."""

    lists: DataFrame
    train_seconds: float
    inference_seconds: float


def to_ranked_lists(matches: DataFrame) -> DataFrame:
    """Rename search result columns to match the ranked list schema."""
    return matches.withColumnsRenamed({"query_id": "user_id", "item_ids": "movie_ids"})


class Recommender(ABC):
    """Fit on training ratings, then recommend movies that are not in a user's training rows."""

    _train: DataFrame | None = None
    train_seconds: float = 0.0

    def fit(self, train: DataFrame) -> Self:
        """Fit the model. ``train`` is read several times, so pass a materialized DataFrame."""
        with Stopwatch(f"{type(self).__name__} training") as stopwatch:
            self._fit(train)
        self._train, self.train_seconds = train, stopwatch.seconds
        return self

    def recommend(self, users: DataFrame, k: int = LONG_LIST_SIZE) -> DataFrame:
        """Recommend up to ``k`` unseen movies per user. ``user_id`` must be unique in ``users``.

        The result has one row per user, with arrays of ``movie_ids`` and the ranking metric.
        Use :func:`reelrank.operators.lists.explode_lists` to get one row per movie.
        """
        self._require_fitted()
        return self._recommend(users.select("user_id"), k)

    def recommend_timed(
        self, users: DataFrame, k: int = LONG_LIST_SIZE, ids_only: bool = False
    ) -> TimedRecommendations:
        """Materialize the output of :meth:`recommend` and measure the inference time."""
        with Stopwatch(f"{type(self).__name__} inference") as stopwatch:
            recommendations = materialise_lists(self.recommend(users, k), ids_only)
        return TimedRecommendations(
            recommendations, self.train_seconds, stopwatch.seconds
        )

    def _require_fitted(self) -> None:
        if self._train is None:
            raise NotFittedError(f"call fit() before using this {type(self).__name__}")

    def _seen(self) -> DataFrame:
        """Return the user-movie pairs to exclude, using the search index column names."""
        return self._train.selectExpr("user_id AS query_id", "movie_id AS item_id")

    @abstractmethod
    def _fit(self, train: DataFrame) -> None: ...

    @abstractmethod
    def _recommend(self, users: DataFrame, k: int) -> DataFrame: ...


class Ensemble(Recommender):
    """A recommender composed of named ``members`` that are fitted concurrently."""

    def __init__(self, members: Mapping[str, Recommender]):
        self.members = members

    def _fit(self, train: DataFrame) -> None:
        fit_tasks = (
            functools.partial(member.fit, train) for member in self.members.values()
        )
        run_concurrently(train.sparkSession, fit_tasks)
