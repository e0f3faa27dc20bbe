"""Similarity measures for dense query and item vectors. A higher score is always better."""

from abc import ABC, abstractmethod

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class SimilarityMeasure(ABC):
    """Maps vectors to rows whose dot product (``closeness``) is a rank-preserving raw similarity."""

    @staticmethod
    @abstractmethod
    def item_rows(items: np.ndarray) -> np.ndarray: ...

    @staticmethod
    @abstractmethod
    def query_rows(queries: np.ndarray) -> np.ndarray: ...

    @staticmethod
    @abstractmethod
    def to_score(similarity: np.ndarray | float) -> np.ndarray | float: ...

    @staticmethod
    @abstractmethod
    def to_closeness(score: float) -> float: ...

    @staticmethod
    @abstractmethod
    def ceiling(query_norm: Column, item_norm: Column) -> Column:
        """Return an upper bound on the score of any item with a norm of at most ``item_norm``."""

    @classmethod
    def closeness(cls, queries: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the raw similarity matrix, with one row per query and one column per item."""
        return cls.query_rows(queries) @ cls.item_rows(items).T


class DotProduct(SimilarityMeasure):
    """Dot product similarity, where the score equals the raw similarity."""

    item_rows = query_rows = to_score = to_closeness = staticmethod(lambda value: value)

    @staticmethod
    def ceiling(query_norm: Column, item_norm: Column) -> Column:
        return query_norm * item_norm


class NegativeDistance(SimilarityMeasure):
    """Negative Euclidean distance.

    The raw similarity is the negative squared distance, 2 q.i - i.i - q.q, computed as a single
    matrix product by appending two columns. Square roots are taken only for shortlisted items.
    """

    @staticmethod
    def item_rows(items: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [2 * items, -(items**2).sum(axis=1), -np.ones(len(items))]
        )

    @staticmethod
    def query_rows(queries: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [queries, np.ones(len(queries)), (queries**2).sum(axis=1)]
        )

    @staticmethod
    def to_score(similarity: np.ndarray | float) -> np.ndarray | float:
        return -np.sqrt(np.maximum(-similarity, 0.0))

    @staticmethod
    def to_closeness(score: float) -> float:
        return -score * score

    @staticmethod
    def ceiling(query_norm: Column, item_norm: Column) -> Column:
        return F.least(item_norm - query_norm, F.lit(0.0))
