"""Single-pass principal component analysis of a tall-and-skinny matrix."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrow import from_matrix, to_matrix

# Smaller ratios are floating-point noise from components beyond the rank of the data.
MIN_EXPLAINED_VARIANCE_RATIO = 1e-9
MIN_NORM = 1e-12


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA: ``mean``, ``axes`` (one column per component) and explained variance ratios."""

    mean: np.ndarray
    axes: np.ndarray
    variance_shares: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str, width: int, count: int) -> Self:
        """Fit the top ``count`` principal components of finite vectors of length ``width``.

        Only a ``width`` by ``width`` matrix is collected, regardless of row count. Components with
        negligible variance are zeroed. The others are oriented so that their largest-magnitude
        entry is positive, which makes signs deterministic across runs.
        """
        if count > width:
            raise ValueError(
                f"cannot take {count} components from vectors of {width} values"
            )
        mean, scatter = _mean_and_scatter(df.select(vector_col), width)
        variances, axes = np.linalg.eigh(scatter)
        variances = variances[::-1][:count]
        axes = axes[:, ::-1][:, :count]
        total_variance = np.trace(scatter)
        variance_ratios = (
            variances / total_variance if total_variance > 0 else np.zeros(count)
        )
        has_variance = variance_ratios >= MIN_EXPLAINED_VARIANCE_RATIO
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(count)])
        return cls(
            mean,
            axes * signs * has_variance,
            np.where(has_variance, variance_ratios, 0.0),
        )

    def project(self, vector_col: Column | str) -> Column:
        """Centre each vector, project it onto the components and L2-normalise the result."""
        mean, axes = self.mean, self.axes

        @F.arrow_udf("array<float>")
        def reduce_vectors(vectors: pa.Array) -> pa.Array:
            reduced = (to_matrix(vectors) - mean) @ axes
            norms = np.linalg.norm(reduced, axis=1, keepdims=True)
            return from_matrix(
                (reduced / np.maximum(norms, MIN_NORM)).astype(np.float32)
            )

        return reduce_vectors(vector_col)


def _mean_and_scatter(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and scatter matrix (sum of outer products of the centred vectors).

    Each task computes the Gram matrix of its rows, augmented with a column of ones to also capture
    their sum and count. Shifting by the first vector avoids catastrophic cancellation when the mean
    is large relative to the variance. The partial matrices are summed by row in a shuffle.
    """
    first_row = vectors.first()
    if first_row is None:
        return np.zeros(width), np.zeros((width, width))
    shift = np.array(first_row[0])

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [to_matrix(batch[0]) - shift, np.ones(batch.num_rows)]
            )
            gram += augmented.T @ augmented
        yield pa.record_batch({"row": np.arange(width + 1), "sums": from_matrix(gram)})

    gram_rows = (
        vectors.mapInArrow(compute_partial_gram, "row long, sums array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
                "sums"
            )
        )
    )
    gram = to_matrix(gram_rows.toArrow().sort_by("row")["sums"])
    sums = gram[width, :width]
    count = gram[width, width]
    return shift + sums / count, gram[:width, :width] - np.outer(sums, sums) / count
