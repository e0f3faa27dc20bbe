"""An inverted-file product quantiser (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

from dataclasses import dataclass

import numpy as np

CODES_PER_SUBSPACE = 256
KMEANS_ITERATIONS = 8
ROWS_PER_CENTRE = 16

# Distances are computed for this many pairs at a time.
MAX_PAIRS_PER_BLOCK = 2**21


@dataclass(frozen=True)
class ProductQuantiser:
    """Coarse cluster centres and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, num_subspaces: int
    ) -> "ProductQuantiser":
        """Train on a randomly ordered sample. A small sample yields fewer lists and codes."""
        sample = pad_or_truncate(
            sample, -(-sample.shape[1] // num_subspaces) * num_subspaces
        )
        centres = _kmeans(sample, num_lists)
        subvectors = np.split(
            sample - centres[_nearest_centres(sample, centres)], num_subspaces, axis=1
        )
        return cls(
            centres,
            np.stack(
                [_kmeans(subspace, CODES_PER_SUBSPACE) for subspace in subvectors]
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ codes and reconstruction error."""
        vectors = pad_or_truncate(vectors, self.centres.shape[1])
        list_ids = _nearest_centres(vectors, self.centres)
        residuals = vectors - self.centres[list_ids]
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        codes = np.column_stack(
            [_nearest_centres(*pair) for pair in zip(subvectors, self.codebooks)]
        )
        decoded = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            residuals.shape
        )
        return (
            list_ids,
            codes.astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of lists whose boundary with each vector's list is within ``radius``."""
        distances = _squared_distances(
            pad_or_truncate(vectors, self.centres.shape[1]), self.centres
        )
        excess = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        return excess <= 2 * radius * np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact queries to one list's codes by table lookup."""
        residuals = (
            pad_or_truncate(queries, self.centres.shape[1]) - self.centres[list_id]
        )
        subvectors = residuals.reshape(len(queries), len(self.codebooks), -1).swapaxes(
            0, 1
        )
        tables = _squared_distances(self.codebooks, subvectors)
        return np.sqrt(sum(table[column] for table, column in zip(tables, codes.T))).T


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width``. Neither increases pairwise distances."""
    resized = np.zeros((len(vectors), width), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :width]
    return resized


def row_blocks(num_rows: int, num_columns: int) -> list[slice]:
    """Split the rows of a pairwise matrix into slices with a bounded number of pairs each."""
    step = max(1, MAX_PAIRS_PER_BLOCK // max(num_columns, 1))
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norms = (
        np.square(left).sum(-1)[..., :, None] + np.square(right).sum(-1)[..., None, :]
    )
    return np.maximum(squared_norms - 2 * left @ right.swapaxes(-1, -2), 0)


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    blocks = (vectors[rows] for rows in row_blocks(len(vectors), len(centres)))
    return np.concatenate(
        [(block @ centres.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = sample[: max(1, min(num_clusters, len(sample) // ROWS_PER_CENTRE))].copy()
    for _ in range(KMEANS_ITERATIONS):
        nearest = _nearest_centres(sample, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(nearest, values, len(centres)) for values in sample.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
