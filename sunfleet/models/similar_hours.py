"""K-nearest-neighbors regression: predict a plant's generation from the past hours with the most similar weather."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from sunfleet.columns import FEATURES, WEATHER_FEATURES
from sunfleet.models.estimators import Estimator, EstimatorFamily
from sunfleet.models.family import Params

_DISTANCE_FEATURE_INDICES = [
    FEATURES.index(name) for name in (*WEATHER_FEATURES, "hour_cos")
]
_DISTANCE_DECIMALS = 9
_HOURS_PER_BOX = 128
_INITIAL_SEARCH_SIZE = 128


def _boxes(points: np.ndarray, hours: np.ndarray) -> Iterator[np.ndarray]:
    """Partition hour indices into small groups of nearby points by median splits on the widest axis, as in a k-d tree."""
    if len(hours) <= _HOURS_PER_BOX:
        yield hours
        return
    box_points = points.take(hours, axis=1)
    middle = len(hours) // 2
    partitioned = hours[
        np.argpartition(box_points[np.ptp(box_points, axis=1).argmax()], middle)
    ]
    yield from _boxes(points, partitioned[:middle])
    yield from _boxes(points, partitioned[middle:])


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", points, points)


def _approx_squared_distances(
    queries: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate pairwise squared distances with a single matrix product.

    Return the distances, of shape (queries, points), and an upper bound for each query's `count` nearest neighbors.
    The bound allows for floating-point error in the product and for distances that tie after rounding.
    """
    query_norms = _squared_norms(queries)
    point_norms = _squared_norms(points)
    distances = np.vstack(
        [-2 * queries, query_norms, np.ones_like(query_norms)]
    ).T @ np.vstack([points, np.ones_like(point_norms), point_norms])
    tolerance = 2 * 10.0**-_DISTANCE_DECIMALS + 1e-12 * (
        query_norms.max() + point_norms.max()
    )
    return distances, np.partition(distances, count - 1)[:, [count - 1]] + tolerance


def _find_nearest_neighbors(
    queries: np.ndarray, points: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the `count` nearest training points for each query in a box, nearest first.

    An initial search near the bounding box gives an upper bound on the neighbor distance. Points within that bound are
    shortlisted per query by approximate distance, then sorted by exact distance. Points whose distance cannot be
    bounded, e.g. because of infinite values, are never pruned.
    """
    offsets = np.clip(
        points, queries.min(axis=1, keepdims=True), queries.max(axis=1, keepdims=True)
    )
    offsets -= points
    box_distances = _squared_norms(offsets)
    n_initial = min(count + _INITIAL_SEARCH_SIZE, points.shape[1])
    initial_points = points.take(
        np.argpartition(box_distances, n_initial - 1)[:n_initial], axis=1
    )
    nearby_idx = np.flatnonzero(
        ~(
            box_distances
            > _approx_squared_distances(queries, initial_points, count)[1].max()
        )
    )

    approx_distances, upper_bound = _approx_squared_distances(
        queries, points.take(nearby_idx, axis=1), count
    )
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(~(approx_distances > upper_bound)), len(nearby_idx)
    )
    candidate_idx = nearby_idx[candidate_idx]
    distances = _squared_distances(
        queries.take(query_idx, axis=1), points.take(candidate_idx, axis=1)
    )
    sizes = np.bincount(query_idx)
    padded = np.full((len(sizes), sizes.max()), np.nan)
    padded[np.arange(sizes.max()) < sizes[:, None]] = distances
    return candidate_idx[
        (np.cumsum(sizes) - sizes)[:, None]
        + np.argsort(padded, kind="stable")[:, :count]
    ]


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the rounded squared distances between corresponding columns, used for the final ranking."""
    return sum((queries - points) ** 2).round(_DISTANCE_DECIMALS)


@dataclass
class SimilarHours(Estimator):
    """Predicts the mean generation of the `n_similar` training hours nearest in scaled weather and time of day.

    Distances are rounded to nine decimals, and ties go to the earlier hour. Prediction raises `ValueError` if a
    distance feature is missing.
    """

    points: np.ndarray
    generation: np.ndarray
    n_similar: int

    @classmethod
    def fit(cls, matrix: np.ndarray, label: np.ndarray, n_similar: int) -> Self:
        return cls(
            np.nan_to_num(matrix[_DISTANCE_FEATURE_INDICES], nan=np.inf),
            label,
            min(n_similar, len(label)),
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return self._mean_of(self._neighbors(matrix))

    @classmethod
    def predict_grid(
        cls,
        matrix: np.ndarray,
        label: np.ndarray,
        grid: Sequence[Params],
        query_matrix: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Predict for each grid entry, reusing one search for the largest `n_similar`. Smaller counts take a prefix."""
        models = [cls.fit(matrix, label, **params) for params in grid]
        neighbors = max(models, key=lambda model: model.n_similar)._neighbors(
            query_matrix
        )
        return (model._mean_of(neighbors) for model in models)

    def _neighbors(self, matrix: np.ndarray) -> np.ndarray:
        """Return the indices of the nearest training hours, nearest first, with shape (rows, `n_similar`)."""
        if missing := [
            FEATURES[idx]
            for idx in _DISTANCE_FEATURE_INDICES
            if np.isnan(matrix[idx]).any()
        ]:
            raise ValueError(
                f"similar hours cannot be found without {' and '.join(missing)}"
            )
        queries = matrix[_DISTANCE_FEATURE_INDICES]
        neighbors = np.empty((matrix.shape[1], self.n_similar), np.int32)
        with np.errstate(invalid="ignore", over="ignore"):
            for hours in _boxes(queries, np.arange(len(neighbors))):
                neighbors[hours] = _find_nearest_neighbors(
                    queries.take(hours, axis=1), self.points, self.n_similar
                )
        return neighbors

    def _mean_of(self, neighbors: np.ndarray) -> np.ndarray:
        values = self.generation[np.sort(neighbors[:, : self.n_similar])]
        return np.clip(values.mean(axis=1), values.min(axis=1), values.max(axis=1))


def similar_hours(counts: Sequence[int] = (5, 10, 20)) -> EstimatorFamily:
    """Create the `SimilarHours` model family, which tunes the number of neighbors over `counts`."""
    return EstimatorFamily("similar_hours", SimilarHours, {"n_similar": sorted(counts)})
