"""Define a custom model family from a name, an estimator and a parameter grid."""

from abc import abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from sunfleet.models.data import TrainingData
from sunfleet.models.family import (
    MAX_ROWS_IN_TASK,
    InTaskFamily,
    Params,
    Sample,
    fit_partitioned_ensemble,
)
from sunfleet.models.model import CustomModel, validate_predictions


class Estimator(CustomModel):
    """A `CustomModel` that can be fitted to one plant's rows. Fitting or predicting may raise for an individual plant."""

    @classmethod
    @abstractmethod
    def fit(cls, matrix: np.ndarray, label: np.ndarray, **params: float) -> Self:
        """Fit a model to a scaled matrix (features × rows, in time order) and its generation labels."""

    @classmethod
    def predict_grid(
        cls,
        matrix: np.ndarray,
        label: np.ndarray,
        grid: Sequence[Params],
        eval_matrix: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Fit each candidate and predict on `eval_matrix`. Override this if the candidates can share computation."""
        return (
            cls.fit(matrix, label, **params).predict(eval_matrix) for params in grid
        )


class EstimatorFamily(InTaskFamily):
    """Tunes an estimator by exhaustive grid search. Ties go to the earlier candidate.

    A plant with more than `max_rows_in_task` training rows is split into random partitions of at most about that size.
    One model is fitted per partition, and their predictions are averaged (Zhang, Duchi and Wainwright, 2013).
    """

    score_decimals = 9

    def __init__(
        self,
        name: str,
        estimator: type[Estimator],
        grid: Mapping[str, Sequence[float]],
        max_rows_in_task: int = MAX_ROWS_IN_TASK,
    ):
        if not all(grid.values()):
            raise ValueError(
                f"every parameter needs at least one value, unlike in {grid}"
            )
        self.name = name
        self.estimator = estimator
        self.max_rows_in_task = max_rows_in_task
        self.grid = [
            dict(zip(grid, values, strict=True)) for values in product(*grid.values())
        ]

    def fit_sample(self, sample: Sample, params: Params) -> Estimator:
        return self.estimator.fit(sample.matrix, sample.label, **params)

    def predict_grid(self, sample: Sample, matrix: np.ndarray) -> Iterator[np.ndarray]:
        predictions = self.estimator.predict_grid(
            sample.matrix, sample.label, self.grid, matrix
        )
        return (validate_predictions(values, matrix.shape[1]) for values in predictions)

    def fit_large(self, data: TrainingData, tasks: DataFrame) -> DataFrame:
        return fit_partitioned_ensemble(self, data, tasks)
