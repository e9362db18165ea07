"""Ridge regression model family."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunfleet.columns import MONTH_FLAGS
from sunfleet.models.data import TrainingData
from sunfleet.models.family import FITTED_SCHEMA, ModelFamily
from sunfleet.models.model import LinearModel, build_table
from sunfleet.operators.features import numeric_features
from sunfleet.operators.relational import summarize
from sunfleet.session import ship_package

_GROUP_KEYS = ("plant_id", "segment", "month")


def _gram_matrices_by_segment(sums: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Return each segment's Gram matrix over the intercept, all features and the label.

    `sums` must be sorted. It holds one square block per month, for which that month's flag is 1 and the others are 0.
    """
    positions = {
        name: idx
        for idx, name in enumerate([None, *numeric_features(features), "generation"])
    }
    terms = [None, *features, "generation"]
    term_idx = [positions.get(name, 0) for name in terms]
    blocks = (
        pc.list_flatten(sums["products"])
        .to_numpy()
        .reshape(-1, len(positions), len(positions))
    )
    segments, months = (
        sums[name].to_numpy()[:: len(positions)] for name in ("segment", "month")
    )
    gram_matrices = np.zeros((segments.max() + 1, len(terms), len(terms)))
    for block, segment, month in zip(blocks, segments, months, strict=True):
        mask = np.array([MONTH_FLAGS.get(name, month) == month for name in terms])
        gram_matrices[segment] += block[np.ix_(term_idx, term_idx)] * np.outer(
            mask, mask
        )
    return gram_matrices


def _solve_ridge(
    gram: np.ndarray, label_min: float, label_max: float, alpha: float
) -> LinearModel:
    """Solve the ridge normal equations from a Gram matrix. A constant label gives an intercept-only model."""
    n_features = len(gram) - 2
    if label_min == label_max:
        return LinearModel(label_min, np.zeros(n_features))
    solution = np.linalg.solve(
        gram[:-1, :-1] + np.diag([0] + [alpha] * n_features), gram[:-1, -1]
    )
    return LinearModel(solution[0], solution[1:])


class Ridge(ModelFamily):
    """Linear regression with an L2 penalty of `alpha` on the coefficients, excluding the intercept.

    Spark aggregates each plant's segments into Gram matrices, which are reused for every fold and alpha. The input
    rows are never shuffled, so a plant can be of any size. Missing feature values are treated as 0.
    """

    name = "ridge"
    score_decimals = 9

    def __init__(self, alphas: Sequence[float] = (1, 10, 100)):
        if min(alphas) <= 0:
            raise ValueError(f"the penalties must be positive, not {alphas}")
        self.grid = [{"alpha": alpha} for alpha in sorted(alphas)]

    def fit(self, data: TrainingData, tasks: DataFrame) -> DataFrame:
        features, grid = list(data.features), self.grid
        schema = to_arrow_schema(StructType.fromDDL(FITTED_SCHEMA))

        def fit_plant(sums: pa.Table, plant_tasks: pa.Table) -> pa.Table:
            sums = sums.sort_by(
                [(name, "ascending") for name in ("segment", "month", "term_no")]
            )
            gram_matrices = _gram_matrices_by_segment(sums, features)
            results = [schema.empty_table()]
            segment, label_min, label_max = (
                sums[name].to_numpy() for name in ("segment", "lowest", "highest")
            )
            for task in plant_tasks.to_pylist():
                is_training = segment <= task["fold_no"]
                alpha = grid[task["candidate"]]["alpha"]
                try:
                    gram = gram_matrices[: task["fold_no"] + 1].sum(axis=0)
                    model = _solve_ridge(
                        gram,
                        label_min[is_training].min(),
                        label_max[is_training].max(),
                        alpha,
                    )
                    results.append(
                        build_table(schema, model.to_columns(features), task)
                    )
                except np.linalg.LinAlgError as error:
                    results.append(
                        build_table(schema, {}, task | {"error": repr(error)})
                    )
            return pa.concat_tables(results)

        ship_package(tasks.sparkSession)
        # Aggregate one Gram matrix row per group to keep the query size linear in the number of features.
        terms = [
            "1D",
            *(f"coalesce({name}, 0D)" for name in numeric_features(features)),
            "generation",
        ]
        rows = data.scaled_training_rows().selectExpr(
            *_GROUP_KEYS, "generation", f"array({', '.join(terms)}) AS terms"
        )
        sums = summarize(
            rows.selectExpr("*", "posexplode_outer(terms) AS (term_no, term)"),
            [*_GROUP_KEYS, "term_no"],
            f"array({', '.join(f'sum(term * terms[{idx}])' for idx in range(len(terms)))}) AS products",
            "min(generation) AS lowest",
            "max(generation) AS highest",
        )
        return (
            sums.groupBy("plant_id")
            .cogroup(tasks.groupBy("plant_id"))
            .applyInArrow(fit_plant, FITTED_SCHEMA)
        )
