"""Power curve model family, which also serves as an example of a model that is neither tree-based nor linear."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from sunfleet.columns import FEATURES
from sunfleet.functions.statistics import clamped_mean
from sunfleet.models.data import TrainingData
from sunfleet.models.family import FITTED_SCHEMA, TASK_KEYS, ModelFamily
from sunfleet.models.model import CustomModel
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import conform_to_schema, summarize, union_all


@dataclass
class PiecewiseLinearCurve(CustomModel):
    """Generation as a function of scaled radiation, linearly interpolated and constant beyond the endpoints."""

    radiation: np.ndarray
    generation: np.ndarray

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        return np.interp(
            matrix[FEATURES.index("radiation")], self.radiation, self.generation
        )


def _curve_point_sql(fold_no: int) -> str:
    """Return the SQL aggregate for a band's curve point in one fold, including its training row count `n_rows`."""
    is_training = f"segment <= {fold_no}"
    radiation, generation = (
        f"if({is_training}, {name}, NULL)" for name in ("radiation", "generation")
    )
    return f"""struct({fold_no} AS fold_no, count_if({is_training}) AS n_rows,
        {clamped_mean(radiation)} AS radiation, median({generation}) AS generation)"""


class PowerCurve(ModelFamily):
    """Bins the training radiation range into `n_bands` and interpolates their mean radiation and median generation.

    Using the median makes the curve robust to outages and curtailed hours.
    """

    name = "power_curve"
    score_decimals = 9

    def __init__(self, band_counts: Sequence[int] = (5, 10, 20, 40)):
        if min(band_counts) < 1:
            raise ValueError(f"a curve needs at least one band, not {band_counts}")
        self.grid = [{"n_bands": count} for count in sorted(band_counts)]

    def fit(self, data: TrainingData, tasks: DataFrame) -> DataFrame:
        """Fit the curves without duplicating rows within a Spark task, since computing a median requires a sort.

        All folds of a band share one aggregation group, and each of a plant's candidates runs in separate Spark tasks.
        """
        task_lookup, task_stats = Lookup.measured(
            tasks.selectExpr(
                *TASK_KEYS,
                f"int({self.params}['n_bands']) AS n_bands",
                "max(fold_no) OVER (PARTITION BY plant_id, candidate) AS last_fold",
                "dense_rank() OVER (PARTITION BY plant_id ORDER BY candidate) AS turn",
            ),
            "coalesce(max(turn), 1) AS n_turns",
            "collect_set(fold_no) AS folds",
        )
        rows = data.scaled_training_rows()
        folds = sorted(task_stats["folds"]) or [data.split.final_fold]
        batches = (
            task_lookup.where(f"fold_no = last_fold AND turn = {i + 1}")
            for i in range(task_stats["n_turns"])
        )
        bands = summarize(
            union_all(batch.attach(rows, ["plant_id"]) for batch in batches).where(
                "segment <= last_fold"
            ),
            [
                "plant_id",
                "candidate",
                "least(floor(round(radiation * n_bands, 9)), n_bands - 1) AS band",
            ],
            f"array({', '.join(map(_curve_point_sql, folds))}) AS points",
        )
        points = bands.selectExpr("plant_id", "candidate", "inline(points)").where(
            "n_rows > 0"
        )
        points = task_lookup.attach(points, TASK_KEYS, "left_semi")
        curves = summarize(
            points,
            TASK_KEYS,
            "sort_array(collect_list(struct(radiation, generation))) AS points",
        )
        model_exprs = PiecewiseLinearCurve.as_columns(
            radiation="points.radiation", generation="points.generation"
        )
        return conform_to_schema(
            curves.selectExpr(*TASK_KEYS, *model_exprs), FITTED_SCHEMA
        )
