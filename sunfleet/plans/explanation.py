"""Explanation job: compute each feature group's contribution, in MWh, to every tree or forest prediction.

Publishes ``effects`` and the ``unserved`` requests as CSV in ``explanation`` under the output directory.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import FEATURES, MODEL_KEY, MONTH_FLAGS, WEATHER_FEATURES
from sunfleet.models.model import AnyModel, TreeModel
from sunfleet.models.shapley import shapley_values
from sunfleet.models.store import load_artifacts
from sunfleet.operators.relational import summarize
from sunfleet.plans.prediction import PredictionRun, asking_for, start_prediction
from sunfleet.session import run_concurrently
from sunfleet.sinks.reports import publishing
from sunfleet.sources.history import read_requests
from sunfleet.workspace import materialize

JOB = "explanation"
EFFECT_GROUPS: Mapping[str, Sequence[str]] = {
    **{name: [name] for name in WEATHER_FEATURES},
    "month": list(MONTH_FLAGS),
    "hour": ["hour_cos"],
}
# Effects below this magnitude, in MWh, are rounding noise and are reported as 0.
_MIN_EFFECT = 1e-9


def explain(
    run: PredictionRun, groups: Mapping[str, Sequence[str]] = EFFECT_GROUPS
) -> DataFrame:
    """Return each scored request's `predicted`, `base_value`, and a ``<group>_effect`` per group of standard features.

    `other_effect` covers all remaining features, such as plant-specific columns, so the base value and effects always
    sum to the prediction. A request whose model is corrupt or not tree-based gets an `error` instead.
    """
    group_indices = [
        [FEATURES.index(name) for name in features] for features in groups.values()
    ]
    effect_columns = [f"{group}_effect" for group in (*groups, "other")]

    def compute_effects(model: AnyModel, matrix: np.ndarray, rows: pa.Table) -> dict:
        if not isinstance(model, TreeModel):
            raise TypeError("only trees and forests can be explained")
        predicted, (base_value, effects) = model.predict(matrix), shapley_values(
            model, matrix
        )
        other_effects = np.delete(
            effects, [idx for indices in group_indices for idx in indices], axis=0
        )
        group_effects = np.array(
            [
                *(effects[indices].sum(axis=0) for indices in group_indices),
                other_effects.sum(axis=0),
            ]
        )
        group_effects[np.abs(group_effects) < _MIN_EFFECT] = 0
        return {
            "predicted": predicted,
            "base_value": np.full(len(rows), base_value),
        } | dict(zip(effect_columns, group_effects, strict=True))

    output_schema = ", ".join(
        f"{name} double" for name in ("predicted", "base_value", *effect_columns)
    )
    return run.scorer.row_by_row(
        run.rows, ["row_id"], compute_effects, output_schema
    ).selectExpr("row_id", "* EXCEPT (row_id)")


def run_explanation(
    spark: SparkSession,
    input_location: str,
    store_location: str,
    output_dir: str,
    model_name: str | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Read the requests, run `explain`, and publish the effects and a report of requests that could not be explained."""
    requests = asking_for(
        read_requests(spark, input_location, input_format), model_name
    )
    run = start_prediction(requests, load_artifacts(spark, store_location))
    results = materialize(explain(run))
    effects = results.where("error IS NULL").drop("error")
    failed = results.where("error IS NOT NULL")
    unserved = run.unserved().union(
        summarize(failed, MODEL_KEY, "'not_explainable' AS reason", "count(*)")
    )
    with publishing(spark, output_dir, JOB) as reports:
        run_concurrently(
            spark,
            lambda: reports.write(effects, "effects"),
            lambda: reports.write(unserved, "unserved"),
        )
    return effects
