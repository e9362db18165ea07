"""Model family for gradient-boosted trees (Friedman, 2001)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from sunfleet.functions.statistics import clamped_mean
from sunfleet.models.cart import RankEncodedFeatures, grow_trees
from sunfleet.models.data import TrainingData
from sunfleet.models.family import (
    MAX_ROWS_IN_TASK,
    TASK_KEYS,
    InTaskFamily,
    Params,
    Sample,
)
from sunfleet.models.level_wise import grow_nodes, pack_trees
from sunfleet.models.model import TreeModel
from sunfleet.models.scoring import Scorer, build_scorer
from sunfleet.operators.features import compact_columns
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, union_all
from sunfleet.workspace import materialize


class GradientBoosting(InTaskFamily):
    """Starts from the mean and adds `n_trees` trees, each fitted to the current residuals and scaled by `learning_rate`.

    The sum is stored as a mean: each node holds ``baseline + n_trees · learning_rate · residual``. This lets boosted
    models be scored, stored and explained exactly like forests.
    """

    name = "gradient_boosting"

    def __init__(
        self,
        depths: Sequence[int] = (3,),
        n_trees: int = 30,
        learning_rate: float = 0.1,
        max_rows_in_task: int = MAX_ROWS_IN_TASK,
    ):
        self.n_trees = n_trees
        self.learning_rate = learning_rate
        self.max_rows_in_task = max_rows_in_task
        fixed_params = {"n_trees": n_trees, "learning_rate": learning_rate}
        self.grid = [{"max_depth": depth, **fixed_params} for depth in sorted(depths)]

    def fit_sample(self, sample: Sample, params: Params) -> TreeModel:
        features = RankEncodedFeatures(sample.matrix)
        trees = []
        baseline = np.clip(sample.label.mean(), sample.label.min(), sample.label.max())
        residual = sample.label - baseline
        for tree_idx in range(self.n_trees):
            tree = grow_trees(
                features,
                residual,
                np.ones((1, len(residual))),
                params["max_depth"],
                tree_idx,
            )
            residual = (
                residual
                - self.learning_rate
                * next(tree.values_at(features.matrix, [np.inf]))[0]
            )
            trees.append(
                tree._replace(
                    value=baseline + self.n_trees * self.learning_rate * tree.value
                )
            )
        return TreeModel(trees)

    def fit_large(self, data: TrainingData, tasks: DataFrame) -> DataFrame:
        task_lookup, stats = Lookup.measured(
            tasks.selectExpr(*TASK_KEYS), "collect_set(candidate) AS candidates"
        )
        rows = task_lookup.attach(data.scaled_training_rows(), ["plant_id"]).where(
            "segment <= fold_no"
        )
        return union_all(
            self._boost(
                rows.where(f"candidate = {candidate}"),
                data,
                self.grid[candidate]["max_depth"],
            )
            for candidate in stats["candidates"] or [0]
        )

    def _boost(self, rows: DataFrame, data: TrainingData, max_depth: int) -> DataFrame:
        baselines = Lookup.of(
            summarize(
                rows,
                TASK_KEYS,
                f"{clamped_mean('generation')} AS start",
                "count(*) AS n_rows",
            )
        )
        passthrough_cols = ["row_id", *compact_columns(data.features)]
        rows = baselines.attach(rows, TASK_KEYS).selectExpr(
            *TASK_KEYS, *passthrough_cols, "generation - start AS label"
        )
        trees = []
        for tree_idx in range(self.n_trees):
            rows = materialize(rows)
            samples = rows.selectExpr("*", f"{tree_idx} AS tree", "1 AS weight")
            trees.append(
                materialize(
                    grow_nodes(
                        samples,
                        [*TASK_KEYS, "tree"],
                        data.features,
                        data.largest,
                        max_depth,
                    )
                )
            )
            models = pack_trees(trees[-1], TASK_KEYS)
            scorer = Scorer(
                models,
                scalers=None,
                on=TASK_KEYS,
                sizes=baselines,
                features=data.features,
            )
            scored = scorer.predict(rows, *passthrough_cols, "label")
            rows = scored.selectExpr(
                *TASK_KEYS,
                *passthrough_cols,
                f"label - {self.learning_rate}D * predicted AS label",
            )
        nodes = baselines.attach(union_all(trees), TASK_KEYS).selectExpr(
            "* EXCEPT (node_value)",
            f"start + {self.n_trees * self.learning_rate}D * node_value AS node_value",
        )
        return pack_trees(nodes, TASK_KEYS)


def learning_curves(data: TrainingData, models: DataFrame) -> DataFrame:
    """Return each plant's training and test RMSE after each boosting round. `round_no` 0 is the baseline."""
    last_training_segment = data.split.final_fold

    def compute_staged_errors(model, matrix, batch):
        leaves = model.leaf_values(matrix)
        roots = model.leaf_values(matrix[:, :1], depth=0)
        # The residuals have zero mean, so each tree's root value equals the baseline.
        stages = roots[0] + np.cumsum(
            np.vstack([np.zeros(len(batch)), leaves - roots]), axis=0
        ) / len(leaves)
        sq_errors = (stages - batch["generation"].to_numpy()) ** 2
        is_test = batch["segment"].to_numpy() > last_training_segment
        return {
            "round_no": np.arange(len(stages)),
            "train_error": sq_errors @ ~is_test,
            "test_error": sq_errors @ is_test,
        }

    schema = "round_no int, train_error double, test_error double"
    errors = build_scorer(data, models).apply(
        data.rows, ["row_id", "segment", "generation"], compute_staged_errors, schema
    )
    return summarize(
        data.plants.attach(errors, ["plant_id"]),
        ["plant_id", "round_no", "n_train", "n_rows - n_train AS n_test"],
        "sqrt(sum(train_error) / n_train) AS train_rmse",
        "sqrt(sum(test_error) / (n_rows - n_train)) AS test_rmse",
    )
