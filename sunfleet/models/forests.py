"""The two standard model families: a regression tree and a random forest per plant."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from sunfleet.columns import FOREST_MODEL, TREE_MODEL, WEATHER_FEATURES
from sunfleet.models.cart import MAX_DEPTH, grow_forest
from sunfleet.models.data import TrainingData
from sunfleet.models.family import (
    HOUR_HASH,
    MAX_ROWS_IN_TASK,
    TASK_KEYS,
    InTaskFamily,
    Params,
    Sample,
    list_plant_folds,
)
from sunfleet.models.level_wise import (
    bin_features,
    grow_nodes,
    node_depth_sql,
    pack_trees,
)
from sunfleet.models.model import TreeModel, mean_of_trees
from sunfleet.models.scoring import Scorer
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.session import ship_package, get_compute_partition_count
from sunfleet.workspace import materialize

# Default hyperparameter grid and random seed.
DEPTHS = (5, 7, 10, 12, 15, 20)
FOREST_SIZES = (1, 2, 5, 10, 15, 20)
SEED = 42

_POISSON_STEPS = np.cumsum(
    [math.exp(-1) / math.factorial(count) for count in range(12)]
)


def bootstrap_weights(hour_hash: np.ndarray, n_trees: int, seed: int) -> np.ndarray:
    """Compute Poisson bootstrap weights (Oza and Russell, 2001) per tree and row, using multiplicative hashing."""
    multipliers = np.random.PCG64(seed).random_raw(n_trees) | np.uint64(1)
    uniform = multipliers[:, None] * hour_hash.view(np.uint64) / 2.0**64
    return np.searchsorted(_POISSON_STEPS, uniform).astype(np.int8)


class RandomForest(InTaskFamily):
    """Bagged squared-error regression trees that consider every feature at each split.

    The grid is nested: truncating a deep tree at depth d gives the tree of depth d, and the first n trees of a forest
    are the forest of size n. Grid search therefore fits one forest per fold and derives every candidate from it.

    Plants that are too large for one task get the same exact trees. With `binned`, Spark buckets each plant's weather
    features into 256 quantile bins, which makes thresholds approximate and keeps the shuffled aggregates small. In
    both modes, only nodes with more than `max_rows_in_task` rows are split by distributed aggregation, and the
    subtrees below them are grown within tasks.
    """

    name = FOREST_MODEL

    def __init__(
        self,
        depths: Sequence[int] = DEPTHS,
        sizes: Sequence[int] = FOREST_SIZES,
        seed: int = SEED,
        max_rows_in_task: int = MAX_ROWS_IN_TASK,
        binned: bool = False,
    ):
        if not 1 <= min(depths) <= max(depths) <= MAX_DEPTH or min(sizes) < 1:
            raise ValueError(
                f"depths must be from 1 to {MAX_DEPTH} and sizes at least 1, not {depths} and {sizes}"
            )
        self.depths = sorted(depths)
        self.sizes = sorted(sizes)
        self.seed = seed
        self.max_rows_in_task = 0 if binned else max_rows_in_task
        self.binned = binned
        self.max_subtree_rows = max_rows_in_task
        self.grid = [
            {"max_depth": depth, "n_trees": size}
            for depth in self.depths
            for size in self.sizes
        ]

    def weights(self, hour_hash: np.ndarray, n_trees: int) -> np.ndarray:
        """Return bootstrap sample counts with shape (n_trees, n_rows)."""
        return bootstrap_weights(hour_hash, n_trees, self.seed)

    def fit_sample(self, sample: Sample, params: Params) -> TreeModel:
        weights = self.weights(sample.hour_hash, params["n_trees"])
        return grow_forest(sample.matrix, sample.label, weights, params["max_depth"])

    def predict_grid(self, sample: Sample, matrix: np.ndarray) -> Iterator[np.ndarray]:
        return self._read_grid(self.fit_sample(sample, self.grid[-1]), matrix)

    def _read_grid(
        self, full_forest: TreeModel, matrix: np.ndarray
    ) -> Iterator[np.ndarray]:
        tree_order = np.argsort(
            np.concatenate([part.tree[part.roots] for part in full_forest.parts])
        )
        for part_predictions in zip(
            *(part.values_at(matrix, self.depths) for part in full_forest.parts),
            strict=True,
        ):
            tree_predictions = np.concatenate(part_predictions)[tree_order]
            yield from (mean_of_trees(tree_predictions[:size]) for size in self.sizes)

    def fold_errors(self, data: TrainingData) -> DataFrame:
        """Compute fold errors for plants of any size, fitting and distributing only each fold's largest forest."""

        def compute_grid_errors(
            full_forest: TreeModel, matrix: np.ndarray, batch: pa.Table
        ) -> dict:
            label = batch["generation"].to_numpy()
            is_validation = batch["segment"].to_numpy() > batch["fold_no"].to_numpy()
            squared_errors = (
                np.array(list(self._read_grid(full_forest, matrix))) - label
            ) ** 2
            sums = {
                "fit_error": squared_errors @ ~is_validation,
                "valid_error": squared_errors @ is_validation,
            }
            return {"candidate": np.arange(len(squared_errors))} | sums

        forests = self.fit(
            data,
            list_plant_folds(data).selectExpr(
                "*", f"{len(self.grid) - 1} AS candidate"
            ),
        )
        fold_expr = f"explode(sequence(greatest(segment - 1, 0), {data.split.n_folds - 1})) AS fold_no"
        scorer = Scorer(
            forests,
            data.scalers,
            TASK_KEYS[:2],
            features=data.features,
            rows_per_chunk=MAX_ROWS_IN_TASK,
        )
        errors = scorer.apply(
            data.training_rows.selectExpr("*", fold_expr),
            ["row_id", "segment", "generation"],
            compute_grid_errors,
            "candidate int, fit_error double, valid_error double",
        )
        agg_exprs = "sum(fit_error) AS fit_error", "sum(valid_error) AS valid_error"
        return summarize(errors, TASK_KEYS, *agg_exprs, "min(error) AS error")

    def fit_large(self, data: TrainingData, tasks: DataFrame) -> DataFrame:
        @arrow_udf("array<tinyint>")
        def compute_row_weights(hour_hash: pa.Array) -> pa.Array:
            weights = self.weights(hour_hash.to_numpy(), self.sizes[-1]).T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(weights) + 1, self.sizes[-1]), weights
            )

        ship_package(tasks.sparkSession)
        # Repartition to avoid skew: a large plant's rows tend to be colocated, causing stragglers at every tree level.
        df = data.scaled_training_rows().repartition(
            get_compute_partition_count(tasks.sparkSession), "row_id"
        )
        df = df.withColumn("weights", compute_row_weights(expr(HOUR_HASH)))
        if self.binned:
            df = bin_features(
                df, [name for name in data.features if name in WEATHER_FEATURES]
            )
        df = materialize(df.drop("row_id", "ts"))
        fold_keys = ["plant_id", "fold_no"]
        task_params, stats = Lookup.measured(
            tasks.selectExpr(
                *TASK_KEYS,
                *(f"int({self.params}['{name}']) AS {name}" for name in self.grid[0]),
            ),
            "coalesce(max(max_depth), 1) AS deepest",
        )
        forest_sizes = Lookup.of(
            summarize(task_params.table, fold_keys, "max(n_trees) AS n_trees")
        )
        bootstrap_df = (
            forest_sizes.attach(df, ["plant_id"])
            .where("segment <= fold_no")
            .selectExpr(
                "*",
                "generation AS label",
                "posexplode(slice(weights, 1, n_trees)) AS (tree, weight)",
            )
            .where("weight > 0")
        )
        nodes = grow_nodes(
            bootstrap_df,
            [*fold_keys, "tree"],
            data.features,
            data.largest,
            stats["deepest"],
            self.binned,
            self.max_subtree_rows,
        )
        pruned_nodes = (
            task_params.attach(nodes, fold_keys)
            .where(f"tree < n_trees AND {node_depth_sql('node')} <= max_depth")
            .selectExpr(
                "* EXCEPT (feature)",
                f"if({node_depth_sql('node')} < max_depth, feature, NULL) AS feature",
            )
        )
        return pack_trees(pruned_nodes, TASK_KEYS)


class DecisionTree(RandomForest):
    """A single squared-error regression tree fitted on all rows, without bootstrapping."""

    name = TREE_MODEL

    def __init__(
        self,
        depths: Sequence[int] = DEPTHS,
        max_rows_in_task: int = MAX_ROWS_IN_TASK,
        binned: bool = False,
    ):
        super().__init__(
            depths, sizes=[1], max_rows_in_task=max_rows_in_task, binned=binned
        )

    def weights(self, hour_hash: np.ndarray, n_trees: int) -> np.ndarray:
        return np.ones((n_trees, len(hour_hash)), dtype=np.int8)
