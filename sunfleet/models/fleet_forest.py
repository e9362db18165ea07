"""A fleet-wide random forest that also covers plants with too little history for their own model.

Generation is normalized by each plant's training peak so that plants of all sizes can share the trees. The forest is
fitted once on all training rows, using quantile-based split thresholds. Spark ML caches on the order of a hundred
bytes per row and scans them at every tree level, so fleets too large to cache use histogram-based training instead.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, struct

from sunfleet import storage
from sunfleet.columns import FEATURES
from sunfleet.models.data import TrainingData
from sunfleet.models.forests import SEED
from sunfleet.models.histogram_forest import N_BINS, grow_histogram_forest
from sunfleet.models.model import MODEL_SCHEMA, TreeModel, load_model
from sunfleet.operators.features import compact_columns, with_month_flags
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import conform_to_schema, summarize
from sunfleet.operators.scaling import scale
from sunfleet.session import run_concurrently, ship_package

MAX_CACHED_ROWS = 2_000_000

_ROWS_PER_PARTITION = 100_000


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        df.fillna(0, list(FEATURES))
    )


def _with_prediction(
    df: DataFrame, forest: RandomForestRegressionModel | TreeModel
) -> DataFrame:
    if not isinstance(forest, TreeModel):
        return forest.transform(_assemble_features(df))

    @arrow_udf("double")
    def predict_batch(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.predict(
                np.array(
                    [values.to_numpy() for values in features.flatten()], np.float64
                )
            )
        )

    ship_package(df.sparkSession)
    return df.fillna(0, list(FEATURES)).withColumn(
        "prediction", predict_batch(struct(*FEATURES))
    )


@dataclass(frozen=True)
class FleetForest:
    """A forest with the scaler, `n_train` and `peak` of each plant it covers. `forest` is None if there are none."""

    forest: RandomForestRegressionModel | TreeModel | None
    plants: Lookup

    @classmethod
    def fit(
        cls,
        data: TrainingData,
        n_trees: int = 20,
        max_depth: int = 10,
        seed: int = SEED,
        max_cached_rows: int = MAX_CACHED_ROWS,
    ) -> FleetForest:
        """Fit on the training rows of all plants with a positive peak, using histograms above `max_cached_rows`."""
        peaks = summarize(
            data.training_rows, ["plant_id"], "max(generation) AS peak"
        ).where("peak > 0")
        plants, stats = Lookup.measured(
            data.scalers.table.join(peaks, "plant_id"), "sum(n_train) AS n_train"
        )
        if not plants.n_rows:
            return cls(None, plants)
        scaled_df = plants.select("plant_id", "peak").attach(
            data.scaled_training_rows(), ["plant_id"]
        )
        if stats["n_train"] > max_cached_rows:
            labeled_df = scaled_df.selectExpr(
                "*", "generation / peak AS label", "xxhash64(plant_id, row_id) AS draw"
            )
            return cls(
                grow_histogram_forest(labeled_df, FEATURES, n_trees, max_depth, seed),
                plants,
            )
        # Spark ML bootstraps by row position, so partition and sort deterministically to make runs reproducible.
        row_key = ("plant_id", "row_id")
        n_partitions = math.ceil(stats["n_train"] / _ROWS_PER_PARTITION)
        train_df = (
            scaled_df.selectExpr(
                *row_key, *compact_columns(FEATURES), "generation / peak AS label"
            )
            .repartition(n_partitions, *row_key)
            .sortWithinPartitions(*row_key)
        )
        regressor = RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=max_depth,
            maxBins=N_BINS,
            featureSubsetStrategy="all",
            seed=seed,
        )
        return cls(
            regressor.fit(_assemble_features(with_month_flags(train_df))), plants
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return the rows of covered plants with `predicted` generation. Expects unscaled features in compact form."""
        covered_df = self.plants.select("plant_id", "peak").attach(df, ["plant_id"])
        if self.forest is None:
            return covered_df.selectExpr(*df.columns, "double(NULL) AS predicted")
        normalized_predictions = _with_prediction(
            scale(with_month_flags(covered_df), self.plants), self.forest
        )
        return normalized_predictions.selectExpr(
            *df.columns, "prediction * peak AS predicted"
        )

    def save(self, path: str) -> None:
        plants, spark, writes = (
            self.plants.table.drop("trees_folder"),
            self.plants.table.sparkSession,
            [],
        )
        if isinstance(self.forest, TreeModel):
            # Record a unique trees folder in the plants table so a stale forest at this path is never loaded.
            folder = f"trees-{uuid.uuid4().hex}"
            spark.createDataFrame(
                pa.table(self.forest.to_columns(FEATURES))
            ).write.parquet(f"{path}/{folder}")
            plants = plants.withColumn("trees_folder", lit(folder))
        elif self.forest:
            writes.append(
                lambda: self.forest.write().overwrite().save(f"{path}/forest")
            )
        run_concurrently(
            spark,
            lambda: plants.write.mode("overwrite").parquet(f"{path}/plants"),
            *writes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FleetForest:
        plants = Lookup.of(
            spark.read.parquet(storage.require_path(spark, f"{path}/plants"))
        )
        if "trees_folder" in plants.table.columns:
            trees = spark.read.parquet(f"{path}/{plants.table.first().trees_folder}")
            return cls(
                load_model(conform_to_schema(trees, MODEL_SCHEMA).toArrow(), FEATURES),
                plants,
            )
        return cls(
            (
                RandomForestRegressionModel.load(f"{path}/forest")
                if plants.n_rows
                else None
            ),
            plants,
        )
