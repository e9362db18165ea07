"""Custom feature engineering steps, implemented as ``pyspark.ml.Pipeline`` stages.

They can be combined with any Spark ML stage, and the resulting pipeline can be passed to `TrainingData.build`.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame

from sunfleet.columns import IMPUTED_MEASURES
from sunfleet.errors import NotFittedError
from sunfleet.functions.statistics import population_variance, clamped_mean
from sunfleet.operators.features import IMPUTATION_EXPRS, MEAN_AGGREGATES
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, with_columns


class RowStep(Transformer):
    """Stateless transformer that adds or replaces columns, given a mapping of names to SQL expressions."""

    def __init__(self, columns: Mapping[str, str]):
        super().__init__()
        self.columns = columns

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_columns(dataset, self.columns)


class FittedPlantStep(Model):
    """A fitted `PlantStep` with its `learned` statistics, which are null for plants without training rows."""

    def __init__(self, learned: Lookup, columns: Mapping[str, str]):
        super().__init__()
        self.learned = learned
        self.columns = columns

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stat_columns = [
            name for name in self.learned.table.columns if name != "plant_id"
        ]
        return with_columns(
            self.learned.attach(dataset, ["plant_id"], "left"), self.columns
        ).drop(*stat_columns)


class PlantStep(Estimator):
    """Estimator that computes per-plant statistics from the training rows (``split_name = 'train'``).

    `learn` maps statistic names to SQL aggregates. `columns` maps output column names to SQL expressions, which can
    reference both those statistics and the input columns.
    """

    def __init__(self, learn: Mapping[str, str], columns: Mapping[str, str]):
        super().__init__()
        self.learn = learn
        self.columns = columns

    def _fit(self, dataset: DataFrame) -> FittedPlantStep:
        agg_exprs = (f"{aggregate} AS {name}" for name, aggregate in self.learn.items())
        plant_stats = summarize(
            dataset.where("split_name = 'train'"), ["plant_id"], *agg_exprs
        )
        return FittedPlantStep(Lookup.of(plant_stats), self.columns)

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotFittedError(
            f"fit the step that learns {', '.join(self.learn)} before applying it"
        )


def training_mean_imputer() -> PlantStep:
    """Impute missing temperature and humidity without leakage from test rows; `n_filled` counts imputations per row."""
    n_filled_expr = " + ".join(
        f"int({name} IS NULL AND {name}_mean IS NOT NULL)" for name in IMPUTED_MEASURES
    )
    return PlantStep(
        learn=MEAN_AGGREGATES, columns={**IMPUTATION_EXPRS, "n_filled": n_filled_expr}
    )


def standardizer(measure: str) -> PlantStep:
    """Add the z-score as ``<measure>_z``. It is null where the training values are constant."""
    return PlantStep(
        learn={
            f"{measure}_center": clamped_mean(measure),
            f"{measure}_spread": f"sqrt({population_variance(measure)})",
        },
        columns={
            f"{measure}_z": f"try_divide({measure} - {measure}_center, {measure}_spread)"
        },
    )
