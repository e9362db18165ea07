"""Preparation of training data from the fleet's history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from sunfleet.columns import FEATURES, MODEL_MEASURES, UNUSED_VALUE_COLUMNS
from sunfleet.functions import sql_literal_list
from sunfleet.models.further import (
    EXTRA_SLOT_PREFIX,
    fit_plant_features,
    with_plant_feature_values,
)
from sunfleet.operators.features import (
    compact_columns,
    impute_weather,
    weather_means,
    with_calendar_features,
    with_month_flags,
)
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import with_columns
from sunfleet.operators.scaling import fit_scalers, scale, scale_compact
from sunfleet.operators.splits import TimeSplit, filter_usable_rows
from sunfleet.workspace import materialize

if TYPE_CHECKING:
    from pyspark.ml import Estimator

HISTORY_COLUMNS = ("row_id", "plant_id", "ts", *MODEL_MEASURES)


def materialize_history(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the history rows and columns that models need, for jobs that scan them repeatedly."""
    return materialize(
        history.where("radiation IS NOT NULL").selectExpr(*HISTORY_COLUMNS, *extra_cols)
    )


def clean_and_split(
    history: DataFrame, split: TimeSplit, min_rows: int = 0
) -> tuple[DataFrame, Lookup]:
    """Return the usable rows with compact features and `segment`, and a lookup of each plant's `n_rows` and `n_train`.

    Plants with fewer than `min_rows` rows are dropped. Split boundaries and weather means are added in a single join.
    """
    optional_cols = (
        name for name in (*UNUSED_VALUE_COLUMNS, "further") if name in history.columns
    )
    rows = filter_usable_rows(history).selectExpr(*HISTORY_COLUMNS, *optional_cols)
    plants = Lookup.of(
        split.cuts(rows, min_rows).join(weather_means(history), "plant_id")
    )
    return with_calendar_features(
        impute_weather(split.assign(rows, plants))
    ), plants.select("plant_id", "n_rows", "n_train")


@dataclass(frozen=True)
class TrainingData:
    """Cleaned and split rows, with per-plant row counts and scalers. No plant has more than `largest` training rows.

    `rows` holds the features unscaled and in compact form; scaling is applied at the point of use. If there are any
    plant-specific features, the rows also hold `own_values`, the scalers hold `own_features`, and `own_widths` lists
    the distinct per-plant counts of those features.
    """

    rows: DataFrame
    plants: Lookup
    scalers: Lookup
    split: TimeSplit
    features: Sequence[str]
    largest: int
    own_widths: Sequence[int] = ()

    @classmethod
    def build(
        cls,
        history: DataFrame,
        split: TimeSplit = TimeSplit(),
        min_rows: int = 0,
        steps: Estimator | None = None,
        features: Sequence[str] = FEATURES,
    ) -> TrainingData:
        """Build training data for the plants with at least `min_rows` usable rows and training rows for every fold.

        `steps` is fitted and applied before scaling, and may add columns referenced by `features`. If the history
        has extra columns in `further`, they are used as plant-specific features.
        """
        rows, plants = clean_and_split(history, split, max(min_rows, split.min_rows))
        if steps:
            rows = steps.fit(rows).transform(rows)
        extra_features = None
        columns = [
            "row_id",
            "plant_id",
            "ts",
            "segment",
            "generation",
            *compact_columns(features),
        ]
        if (
            "further" in rows.columns
            and (
                fitted := fit_plant_features(rows.where(f"NOT {split.is_test}"))
            ).n_rows
        ):
            extra_features = fitted
            rows = with_plant_feature_values(rows, fitted)
            columns = [*columns, "own_values"]
        rows = rows.selectExpr(*columns)
        if steps or extra_features or not plants.is_small:
            # Materialize so that later passes do not recompute the steps or the shuffle join with the plants.
            rows = materialize(rows)
        scalers = fit_scalers(rows.where(f"NOT {split.is_test}"), features)
        agg_exprs = []
        if extra_features:
            merge_exprs = {
                "ranges": "ranges || coalesce(own_ranges, array())",
                "own_features": "nvl(own_features, array())",
            }
            scalers = with_columns(
                scalers.join(extra_features.hinted, "plant_id", "left"), merge_exprs
            ).drop("own_ranges")
            agg_exprs = ["collect_set(size(own_features)) AS widths"]
        scalers, stats = Lookup.measured(
            scalers, "coalesce(max(n_train), 0) AS largest", *agg_exprs
        )
        return cls(
            rows,
            plants,
            scalers,
            split,
            features,
            stats["largest"],
            sorted(stats.get("widths", ())),
        )

    @property
    def plant_features(self) -> str:
        """SQL expression over the scalers for each plant's full `features` array, including plant-specific ones."""
        return f"array({sql_literal_list(self.features)}){' || own_features' if self.own_widths else ''} AS features"

    def for_store(
        self, scalers: DataFrame, models: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the scalers and models in storage format, with each model joined to its `features` and `ranges`."""
        return scalers, self.scalers.select(
            "plant_id", "ranges", self.plant_features
        ).attach(models, ["plant_id"])

    def in_columns(self) -> list[TrainingData]:
        """Group plants by feature count and expand `own_values`, for fits that need one column per feature."""
        if not self.own_widths:
            return [self]
        groups = []
        active_scalers = self.scalers.within(self.plants, ["plant_id"])
        for width in sorted(
            active_scalers.table.selectExpr("collect_set(size(own_features))").first()[
                0
            ]
        ):
            slots = {
                f"{EXTRA_SLOT_PREFIX}{slot}": f"own_values[{slot}]"
                for slot in range(width)
            }
            features = [*self.features, *slots]
            group_scalers = active_scalers.where(f"size(own_features) = {width}")
            rename_expr = (
                "(feature, own) -> struct(feature AS feature, own.lo, own.hi, own.mean)"
            )
            scalers = group_scalers.select(
                "plant_id",
                f"zip_with(array({sql_literal_list(features)}), ranges, {rename_expr}) AS ranges",
            )
            group = self.only(group_scalers)
            rows = with_columns(
                group.rows.where(f"size(own_values) = {width}"), slots
            ).drop("own_values")
            groups.append(
                replace(
                    group, rows=rows, scalers=scalers, features=features, own_widths=()
                )
            )
        return groups

    def only(self, plants: Lookup) -> TrainingData:
        """Return the data filtered to the given plants."""
        rows = plants.select("plant_id").attach(self.rows, ["plant_id"], "left_semi")
        return replace(self, rows=rows, plants=self.plants.within(plants, ["plant_id"]))

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.where(f"NOT {self.split.is_test}")

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.where(self.split.is_test)

    def scaled(self) -> DataFrame:
        """Return all rows with `split_name` and a scaled column for every feature."""
        return scale(
            with_month_flags(self.rows), self.scalers, self.features
        ).selectExpr("*", self.split.split_name)

    def scaled_training_rows(self) -> DataFrame:
        """Return the scaled training rows in compact form, for aggregation-based fits."""
        return scale_compact(self.training_rows, self.scalers, self.features)
