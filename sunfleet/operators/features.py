"""Build model features from hourly rows."""

import math
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame

from sunfleet.columns import FEATURES, IMPUTED_MEASURES, MONTH_FLAGS
from sunfleet.functions.statistics import clamped_mean
from sunfleet.functions.times import encode_cyclical_hour
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, with_columns

CALENDAR_EXPRS: Mapping[str, str] = {
    "month": "month(ts)",
    "hour_cos": encode_cyclical_hour("ts", math.cos),
}

# Features beyond the standard 16, as SQL expressions over a cleaned row. They must match in training and serving.
ExtraFeatures = Mapping[str, str]
NO_EXTRA_FEATURES: ExtraFeatures = MappingProxyType({})
HOUR_SINE: ExtraFeatures = {"hour_sin": encode_cyclical_hour("ts", math.sin)}

MEAN_AGGREGATES: Mapping[str, str] = {
    f"{name}_mean": clamped_mean(name) for name in IMPUTED_MEASURES
}
IMPUTATION_EXPRS: Mapping[str, str] = {
    name: f"coalesce({name}, {name}_mean)" for name in IMPUTED_MEASURES
}


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add `month` and `hour_cos`."""
    return with_columns(df, CALENDAR_EXPRS)


def with_month_flags(df: DataFrame) -> DataFrame:
    """One-hot encode `month` as twelve flags, regardless of which months occur in the data."""
    return with_columns(
        df, {flag: f"int(month = {month})" for flag, month in MONTH_FLAGS.items()}
    )


def numeric_features(features: Sequence[str]) -> list[str]:
    """Return the features that are not month flags."""
    return [name for name in features if name not in MONTH_FLAGS]


def compact_columns(features: Sequence[str]) -> list[str]:
    """Return the feature columns in the compact form used for shuffles, where `month` replaces the twelve flags."""
    return [*numeric_features(features), "month"]


def weather_means(df: DataFrame, keys: Sequence[str] = ("plant_id",)) -> DataFrame:
    """Compute the per-key weather means used for imputation, over rows with non-null radiation."""
    mean_exprs = (f"{expr} AS {name}" for name, expr in MEAN_AGGREGATES.items())
    return summarize(df.where("radiation IS NOT NULL"), keys, *mean_exprs)


def impute_weather(df: DataFrame) -> DataFrame:
    """Fill null temperature and humidity from their `*_mean` columns, then drop those columns."""
    return with_columns(df, IMPUTATION_EXPRS).drop(*MEAN_AGGREGATES)


def impute_with_group_means(
    df: DataFrame, keys: Sequence[str] = ("plant_id",)
) -> DataFrame:
    """Drop rows with null radiation, and impute other weather measures with per-key means of the remaining rows."""
    return impute_weather(
        Lookup.of(weather_means(df, keys)).attach(
            df.where("radiation IS NOT NULL"), keys
        )
    )


def clean_history(history: DataFrame) -> DataFrame:
    """Return the keys, label and 16 features for each row with non-null radiation."""
    cleaned_df = with_month_flags(
        with_calendar_features(impute_with_group_means(history))
    )
    return cleaned_df.selectExpr("row_id", "plant_id", "ts", "generation", *FEATURES)
