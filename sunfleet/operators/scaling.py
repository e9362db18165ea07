"""Min-max scaling with a scaler per plant.

A scaler is a row of `plant_id` and `ranges`, which lists each feature's `lo`, `hi` and `mean` on the training rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunfleet.columns import FEATURES, MONTH_FLAGS
from sunfleet.functions.statistics import clamped_mean
from sunfleet.operators.features import numeric_features
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, with_columns


def _feature_range_sql(feature: str) -> str:
    if feature in MONTH_FLAGS:
        month_fraction = f"count_if(month = {MONTH_FLAGS[feature]}) / count(*)"
        lo = f"floor({month_fraction})"
        hi = f"ceil({month_fraction})"
        mean = month_fraction
    else:
        lo = f"min({feature})"
        hi = f"max({feature})"
        mean = clamped_mean(feature)
    return f"struct('{feature}' AS feature, double({lo}) AS lo, double({hi}) AS hi, double({mean}) AS mean)"


def fit_scalers(train_df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit a scaler per plant, recording the training row count (`n_train`) and latest timestamp (`train_end_ts`).

    `train_df` must hold the features in compact form. An all-null feature has null statistics.
    """
    ranges_expr = f"array({', '.join(map(_feature_range_sql, features))}) AS ranges"
    return summarize(
        train_df,
        ["plant_id"],
        ranges_expr,
        "count(*) AS n_train",
        "max(ts) AS train_end_ts",
    )


def scaler_stat_sql(feature: str, stat: str) -> str:
    """Build SQL to look up a feature's lo, hi or mean in a scaler, regardless of feature order."""
    return f"get(filter(ranges, range -> range.feature = '{feature}'), 0).{stat}"


def _apply_scalers(
    df: DataFrame, scalers: Lookup, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Scale `features` with each plant's scaler, and include `extra_columns` from the scaler."""
    bound_exprs = []
    for name in features:
        lo = scaler_stat_sql(name, "lo")
        hi = scaler_stat_sql(name, "hi")
        bound_exprs += [
            f"{lo} AS {name}_lo",
            f"coalesce(nullif({hi} - {lo}, 0), 1) AS {name}_span",
        ]
    joined_df = scalers.select(
        "plant_id", "true AS has_scaler", *bound_exprs, *extra_columns
    ).attach(df, ["plant_id"], "left")
    validated_df = joined_df.where(
        "coalesce(has_scaler, raise_error('no scaler was fitted for plant ' || plant_id))"
    )
    return with_columns(
        validated_df,
        {name: f"try_divide({name} - {name}_lo, {name}_span)" for name in features},
    )


def scale(
    df: DataFrame, scalers: Lookup, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Scale each feature x to ``(x - lo) / (hi - lo)``, or ``x - lo`` if ``hi == lo``, without clipping.

    The job fails if a row's plant has no scaler.
    """
    return _apply_scalers(df, scalers, features).selectExpr(*df.columns)


def scale_compact(
    train_df: DataFrame, scalers: Lookup, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Scale the compact-form rows that the scalers were fitted on. `month` is set to 0 if no flag scales to 1."""
    varying_months_mask = " + ".join(
        f"if({scaler_stat_sql(flag, 'lo')} < {scaler_stat_sql(flag, 'hi')}, {2**month}, 0)"
        for flag, month in MONTH_FLAGS.items()
    )
    scaled_df = _apply_scalers(
        train_df,
        scalers,
        numeric_features(features),
        f"{varying_months_mask} AS varying_months",
    )
    return with_columns(
        scaled_df, {"month": "month * getbit(varying_months, month)"}
    ).selectExpr(*train_df.columns)


def range_drift(
    df: DataFrame, scalers: Lookup, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count unscaled values outside the training range per plant and feature, skipping plants without a scaler."""
    bound_exprs = (
        f"{scaler_stat_sql(name, bound)} AS {name}_{bound}"
        for name in features
        for bound in ("lo", "hi")
    )
    count_exprs = ", ".join(
        f"""struct('{name}' AS feature, count({name}) AS n_values, count_if({name} < {name}_lo) AS n_below,
            count_if({name} > {name}_hi) AS n_above)"""
        for name in features
    )
    joined_df = scalers.select("plant_id", *bound_exprs).attach(df, ["plant_id"])
    return (
        summarize(joined_df, ["plant_id"], f"array({count_exprs}) AS counts")
        .selectExpr("plant_id", "inline(counts)")
        .selectExpr("*", "try_divide(n_below + n_above, n_values) AS outside_share")
    )
