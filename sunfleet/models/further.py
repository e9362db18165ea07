"""Plant-specific features derived from extra input columns.

Input rows store the extra columns in the `further` map, keyed by column name. For training, each plant lists its
features in `own_features`, and its rows store the values in an `own_values` array of the same length. This keeps one
plant's columns from widening the rows or feature matrices of other plants.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunfleet.columns import COLUMN_PREFIX, UNUSED_VALUE_COLUMNS
from sunfleet.functions import sql_literal_list
from sunfleet.functions.statistics import clamped_mean
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, with_columns

EXTRA_SLOT_PREFIX = "own_slot_"


def with_extra_measures(df: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """Add a `further` map of the non-feature standard measures and `other_columns`, omitting `excluded` names."""
    measures = [
        name
        for name in UNUSED_VALUE_COLUMNS
        if name in df.columns and name not in excluded
    ]
    entries = ", ".join(f"'{name}', {name}" for name in measures)
    map_exprs = [
        f"map_filter(CAST(map({entries}) AS map<string, double>), (title, value) -> value IS NOT NULL)"
    ]
    if "other_columns" in df.columns:
        excluded_keys = sql_literal_list(["", *excluded, *measures])
        map_exprs.append(
            f"map_filter(coalesce(other_columns, map()), (title, _) -> title NOT IN ({excluded_keys}))"
        )
    return with_columns(df, {"further": f"map_concat({', '.join(map_exprs)})"})


def fit_plant_features(train_df: DataFrame) -> Lookup:
    """Return each plant's `own_features` (extra columns with a non-null training value) and their `own_ranges`."""
    values_df = train_df.selectExpr(
        "plant_id", "explode(further) AS (title, value)"
    ).where("value IS NOT NULL")
    agg_exprs = (
        "min(value) AS lo",
        "max(value) AS hi",
        f"{clamped_mean('value')} AS mean",
    )
    stats = summarize(
        values_df, ["plant_id", f"'{COLUMN_PREFIX}' || title AS feature"], *agg_exprs
    )
    ranges = summarize(
        stats,
        ["plant_id"],
        "sort_array(collect_list(struct(feature, lo, hi, mean))) AS own_ranges",
    )
    return Lookup.of(ranges.selectExpr("*", "own_ranges.feature AS own_features"))


def with_plant_feature_values(df: DataFrame, plant_features: Lookup) -> DataFrame:
    """Add an `own_values` array to each row, in its plant's feature order. Missing values are null."""
    names_expr = (
        f"transform(own_features, name -> substr(name, {len(COLUMN_PREFIX) + 1}))"
    )
    feature_keys = plant_features.select(
        "plant_id",
        f"map_from_arrays({names_expr}, array_repeat(true, size(own_features))) AS wanted",
    )
    # map_zip_with puts the first map's keys first, in order, and runs in linear time, unlike one lookup per key.
    values_expr = "slice(map_values(map_zip_with(wanted, further, (title, _, value) -> value)), 1, size(wanted))"
    return with_columns(
        feature_keys.attach(df, ["plant_id"], "left"),
        {"own_values": f"coalesce({values_expr}, array())"},
    )


def resolve_slot_names(models: DataFrame, scalers: Lookup) -> DataFrame:
    """Replace the numbered slot placeholders in fitted models with each plant's feature names."""
    slot_name_expr = (
        f"own_features[int(substr(item.feature, {len(EXTRA_SLOT_PREFIX) + 1}))]"
    )
    feature_expr = f"if(startswith(item.feature, '{EXTRA_SLOT_PREFIX}'), {slot_name_expr}, item.feature) AS feature"

    def build_rename_expr(column: str) -> str:
        field_names = models.schema[column].dataType.elementType.names
        fields = ", ".join(
            feature_expr if name == "feature" else f"item.{name} AS {name}"
            for name in field_names
        )
        return f"transform({column}, item -> struct({fields}))"

    rename_exprs = {
        column: build_rename_expr(column)
        for column in ("nodes", "linear")
        if column in models.columns
    }
    joined_df = scalers.select("plant_id", "own_features").attach(models, ["plant_id"])
    return with_columns(joined_df, rename_exprs).drop("own_features")
