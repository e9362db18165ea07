"""Detect clock offsets between a plant and its station, which silently misalign the hourly join."""

from pyspark.sql import DataFrame

from sunfleet.columns import PHYSICAL_LIMITS
from sunfleet.functions.statistics import population_variance, clamped_mean
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize

# The sub-hour offset is preserved, so each day_start covers at most 24 distinct timestamps.
_DAY_START = "ts - hour(ts) * INTERVAL 1 HOUR"


def _hourly_mean(df: DataFrame, key: str, measure: str) -> DataFrame:
    out_of_range = " OR ".join(
        limit.crossed for limit in PHYSICAL_LIMITS if limit.measure == measure
    )
    valid_df = df.where(f"ts IS NOT NULL AND NOT ({out_of_range})")
    return summarize(valid_df, [key, "ts"], f"{clamped_mean(measure)} AS {measure}")


def _radiation_by_day(hourly_df: DataFrame, max_shift: int) -> DataFrame:
    """Collect radiation per station and day into the array `around`, including `max_shift` hours on either side."""
    day_offsets = f"sequence(int(floor((hour(ts) - {max_shift}) / 24)), int(floor((hour(ts) + {max_shift}) / 24)))"
    daily_df = summarize(
        hourly_df.selectExpr("*", f"explode({day_offsets}) AS days_later"),
        [
            "station_id",
            f"{_DAY_START} + 24 * days_later * INTERVAL 1 HOUR AS day_start",
        ],
        "map_from_entries(collect_list(struct(hour(ts) - 24 * days_later, radiation))) AS by_hour",
    )
    around_expr = f"transform(sequence({-max_shift}, {23 + max_shift}), place -> try_element_at(by_hour, place)) AS around"
    return daily_df.selectExpr("station_id", "day_start", around_expr)


def scan_clock_offsets(
    solar: DataFrame, readings: DataFrame, assignments: Lookup, max_shift: int = 6
) -> DataFrame:
    """Cross-correlate each plant's generation with its station's radiation `shift_hours` later.

    `is_best` marks the highest correlation. Ties are broken by the smallest absolute shift, then by the lower shift.
    """
    shifts_expr = f"explode(sequence({-max_shift}, {max_shift})) AS shift_hours"
    plant_stations = assignments.select("plant_id", "station_id")
    generation_df = plant_stations.attach(
        _hourly_mean(solar, "plant_id", "generation"), ["plant_id"]
    )
    assigned_readings_df = plant_stations.select("station_id").attach(
        readings, ["station_id"], "left_semi"
    )
    radiation_df = _radiation_by_day(
        _hourly_mean(assigned_readings_df, "station_id", "radiation"), max_shift
    )
    # Force a sort-merge join. Spark would otherwise size the radiation side from its compressed files and broadcast it.
    pairs_df = (
        generation_df.selectExpr("*", f"{_DAY_START} AS day_start")
        .join(radiation_df.hint("merge"), ["station_id", "day_start"])
        .selectExpr(
            "*",
            f"posexplode(slice(around, hour(ts) + 1, {2 * max_shift + 1})) AS (place, radiation)",
        )
        .where("radiation IS NOT NULL")
    )
    stddev_product = f"sqrt({population_variance('generation')}) * sqrt({population_variance('radiation')})"
    correlations_df = summarize(
        pairs_df,
        ["plant_id", f"place - {max_shift} AS shift_hours"],
        "count(*) AS n_pairs",
        f"try_divide(covar_pop(generation, radiation), {stddev_product}) AS correlation",
    )
    rank_window = "PARTITION BY plant_id ORDER BY round(correlation, 9) DESC NULLS LAST, abs(shift_hours), shift_hours"
    return (
        plant_stations.table.selectExpr("plant_id", shifts_expr)
        .join(correlations_df, ["plant_id", "shift_hours"], "left")
        .selectExpr(
            "plant_id",
            "shift_hours",
            "coalesce(n_pairs, 0) AS n_pairs",
            "correlation",
            f"correlation IS NOT NULL AND row_number() OVER ({rank_window}) = 1 AS is_best",
        )
    )
