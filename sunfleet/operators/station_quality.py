"""Evaluate candidate stations by the fraction of days on which a sensor's readings are zero or missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunfleet.columns import QUALITY_CHECKED_MEASURES
from sunfleet.functions import exprs, sql_literal_list
from sunfleet.functions.times import epoch_hours, from_epoch_hours
from sunfleet.operators.alignment import STATION_HOUR_KEYS, MatchedHours
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize

MAX_ZERO_RATIO = 0.75
ZERO_TOLERANCE = 1e-6

_CANDIDATE_KEYS = ["plant_id", "station_rank"]


def get_evaluated_measures(
    declared_measures: DataFrame, standard_only: bool
) -> DataFrame:
    """Collect each station's measures to evaluate into `judged`, from the `measure_names` of all its rows."""
    names = declared_measures.selectExpr("station_id", "explode(measure_names) AS name")
    is_evaluated = (
        f"name IN ({sql_literal_list(QUALITY_CHECKED_MEASURES)})"
        if standard_only
        else "name != 'precipitation'"
    )
    return summarize(
        names.where(is_evaluated), ["station_id"], "collect_set(name) AS judged"
    )


def _count_nonzero_days(
    daily_sums: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the first and last day per key, and each measure's number of days with a nonzero sum."""
    return summarize(
        daily_sums,
        keys,
        "min(day) AS first_day",
        "max(day) AS last_day",
        *(f"count_if(abs({name}) >= {ZERO_TOLERANCE}) AS {name}" for name in measures),
    )


def _count_other_nonzero_days(
    candidates: Lookup, matches: MatchedHours, readings: DataFrame
) -> DataFrame:
    """Return a map of nonzero day counts per candidate for `other_measures`, whose names are only known at runtime."""
    hourly_values = summarize(
        readings.selectExpr(
            *STATION_HOUR_KEYS, "explode(other_measures) AS (name, value)"
        ),
        [*STATION_HOUR_KEYS, "name"],
        "sum(value) AS value",
    ).where(f"name NOT IN ({sql_literal_list(QUALITY_CHECKED_MEASURES)})")
    weights = candidates.select(*_CANDIDATE_KEYS, "station_id").attach(
        matches.reading_weights(), _CANDIDATE_KEYS
    )
    keys = [*_CANDIDATE_KEYS, "name"]
    daily_sums = summarize(
        weights.join(hourly_values, STATION_HOUR_KEYS),
        [*keys, "date(ts) AS day"],
        "sum(value * weight) AS value",
    )
    return summarize(
        _count_nonzero_days(daily_sums, keys, ["value"]),
        _CANDIDATE_KEYS,
        "map_from_entries(collect_list(struct(name, value))) AS others",
    )


def evaluate_candidates(
    candidates: Lookup, matches: MatchedHours, readings: DataFrame
) -> DataFrame:
    """Return the candidates of plants with joined hours, adding `total_days`, `zero_days` by measure and `worst_days`.

    The date range spans the plant's first to last joined hour, or the candidate's own if shared hours are not
    required. Days without rows or values count as zero days.
    """
    map_entries = ", ".join(f"'{name}', {name}" for name in QUALITY_CHECKED_MEASURES)
    nonzero_days = _count_nonzero_days(
        matches.daily_sums(), _CANDIDATE_KEYS, QUALITY_CHECKED_MEASURES
    ).selectExpr(
        *_CANDIDATE_KEYS, "first_day", "last_day", f"map({map_entries}) AS live_days"
    )
    if "other_measures" in readings.columns:
        nonzero_days = nonzero_days.join(
            _count_other_nonzero_days(candidates, matches, readings),
            _CANDIDATE_KEYS,
            "left",
        ).selectExpr(
            "* EXCEPT (live_days, others)",
            "if(others IS NULL, live_days, map_concat(live_days, others)) AS live_days",
        )
    plant_date_range = "max(last_day) OVER (PARTITION BY plant_id), min(first_day) OVER (PARTITION BY plant_id)"
    return (
        candidates.table.join(nonzero_days, _CANDIDATE_KEYS, "left")
        .selectExpr(
            "*",
            f"datediff({plant_date_range if matches.shared_only else 'last_day, first_day'}) + 1 AS total_days",
        )
        .where("total_days IS NOT NULL")
        .selectExpr(
            *candidates.table.columns,
            "total_days",
            """map_from_arrays(judged, transform(judged, name -> total_days - int(coalesce(live_days[name], 0))))
                AS zero_days""",
            "array_max(map_values(zero_days)) AS worst_days",
        )
    )


def zero_ratios(evaluated: DataFrame) -> DataFrame:
    """Convert the output of `evaluate_candidates` to long format: one row per plant, candidate and measure."""
    return evaluated.selectExpr(
        *_CANDIDATE_KEYS,
        "station_id",
        "total_days",
        "explode(zero_days) AS (measure_name, zero_days)",
    ).selectExpr(
        *_CANDIDATE_KEYS,
        "measure_name",
        "station_id",
        "total_days",
        "zero_days",
        "zero_days / total_days AS zero_ratio",
    )


def flag_chosen_station(
    evaluated: DataFrame, max_zero_ratio: float = MAX_ZERO_RATIO
) -> DataFrame:
    """Add `worst_ratio`, and an `is_chosen` flag marking each plant's nearest candidate within the threshold."""
    nearest_valid_rank = f"min(if(worst_ratio <= {max_zero_ratio}D, station_rank, NULL)) OVER (PARTITION BY plant_id)"
    with_ratio = evaluated.selectExpr("*", "worst_days / total_days AS worst_ratio")
    return with_ratio.selectExpr(
        "*", f"station_rank <=> {nearest_valid_rank} AS is_chosen"
    )


def threshold_sweep(
    evaluated: DataFrame, threshold_pcts: Sequence[int] = (0, 10, 25, 50, 75, 90)
) -> DataFrame:
    """Report the number of matched plants and their mean station distance for each zero-day threshold."""
    plants = summarize(
        evaluated,
        ["plant_id"],
        *(
            f"""min(if(100L * worst_days <= {percent}L * total_days, {column}, NULL)) AS {column}_{percent}"""
            for percent in threshold_pcts
            for column in ("station_rank", "distance_km")
        ),
    )
    struct_exprs = ", ".join(
        f"""struct({percent} AS threshold_pct, count(station_rank_{percent}) AS n_served,
            count_if(station_rank_{percent} > 0) AS n_fallback, count_if(station_rank_{percent} IS NULL) AS n_unserved,
            avg(distance_km_{percent}) AS mean_distance_km)"""
        for percent in threshold_pcts
    )
    return plants.agg(*exprs(f"array({struct_exprs}) AS sweep")).selectExpr(
        "inline(sweep)"
    )


def find_station_outages(readings: DataFrame) -> DataFrame:
    """Find the gaps of consecutive missing hours in each station's readings.

    Readings are aggregated into hourly bitmasks before the shuffle, so the window processes one row per 64 hours.
    """
    bitmasks = summarize(
        readings.where("ts IS NOT NULL").selectExpr(
            "station_id", f"{epoch_hours('ts')} AS hour_no"
        ),
        ["station_id", "shiftright(hour_no, 6) * 64 AS block_start"],
        "bit_or(shiftleft(1L, int(hour_no & 63))) AS reported",
    )
    reported_hours = "filter(sequence(block_start, block_start + 63), hour_no -> getbit(reported, int(hour_no & 63)) = 1)"
    return (
        bitmasks.selectExpr("*", f"{reported_hours} AS hours")
        .selectExpr(
            "*",
            "lag(array_max(hours)) OVER (PARTITION BY station_id ORDER BY block_start) AS earlier",
        )
        .selectExpr("*", "posexplode(hours) AS (place, hour_no)")
        .selectExpr(
            "station_id",
            "hour_no",
            "coalesce(get(hours, place - 1), earlier) AS previous",
        )
        .where("hour_no > previous + 1")
        .selectExpr(
            "station_id",
            f"{from_epoch_hours('previous + 1')} AS first_missing",
            f"{from_epoch_hours('hour_no - 1')} AS last_missing",
            "hour_no - previous - 1 AS n_hours",
        )
    )
