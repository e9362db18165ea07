"""Hourly joins between plant generation and weather readings from multiple candidate stations.

A candidate is *reporting* in a year if it has any reading that year, and an hour is *shared* if all reporting
candidates have a reading for it. Duplicate join keys fan out: an hour with 4 meters and 2, 1 and 3 readings yields 24
joined rows. `MatchedHours` tracks the fan-out as a count, so stations can be quality-checked and plants summarized
without materializing those rows.

Readings have `station_id`, `year`, a non-null `ts` and measures. Candidates have `plant_id`, `station_rank`,
`station_id`, and the `years` in which the station has readings.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunfleet.columns import QUALITY_CHECKED_MEASURES, PREPARED_MEASURES
from sunfleet.operators.day_totals import (
    HOURS_PER_DAY,
    factorize_keys,
    totals_by_day,
    unpack_days,
    rebatch_by_key,
)
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.session import get_compute_partition_count
from sunfleet.workspace import materialize

STATION_HOUR_KEYS = ["station_id", "year", "ts"]
PLANT_HOUR_KEYS = ["plant_id", "year", "ts"]

_SOLAR_VALUES = ("generation", "generation IS NOT NULL")
_PLANT_DAY_KEYS = ["plant_id", "day_start", "year"]
_DAYS_PER_BATCH = 512

# Number of the plant's candidates that have readings in the row's year.
_N_REPORTING = "size(reported_years) - size(array_remove(reported_years, year))"


def with_reporting_years(candidates: DataFrame) -> DataFrame:
    """Add `reported_years`, the concatenated `years` arrays of all the plant's candidates, including duplicates."""
    return candidates.selectExpr(
        "* EXCEPT (years)",
        "coalesce(years, array()) AS years",
        "flatten(collect_list(years) OVER (PARTITION BY plant_id)) AS reported_years",
    )


def pivot_candidate_readings(
    candidates: Lookup, readings: DataFrame, k: int, measures: Sequence[str]
) -> DataFrame:
    """Pivot to one row per plant, shared hour and combination of readings, with ``<measure>_<rank>`` columns."""
    # Number the reporting candidates from 0, so every plant and year has a first slot to left-join the others to.
    slots = Lookup.of(
        candidates.table.selectExpr("*", "explode(years) AS year").selectExpr(
            "plant_id",
            "station_id",
            "year",
            "station_rank",
            f"{_N_REPORTING} AS n_reporting",
            "row_number() OVER (PARTITION BY plant_id, year ORDER BY station_rank) - 1 AS seat",
        )
    )
    # A station may serve many plants, so repartition its readings before the join fans out to avoid skew.
    repartitioned_df = readings.selectExpr(*STATION_HOUR_KEYS, *measures).repartition(
        "station_id", "ts"
    )

    def get_slot_readings(slot: int, *extra_cols: str) -> DataFrame:
        slot_df = slots.where(f"seat = {slot}").attach(
            repartitioned_df, ["station_id", "year"]
        )
        return slot_df.selectExpr(
            *PLANT_HOUR_KEYS,
            *extra_cols,
            f"struct(station_rank, {', '.join(measures)}) AS seat_{slot}",
        )

    def build_pivot_expr(measure: str, rank: int) -> str:
        branches = (
            f"WHEN seat_{slot}.station_rank = {rank} THEN seat_{slot}.{measure}"
            for slot in range(rank + 1)
        )
        return f"CASE {' '.join(branches)} END AS {measure}_{rank}"

    aligned_df = get_slot_readings(0, "n_reporting")
    for slot in range(1, k):
        aligned_df = aligned_df.join(
            get_slot_readings(slot), PLANT_HOUR_KEYS, "left"
        ).where(f"seat_{slot} IS NOT NULL OR n_reporting <= {slot}")
    return aligned_df.selectExpr(
        "plant_id",
        "ts",
        *(build_pivot_expr(measure, rank) for rank in range(k) for measure in measures),
    )


def plants_with_weather(
    candidates: Lookup, readings: DataFrame, shared_only: bool
) -> DataFrame:
    """Return the `plant_id` of each plant with any weather reading, or with a shared hour if `shared_only`.

    Generation data is not required. The result may contain duplicates.
    """
    if not shared_only:
        return candidates.table.where("size(years) > 0").select("plant_id")
    stations = candidates.select(
        "plant_id", "station_id", "station_rank", "reported_years"
    )
    hours = stations.attach(readings.selectExpr(*STATION_HOUR_KEYS), ["station_id"])
    coverage_df = summarize(
        hours,
        [*PLANT_HOUR_KEYS, f"{_N_REPORTING} AS n_reporting"],
        "collect_set(station_rank) AS present",
    )
    return coverage_df.where("size(present) = n_reporting").select("plant_id")


def _join_candidate_days(
    plant_days: DataFrame, station_days: DataFrame, candidates: Lookup
) -> DataFrame:
    """Join each plant-day to the same day at its candidate stations, keeping each plant-day's rows contiguous."""
    stations = candidates.select(
        "plant_id", "station_rank", "station_id", "reported_years", "may_join"
    )
    return (
        plant_days.join(stations.hinted, "plant_id")
        .join(station_days, ["station_id", "day_start"])
        .selectExpr(
            "* EXCEPT (station_id, reported_years)", f"{_N_REPORTING} AS n_reporting"
        )
        .repartition(
            get_compute_partition_count(plant_days.sparkSession),
            "plant_id",
            "day_start",
        )
        .sortWithinPartitions(*_PLANT_DAY_KEYS)
    )


def _pivot_candidate_days(batch: pa.RecordBatch, ranks: range) -> pa.RecordBatch:
    """Pivot `_join_candidate_days` output to one row per plant-day, with each candidate's hours in ``day_<rank>``."""
    day = factorize_keys(batch.select(_PLANT_DAY_KEYS))
    row_indices = np.full((len(ranks), day[-1] + 1), -1)
    row_indices[batch["station_rank"].to_numpy(), day] = np.arange(len(batch))
    days = batch.drop_columns("weather_hours").take(row_indices.max(axis=0))
    for rank, indices in zip(ranks, row_indices, strict=True):
        days = days.append_column(
            f"day_{rank}",
            batch["weather_hours"].take(pa.array(indices, mask=indices < 0)),
        )
    return days


def _lookup_hourly_weather(
    station_days: pa.Array, day: np.ndarray, hour: np.ndarray
) -> np.ndarray:
    """Look up the totals for each (`day`, `hour`) in the packed station days. Hours without readings yield zeros."""
    day_indices, hours = unpack_days(station_days, len(QUALITY_CHECKED_MEASURES))
    row_indices = np.full((len(station_days), HOURS_PER_DAY), len(hours))
    row_indices[day_indices, hours["hour"]] = np.arange(len(hours))
    return np.append(hours, np.zeros(1, hours.dtype)).take(row_indices[day, hour])


def _build_list_array(
    fields: dict, parent_indices: np.ndarray, mask: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group the entries selected by `mask` into lists of structs. `parent_indices` must be sorted ascending."""
    entries = pa.record_batch(fields).filter(mask).to_struct_array()
    return pa.ListArray.from_arrays(
        np.int32(np.searchsorted(parent_indices[mask], np.arange(n_lists + 1))), entries
    )


def _match_days(
    days: pa.RecordBatch, ranks: range, shared_only: bool
) -> pa.RecordBatch:
    """For each plant-day, return the `hours` reported by any candidate and the `candidates` with their daily sums."""
    day, solar = unpack_days(days["solar_hours"], len(_SOLAR_VALUES))
    weather = np.stack(
        [
            _lookup_hourly_weather(days[f"day_{rank}"], day, solar["hour"])
            for rank in ranks
        ],
        axis=1,
    )
    may_join, n_reporting = (
        days[name].to_numpy(zero_copy_only=False)[day]
        for name in ("may_join", "n_reporting")
    )
    is_present = weather["n_rows"] > 0
    weight = solar["n_rows"].astype(np.float64)[:, None]
    is_joined = (
        may_join & (is_present.sum(axis=1) == n_reporting) if shared_only else may_join
    )
    if shared_only:
        fan_out = np.maximum(weather["n_rows"], 1.0)
        weight = weight * fan_out.prod(axis=1, keepdims=True) / fan_out

    day_start = days["day_start"]
    hours = {
        "ts": pa.array(
            (day_start.to_numpy()[day] + solar["hour"].astype("m8[h]")), day_start.type
        ),
        "n_solar": np.int64(solar["n_rows"]),
        "n_values": np.int64(solar["sums"][:, 1]),
        "generation": pa.array(
            solar["sums"][:, 0].copy(), mask=~solar["is_known"][:, 0]
        ),
        "is_joined": is_joined,
    }
    for rank in ranks:
        hours[f"n_readings_{rank}"] = pa.array(
            weather["n_rows"][:, rank].copy(), mask=~is_present[:, rank]
        )
        hours[f"has_radiation_{rank}"] = weather["is_known"][
            :, rank, QUALITY_CHECKED_MEASURES.index("radiation")
        ]

    def reduce_by_day(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        totals = ufunc.reduceat(values, np.searchsorted(day, np.arange(len(days))))
        return totals.reshape(len(days) * len(ranks), -1).T

    is_included = weather["is_known"] & is_joined[:, None, None]
    with np.errstate(invalid="ignore", over="ignore"):
        sums = reduce_by_day(
            np.add, np.where(is_included, weather["sums"] * weight[..., None], 0)
        )
    has_value, (has_hours,) = reduce_by_day(np.logical_or, is_included), reduce_by_day(
        np.logical_or, is_present & is_joined[:, None]
    )
    candidates = {"station_rank": np.tile(np.int32(ranks), len(days))}
    candidates |= {
        name: pa.array(sums[i], mask=~has_value[i])
        for i, name in enumerate(QUALITY_CHECKED_MEASURES)
    }
    return pa.record_batch(
        {name: days[name] for name in ("plant_id", "year", "day_start")}
        | {
            "hours": _build_list_array(hours, day, is_present.any(axis=1), len(days)),
            "candidates": _build_list_array(
                candidates,
                np.repeat(np.arange(len(days)), len(ranks)),
                has_hours,
                len(days),
            ),
        }
    )


def _match_batches(
    ranks: range, shared_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, _PLANT_DAY_KEYS, _DAYS_PER_BATCH * len(ranks)):
        yield _match_days(_pivot_candidate_days(batch, ranks), ranks, shared_only)


class MatchedHours:
    """Plant-hours that have generation rows and a reading from at least one candidate station.

    `table` has one row per plant, year and hour:

    - `n_solar`, `n_values` and `generation` are the row count, non-null count and sum of its generation rows;
    - ``n_readings_<rank>`` is a candidate's reading count, or null if it has no readings;
    - ``has_radiation_<rank>`` indicates whether any of those readings has a radiation value;
    - `is_joined` indicates whether the hour is included in the join. The plant's candidates must have `may_join` true
      and, with `shared_only`, the hour must be shared. Without `shared_only`, each candidate is joined independently.

    Joining by day rather than by hour shuffles and sorts 24 times fewer rows. The measures are aggregated by day
    during matching, so they are never materialized per plant-hour.
    """

    def __init__(
        self,
        solar: DataFrame,
        candidates: Lookup,
        readings: DataFrame,
        k: int,
        shared_only: bool,
    ):
        self.ranks = range(k)
        self.shared_only = shared_only
        plant_days = totals_by_day(solar, ["plant_id"], _SOLAR_VALUES, "solar_hours")
        station_days = totals_by_day(
            readings, ["station_id", "year"], QUALITY_CHECKED_MEASURES, "weather_hours"
        )
        days = _join_candidate_days(plant_days, station_days, candidates)
        plant_type, year_type, ts_type = (
            days.schema[name].dataType.simpleString()
            for name in ("plant_id", "year", "day_start")
        )
        weather_fields = ", ".join(
            f"n_readings_{rank} bigint, has_radiation_{rank} boolean"
            for rank in self.ranks
        )
        hour_fields = f"ts {ts_type}, n_solar bigint, n_values bigint, generation double, is_joined boolean, {weather_fields}"
        sum_fields = ", ".join(f"{name} double" for name in QUALITY_CHECKED_MEASURES)
        schema = f"""plant_id {plant_type}, year {year_type}, day_start {ts_type}, hours array<struct<{hour_fields}>>,
            candidates array<struct<station_rank int, {sum_fields}>>"""
        self._days = materialize(
            days.mapInArrow(partial(_match_batches, self.ranks, shared_only), schema)
        )
        self.table = self._days.selectExpr("plant_id", "year", "inline(hours)")

    def _n_combinations(self, n_readings: str) -> str:
        """Build the SQL expression for the number of joined rows per generation row."""
        if self.shared_only:
            return " * ".join(f"coalesce(n_readings_{rank}, 1)" for rank in self.ranks)
        return n_readings

    def reading_weights(self) -> DataFrame:
        """Return `weight`, the number of joined rows per reading, for each plant, `station_rank` and joined hour."""
        count_cols = (f"n_readings_{rank}" for rank in self.ranks)
        weight_exprs = ", ".join(
            f"n_solar * {self._n_combinations(count_col)} / {count_col}"
            for count_col in count_cols
        )
        return (
            self.table.where("is_joined")
            .selectExpr(
                *PLANT_HOUR_KEYS,
                f"posexplode(array({weight_exprs})) AS (station_rank, weight)",
            )
            .where("weight IS NOT NULL")
        )

    def daily_sums(self) -> DataFrame:
        """Sum each quality-checked measure over the joined rows, grouped by plant, `day` and `station_rank`."""
        partial_sums_df = self._days.selectExpr(
            "plant_id", "date(day_start) AS day", "inline(candidates)"
        )
        sum_exprs = (f"sum({name}) AS {name}" for name in QUALITY_CHECKED_MEASURES)
        return summarize(
            partial_sums_df, ["plant_id", "day", "station_rank"], *sum_exprs
        )

    def chosen(self, selected_stations: Lookup) -> DataFrame:
        """Return the joined hours of each plant in `selected_stations`, with the counts for its selected station.

        Each generation row fans out to `n_combinations` rows, `n_copies` for each reading from that station. In years
        when the station has no readings, the hours shared by the other candidates are retained.
        """
        n_readings, has_radiation = (
            f"CASE station_rank {' '.join(f'WHEN {rank} THEN {name}_{rank}' for rank in self.ranks)} END"
            for name in ("n_readings", "has_radiation")
        )
        return (
            selected_stations.select("plant_id", "station_id", "station_rank")
            .attach(self.table.where("is_joined"), ["plant_id"])
            .selectExpr(
                *PLANT_HOUR_KEYS,
                "station_id",
                "n_solar",
                "n_values",
                "generation",
                f"{has_radiation} AS has_radiation",
                f"{self._n_combinations(n_readings)} AS n_combinations",
                f"n_combinations div coalesce({n_readings}, 1) AS n_copies",
            )
            .where("n_combinations IS NOT NULL")
        )


def joined_rows(
    solar: DataFrame, hours: DataFrame, readings: DataFrame, *extra_cols: str
) -> DataFrame:
    """Expand `MatchedHours.chosen` by joining each generation row to each matching reading, `n_copies` times."""
    weather_df = hours.selectExpr("plant_id", *STATION_HOUR_KEYS, "n_copies").join(
        readings.selectExpr(*STATION_HOUR_KEYS, *PREPARED_MEASURES),
        STATION_HOUR_KEYS,
        "left",
    )
    columns = (
        "row_id",
        "plant_id",
        "ts",
        "station_id",
        "generation",
        *PREPARED_MEASURES,
        *extra_cols,
    )
    return (
        solar.join(weather_df, ["plant_id", "ts"])
        .selectExpr(*columns, "explode(sequence(1L, n_copies)) AS copy_no")
        .selectExpr(*columns)
    )
