"""Match each solar plant to the nearest weather station that passes the data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from sunfleet.columns import WEATHER_FEATURES
from sunfleet.functions import sql_literal
from sunfleet.functions.geodesy import is_valid_coordinate
from sunfleet.operators import alignment, station_quality
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.nearest import N_STATIONS, StationIndex
from sunfleet.operators.relational import summarize, union_all, with_columns
from sunfleet.operators.sites import parse_headers, plant_sites, station_sites
from sunfleet.operators.station_quality import MAX_ZERO_RATIO, ZERO_TOLERANCE
from sunfleet.session import run_concurrently
from sunfleet.sources.station_files import StationFiles
from sunfleet.sources.workbooks import Workbooks, parse_cells, filter_solar_cells
from sunfleet.workspace import materialize


def _collect_station_years(readings: DataFrame) -> DataFrame:
    return summarize(readings, ["station_id"], "collect_set(year) AS years")


@dataclass(frozen=True)
class FleetInputs:
    """Source-independent inputs for station matching.

    - `solar`: `row_id`, `plant_id`, `ts`, `generation`, `lat`, `lon`. A plant's coordinates come from its first row by
      `row_order`, unless a `register` with one row of `plant_id`, `lat` and `lon` per plant is given.
    - `headers`: `file_path`, `folder_year`, `station_id`, `lat`, `lon`.
    - `judged`: each `station_id` with the names of the measures to evaluate, in the `judged` column.
    - `readings_of`: returns the given stations' timestamped readings, with `station_id`, `year`, `ts` and the measures.
    - `years`: each `station_id` with the `years` of its readings, if known without parsing them.
    """

    solar: DataFrame
    headers: DataFrame
    judged: DataFrame
    readings_of: Callable[[Lookup], DataFrame]
    row_order: Sequence[str] = ("row_id",)
    register: DataFrame | None = None
    years: DataFrame | None = None

    @classmethod
    def landed(
        cls, cells: DataFrame, headers: DataFrame, readings: DataFrame
    ) -> FleetInputs:
        """Build inputs from the landed tables of sheet rows, station headers and weather readings."""
        dated_readings = readings.where("ts IS NOT NULL").selectExpr(
            "*", "year(ts) AS year"
        )
        return cls(
            solar=parse_cells(filter_solar_cells(cells), "row_id"),
            headers=parse_headers(headers),
            judged=station_quality.get_evaluated_measures(headers, standard_only=True),
            readings_of=lambda stations: stations.select("station_id").attach(
                dated_readings, ["station_id"], "left_semi"
            ),
            years=_collect_station_years(dated_readings),
        )

    @classmethod
    def delivered(cls, workbooks: Workbooks, files: StationFiles) -> FleetInputs:
        """Build inputs from raw files. A reading's year comes from its folder, and all named columns are evaluated."""
        return cls(
            solar=workbooks.rows().selectExpr(
                "*", "xxhash64(file_path, sheet_row) AS row_id"
            ),
            headers=files.headers(),
            judged=station_quality.get_evaluated_measures(
                files.declared_measures(), standard_only=False
            ),
            readings_of=lambda stations: materialize(
                files.readings(stations).selectExpr(
                    "* EXCEPT (file_path, line_no, folder_year)", "folder_year AS year"
                )
            ),
            row_order=("file_path", "sheet_row"),
        )


@dataclass(frozen=True)
class MatchOptions:
    """Options for matching plants to stations.

    - `n_stations`: the number of nearest stations to consider as candidates.
    - `max_zero_ratio`: the maximum fraction of zero or missing days allowed for any sensor of a chosen station.
    - `shared_hours`: join only the hours that all candidates report. If false, each is joined on its own hours.
    - `generation_zone`: the time zone of the generation timestamps, such as ``-03:00``, if they are not UTC.
    - `skip_undated_plants`: skip a plant if any date or hour is unparseable. If false, only that row is dropped.
    """

    n_stations: int = N_STATIONS
    max_zero_ratio: float = MAX_ZERO_RATIO
    shared_hours: bool = True
    generation_zone: str | None = None
    skip_undated_plants: bool = True


def find_candidates(
    plants: DataFrame, stations: DataFrame, k: int = N_STATIONS
) -> Lookup:
    """Find the k nearest stations for each plant that has coordinates."""
    plants, index = run_concurrently(
        plants.sparkSession,
        lambda: materialize(plants),
        lambda: StationIndex(stations, k),
    )
    return Lookup.of(index.nearest(plants))


class FleetMatch:
    """Plant-to-station matching pipeline. Each stage is computed once, on first use."""

    def __init__(self, inputs: FleetInputs, options: MatchOptions = MatchOptions()):
        self.inputs, self.options = inputs, options
        stations = station_sites(inputs.headers).join(
            inputs.judged, "station_id", "left"
        )
        if inputs.years is not None:
            stations = stations.join(inputs.years, "station_id", "left")
        (self.solar, self.plants), index = run_concurrently(
            inputs.solar.sparkSession,
            self._read_plants,
            lambda: StationIndex(stations, options.n_stations),
        )
        sites = self.plants.table.drop("n_rows")
        if inputs.years is not None:
            self.candidates = Lookup.of(
                alignment.with_reporting_years(index.nearest(sites, "judged", "years"))
            )
            self.readings = inputs.readings_of(self.candidates)
        else:
            nearest_stations = Lookup.of(index.nearest(sites, "judged"))
            self.readings = inputs.readings_of(nearest_stations)
            with_years = nearest_stations.table.join(
                _collect_station_years(self.readings), "station_id", "left"
            )
            self.candidates = Lookup.of(alignment.with_reporting_years(with_years))

    def _read_plants(self) -> tuple[DataFrame, Lookup]:
        solar = self.inputs.solar
        time_zone = self.options.generation_zone
        if time_zone:
            solar = with_columns(
                solar, {"ts": f"convert_timezone({sql_literal(time_zone)}, 'UTC', ts)"}
            )
        solar = materialize(solar)
        plants = plant_sites(solar, self.inputs.row_order)
        if self.inputs.register is not None:
            registered_sites = self.inputs.register.where(
                is_valid_coordinate("lat", "lon")
            ).select("plant_id", "lat", "lon")
            plants = plants.drop("lat", "lon").join(
                registered_sites, "plant_id", "left"
            )
        return solar, Lookup.of(plants)

    @property
    def _has_bad_time(self) -> str:
        return "n_undated > 0" if self.options.skip_undated_plants else "false"

    def aligned_weather(self, measures: Sequence[str] = WEATHER_FEATURES) -> DataFrame:
        """Pivot the readings of each plant's candidates to wide format, keeping only the hours they share."""
        return alignment.pivot_candidate_readings(
            self.candidates, self.readings, self.options.n_stations, measures
        )

    def joined_weather(self, measures: Sequence[str] = WEATHER_FEATURES) -> DataFrame:
        """Join the generation rows to `aligned_weather` on plant and hour."""
        candidates = self.candidates.where(f"NOT ({self._has_bad_time})")
        aligned = alignment.pivot_candidate_readings(
            candidates, self.readings, self.options.n_stations, measures
        )
        return self.solar.join(aligned, ["plant_id", "ts"])

    @cached_property
    def _matches(self) -> alignment.MatchedHours:
        candidates = self.candidates.select(
            "*", f"NOT ({self._has_bad_time}) AS may_join"
        )
        return alignment.MatchedHours(
            self.solar,
            candidates,
            self.readings,
            self.options.n_stations,
            self.options.shared_hours,
        )

    def daily_sums(self) -> DataFrame:
        """Return each measure's sum per plant, joined `day` and `station_rank`, used to evaluate the candidates."""
        return self._matches.daily_sums()

    @cached_property
    def judged(self) -> Lookup:
        """The evaluated candidates of plants that have joined hours, with their zero-day counts."""
        evaluated = station_quality.evaluate_candidates(
            self.candidates, self._matches, self.readings
        )
        return Lookup.of(
            station_quality.flag_chosen_station(evaluated, self.options.max_zero_ratio)
        )

    @property
    def choice(self) -> Lookup:
        """The chosen stations, one row per matched plant."""
        return self.judged.where("is_chosen")

    @cached_property
    def hours(self) -> DataFrame:
        """The joined hours of the matched plants, with the number of rows each hour represents."""
        return self._matches.chosen(self.choice)

    def datasets(self, *extra_columns: str) -> DataFrame:
        """Join each plant's hourly generation to its chosen station's weather, keeping duplicates."""
        readings = self.choice.select("station_id").attach(
            self.readings, ["station_id"], "left_semi"
        )
        return alignment.joined_rows(self.solar, self.hours, readings, *extra_columns)

    def summary(self) -> DataFrame:
        """Summarize each dataset: station, row count, date range and number of days with missing or zero generation."""
        daily_totals = summarize(
            self.hours,
            ["plant_id", "date(ts) AS day"],
            "sum(n_solar * n_combinations) AS n_rows",
            "sum(generation * n_combinations) AS generation",
        )
        plant_totals = summarize(
            daily_totals,
            ["plant_id"],
            "sum(n_rows) AS n_rows",
            "min(day) AS first_day",
            "max(day) AS last_day",
            f"int(count_if(abs(generation) >= {ZERO_TOLERANCE})) AS producing_days",
            "int(count(generation)) AS metered_days",
        )
        return self.choice.attach(plant_totals, ["plant_id"]).selectExpr(
            "plant_id",
            "station_id",
            "station_rank",
            "n_rows",
            "datediff(last_day, first_day) + 1 AS total_days",
            "datediff(last_day, first_day) + 1 - producing_days AS zero_days",
            "datediff(last_day, first_day) + 1 - metered_days AS days_without_data",
            "first_day",
            "last_day",
            "lat",
            "lon",
        )

    def skipped(self) -> DataFrame:
        """Return the unmatched plants, each with the first applicable `reason` and its `n_rows`."""
        unjoined = self.candidates.without(self.judged, ["plant_id"])
        with_weather = alignment.plants_with_weather(
            unjoined, self.readings, self.options.shared_hours
        )
        stages = [
            self.plants.table,
            with_weather.selectExpr("plant_id", "false AS has_join"),
            self.judged.table.selectExpr("plant_id", "true AS has_join", "is_chosen"),
        ]
        agg_exprs = (
            f"max({name}) AS {name}"
            for name in ("n_rows", "n_undated", "lat", "has_join", "is_chosen")
        )
        reason = f"""CASE WHEN lat IS NULL THEN 'no_coordinates' WHEN has_join IS NULL THEN 'no_weather'
            WHEN {self._has_bad_time} THEN 'bad_timestamp' WHEN NOT has_join THEN 'empty_join' ELSE 'no_station' END"""
        unmatched = summarize(union_all(stages), ["plant_id"], *agg_exprs).where(
            "is_chosen IS NOT TRUE"
        )
        return unmatched.selectExpr("plant_id", f"{reason} AS reason", "n_rows")

    def hour_losses(self) -> DataFrame:
        """Count the distinct hours remaining per plant after each step."""
        count_columns = (
            "n_reported",
            "n_any_station",
            "n_joined",
            "n_prepared",
            "n_usable",
        )
        hour_steps = union_all(
            df.selectExpr("plant_id", "ts", f"{step_expr} AS step")
            for df, step_expr in (
                (self.solar, "if(ts IS NULL, 0, 1)"),
                (self._matches.table, "if(is_joined, 3, 2)"),
                (self.hours, "if(has_radiation AND n_values > 0, 5, 4)"),
            )
        )
        return summarize(
            summarize(hour_steps, ["plant_id", "ts"], "max(step) AS step"),
            ["plant_id"],
            *(
                f"count_if(step >= {step_no}) AS {name}"
                for step_no, name in enumerate(count_columns, start=1)
            ),
        )
