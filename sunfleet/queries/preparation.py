"""Queries for the plant-to-station matching job, its individual stages and its data loss reports."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import HISTORY_VALUE_COLUMNS, WEATHER_FEATURES
from sunfleet.operators import clock, components, sites, station_quality
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.operators.weather_repair import repair_weather
from sunfleet.plans import preparation
from sunfleet.plans.matching import (
    FleetInputs,
    FleetMatch,
    MatchOptions,
    find_candidates,
)
from sunfleet.queries.ingest import SUMMARY_AGGREGATES, parse_generation_cells
from sunfleet.sinks.reports import publishing
from sunfleet.sources.history import read_history
from sunfleet.sources.tables import read_table, table_path
from sunfleet.workspace import materialize, new_temp_path


def _load_fleet_inputs(
    spark: SparkSession, data_dir: str, weather_dir: str | None = None
) -> FleetInputs:
    return FleetInputs.landed(
        read_table(spark, data_dir, "generation_cells"),
        read_table(spark, data_dir, "station_headers"),
        read_table(spark, weather_dir or data_dir, "weather_readings"),
    )


def get_raw_input_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the raw generation workbooks and station files."""
    return table_path(data_dir, "generation_books"), table_path(
        data_dir, "station_files"
    )


def _load_station_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.parse_headers(read_table(spark, data_dir, "station_headers"))


def _write_repaired_weather(spark: SparkSession, data_dir: str) -> str:
    """Write the repaired ``weather_readings`` table to a new temporary directory and return that directory."""
    output_dir = new_temp_path(spark, "repaired")
    readings = read_table(spark, data_dir, "weather_readings")
    repair_weather(readings, station_sites(spark, data_dir)).write.parquet(
        table_path(output_dir, "weather_readings")
    )
    return output_dir


def station_candidates(spark: SparkSession, data_dir: str) -> Lookup:
    """Return a lookup of the three nearest stations for each plant with valid coordinates."""
    return find_candidates(
        plant_sites(spark, data_dir).drop("n_rows"), station_sites(spark, data_dir)
    )


def prepare_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the landing tables and return a summary of each plant matched to a station."""
    return preparation.prepare(
        _load_fleet_inputs(spark, data_dir), new_temp_path(spark, "prepared")
    )


def prepare_fleet_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the raw workbooks and station files."""
    return preparation.prepare_from_files(
        spark, *get_raw_input_paths(data_dir), new_temp_path(spark, "prepared")
    )


def prepared_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw files, write one CSV file per plant and read the rows back as the training job would."""
    output_dir = new_temp_path(spark, "prepared")
    preparation.prepare_from_files(
        spark, *get_raw_input_paths(data_dir), output_dir, output_format="csv"
    )
    return read_history(spark, f"{output_dir}/full", "csv").selectExpr(
        "plant_id", "ts", *HISTORY_VALUE_COLUMNS
    )


def prepare_fleet_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job with generation timestamps interpreted as UTC-03:00. The output is in UTC."""
    options = MatchOptions(generation_zone="-03:00")
    return preparation.prepare(
        _load_fleet_inputs(spark, data_dir), new_temp_path(spark, "prepared"), options
    )


def prepare_on_own_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare datasets with each candidate evaluated independently, so gaps in unselected stations drop no hours."""
    match = FleetMatch(
        _load_fleet_inputs(spark, data_dir), MatchOptions(shared_hours=False)
    )
    preparation.write_datasets(
        materialize(match.datasets()), new_temp_path(spark, "prepared")
    )
    totals = summarize(
        match.hours,
        ["plant_id"],
        "sum(n_solar * n_combinations) AS n_rows",
        "count(*) AS n_hours",
        "sum(generation * n_combinations) AS generation_sum",
    )
    return match.choice.attach(totals, ["plant_id"]).selectExpr(
        "plant_id",
        "station_id",
        "station_rank",
        "total_days",
        "n_rows",
        "n_hours",
        "generation_sum",
    )


def resume_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a preparation run after the first of two batches, resume it and summarize the stored datasets."""
    output_dir = new_temp_path(spark, "prepared")
    next(
        preparation.prepare_in_waves(
            _load_fleet_inputs(spark, data_dir), output_dir, n_waves=2
        )
    )
    preparation.prepare_resumably(
        _load_fleet_inputs(spark, data_dir), output_dir, n_waves=1
    )
    return summarize(
        preparation.read_datasets(spark, output_dir),
        ["plant_id", "station_id"],
        "count(*) AS n_rows",
        "count(DISTINCT ts) AS n_hours",
        *SUMMARY_AGGREGATES,
    )


def plant_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each solar plant with the coordinates from its first row."""
    return sites.plant_sites(parse_generation_cells(spark, data_dir)).drop("n_undated")


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather station with the coordinates from its earliest valid header."""
    return sites.station_sites(_load_station_headers(spark, data_dir))


def site_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plant and station map layers."""
    return sites.build_map_layers(
        plant_sites(spark, data_dir), station_sites(spark, data_dir)
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each solar plant's three nearest stations by geodesic distance."""
    return station_candidates(spark, data_dir).table.selectExpr(
        "plant_id", "station_rank", "station_id", "distance_km"
    )


def station_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plants into connected components by shared stations. Each can be reprocessed or held out independently."""
    return components.group_by_shared_stations(station_candidates(spark, data_dir))


def candidate_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidate stations' timestamped readings and return plant and reading counts per station."""
    candidates = station_candidates(spark, data_dir)
    path = new_temp_path(spark, "candidate_readings")
    readings = read_table(spark, data_dir, "weather_readings").where("ts IS NOT NULL")
    candidates.select("station_id").attach(
        readings, ["station_id"], "left_semi"
    ).write.parquet(path)

    plant_counts = summarize(
        candidates.table,
        ["station_id"],
        "count(*) AS n_plants",
        "count_if(station_rank = 0) AS n_nearest",
    )
    reading_stats = summarize(
        spark.read.schema(readings.schema).parquet(path),
        ["station_id"],
        "count(*) AS n_readings",
        "count(DISTINCT ts) AS n_hours",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    return plant_counts.join(reading_stats, "station_id", "left").fillna(
        0, ["n_readings", "n_hours"]
    )


def align_candidate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the readings of each plant's three nearest stations on their common hours, in wide format."""
    return FleetMatch(_load_fleet_inputs(spark, data_dir)).aligned_weather()


def join_generation_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plant's generation with the radiation readings of its three nearest stations."""
    joined = FleetMatch(_load_fleet_inputs(spark, data_dir)).joined_weather(
        ["radiation"]
    )
    return joined.selectExpr(
        "row_id",
        "plant_id",
        "ts",
        "generation",
        "radiation_0",
        "radiation_1",
        "radiation_2",
    )


def candidate_daily_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sensor sums for each plant's candidate stations, to identify days with no signal."""
    return (
        FleetMatch(_load_fleet_inputs(spark, data_dir))
        .daily_sums()
        .withColumnRenamed("day", "calendar_day")
    )


def station_quality_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of days with a zero or missing total per plant, candidate station and sensor."""
    return station_quality.zero_ratios(
        FleetMatch(_load_fleet_inputs(spark, data_dir)).judged.table
    )


def choose_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each plant's nearest station with a zero-day ratio of at most 75% for every sensor."""
    selected = FleetMatch(_load_fleet_inputs(spark, data_dir)).choice.table
    return selected.selectExpr(
        "plant_id", "station_id", "station_rank", "distance_km", "worst_ratio"
    )


def station_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the number of matched plants and their mean station distance across station quality thresholds."""
    return station_quality.threshold_sweep(
        FleetMatch(_load_fleet_inputs(spark, data_dir)).judged.table
    )


def prepared_plant_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each plant's hourly generation joined with the weather from its selected station."""
    datasets = materialize(FleetMatch(_load_fleet_inputs(spark, data_dir)).datasets())
    preparation.write_datasets(datasets, new_temp_path(spark, "prepared"))
    return datasets


def skipped_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip reason for each solar plant without a dataset."""
    return FleetMatch(_load_fleet_inputs(spark, data_dir)).skipped()


def skipped_plants_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skip reason for each solar plant in the raw workbooks that has no output dataset."""
    with publishing(
        spark, new_temp_path(spark, "prepared"), preparation.JOB
    ) as reports:
        raw_inputs = preparation.open_delivery(
            spark, *get_raw_input_paths(data_dir), reports
        )
    return FleetMatch(FleetInputs.delivered(*raw_inputs)).skipped()


def preparation_hour_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours remaining for each plant after each preparation step."""
    return FleetMatch(_load_fleet_inputs(spark, data_dir)).hour_losses()


def clock_offset_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each plant's generation with its station's radiation at lags from -6 to +6 hours."""
    match = FleetMatch(_load_fleet_inputs(spark, data_dir))
    return clock.scan_clock_offsets(match.solar, match.readings, match.choice)


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each station's feed. These hours are dropped from the datasets of nearby plants."""
    return station_quality.find_station_outages(
        read_table(spark, data_dir, "weather_readings")
    )


def repair_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the station feed with missing hours and invalid values imputed from the nearest stations."""
    repaired = spark.read.parquet(
        table_path(_write_repaired_weather(spark, data_dir), "weather_readings")
    )
    return repaired.select(
        "station_id", "ts", "reading_id", *WEATHER_FEATURES, "filled_measures"
    )


def prepare_on_repaired_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on the repaired station feed, so station outages do not drop plant hours."""
    inputs = _load_fleet_inputs(
        spark, data_dir, weather_dir=_write_repaired_weather(spark, data_dir)
    )
    return preparation.prepare(inputs, new_temp_path(spark, "prepared"))
