"""Streaming jobs for the live weather feed."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import MODEL_MEASURES, STATION_MEASURES, WEATHER_FEATURES
from sunfleet.functions import evaluate_once
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import conform_to_schema, summarize, union_all
from sunfleet.session import run_concurrently
from sunfleet.sinks.batch_log import BatchLog
from sunfleet.sinks.upsert import UpsertTable, by_day
from sunfleet.sources.tables import SCHEMAS, double_columns_ddl
from sunfleet.sources.workbooks import parse_cells, filter_solar_cells
from sunfleet.streaming.job import MicroBatchJob
from sunfleet.workspace import materialize, materialize_with_metrics


class DailyWeather(MicroBatchJob):
    """Maintains daily aggregates per station, deduplicating readings however late they arrive.

    Previously seen readings are partitioned by day. Each batch reads and rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        key_ddl = "station_id string, calendar_day date"
        seen_schema = f"{key_ddl}, reading_id bigint, {double_columns_ddl(('radiation', 'precipitation', 'temperature'))}"
        daily_schema = f"{key_ddl}, n_readings bigint, {double_columns_ddl(('radiation_sum', 'precipitation_sum', 'mean_temperature'))}"
        self._seen = UpsertTable(
            spark, f"{output_dir}/seen_readings", seen_schema, by_day("calendar_day")
        )
        self._days = UpsertTable(
            spark, f"{output_dir}/daily_weather", daily_schema, by_day("calendar_day")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return conform_to_schema(
            stream.where("ts IS NOT NULL").selectExpr("*", "date(ts) AS calendar_day"),
            self._seen.schema,
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        affected_partitions = self._seen.merge(
            batch, lambda df: df.drop("is_change").distinct()
        )
        daily_aggregates = summarize(
            self._seen.read(affected_partitions),
            ["station_id", "calendar_day"],
            "count(*) AS n_readings",
            "coalesce(sum(radiation), 0) AS radiation_sum",
            "coalesce(sum(precipitation), 0) AS precipitation_sum",
            "avg(temperature) AS mean_temperature",
        )
        self._days.overwrite_partitions(daily_aggregates)

    def result(self) -> DataFrame:
        return self._days.read()


class LatestWeather(MicroBatchJob):
    """Upserts the last received reading per station and hour as a full row. Quarantines rows with a null timestamp."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        metadata_ddl = "station_id string, ts timestamp_ntz, reading_id bigint, received_at timestamp_ntz"
        schema = f"{metadata_ddl}, {double_columns_ddl(STATION_MEASURES)}"
        self._hours = UpsertTable(
            spark, f"{output_dir}/latest_weather", schema, by_day("ts")
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.append("quarantine", batch.where("ts IS NULL"), batch_no)
        self._hours.upsert(
            batch.where("ts IS NOT NULL"),
            ["station_id", "ts"],
            ["received_at", "reading_id"],
        )

    def result(self) -> DataFrame:
        return self._hours.read()

    def quarantined(self) -> DataFrame:
        return self.appended("quarantine", SCHEMAS["weather_readings"])


class GenerationWeatherJoin(MicroBatchJob):
    """Joins the solar generation and weather streams on station and hour, appending every match.

    `stations` maps each `plant_id` to one `station_id`. Rows match only if received within `max_days_apart` days of
    each other. Solar rows and those stations' readings are stored as join state, partitioned by day, and each batch
    reads only the affected partitions.
    """

    _SOLAR = (
        "row_id bigint, plant_id string, generation double, metered_at timestamp_ntz"
    )
    _WEATHER = f"reading_id bigint, {double_columns_ddl(WEATHER_FEATURES)}, uploaded_at timestamp_ntz"
    _JOINED = (
        "row_id bigint, reading_id bigint, plant_id string, station_id string, ts timestamp_ntz,"
        f" {double_columns_ddl(MODEL_MEASURES)}"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stations: Lookup,
        max_days_apart: int = 7,
    ):
        super().__init__(spark, output_dir)
        self.stations = stations.select("plant_id", "station_id")
        self.max_days_apart = max_days_apart
        self._solar, self._weather = (
            BatchLog(
                spark,
                f"{output_dir}/{name}",
                f"station_id string, ts timestamp_ntz, {columns}",
                by_day("ts"),
            )
            for name, columns in (
                ("seen_solar", self._SOLAR),
                ("seen_weather", self._WEATHER),
            )
        )

    def changes(self, cells: DataFrame, readings: DataFrame) -> DataFrame:
        solar = parse_cells(
            filter_solar_cells(cells), "row_id", "received_at AS metered_at"
        )
        solar = solar.selectExpr(
            "* EXCEPT (ts, lat, lon)", f"{evaluate_once('ts')} AS ts"
        )
        weather = readings.selectExpr(
            "reading_id",
            "station_id",
            "ts",
            "received_at AS uploaded_at",
            *WEATHER_FEATURES,
        )
        return union_all([solar, weather]).where("ts IS NOT NULL")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        batch, metrics = materialize_with_metrics(batch, self._solar.touched)
        old_solar, old_weather = (
            log.earlier(metrics["touched"], batch_no)
            for log in (self._solar, self._weather)
        )
        solar = conform_to_schema(
            self.stations.attach(batch.drop("station_id"), ["plant_id"]),
            self._solar.schema,
        )
        station_readings = self.stations.select("station_id").attach(
            batch, ["station_id"], "left_semi"
        )
        weather = (
            conform_to_schema(station_readings, self._weather.schema)
            .distinct()
            .join(old_weather, "reading_id", "left_anti")
        )
        solar, weather = run_concurrently(
            self.spark, lambda: materialize(solar), lambda: materialize(weather)
        )

        join_keys = ["station_id", "ts"]
        joined = union_all(
            [
                solar.join(union_all([old_weather, weather]), join_keys),
                old_solar.join(weather, join_keys),
            ]
        )
        within_tolerance = joined.where(
            f"abs(uploaded_at - metered_at) <= INTERVAL {self.max_days_apart} DAYS"
        )
        run_concurrently(
            self.spark,
            lambda: self.append(
                "joined", conform_to_schema(within_tolerance, self._JOINED), batch_no
            ),
            lambda: self._solar.append(solar, batch_no),
            lambda: self._weather.append(weather, batch_no),
        )

    def result(self) -> DataFrame:
        return self.appended("joined", self._JOINED)
