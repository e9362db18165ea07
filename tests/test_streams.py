"""Tests that streaming jobs match the reference SQL despite out-of-order input, restarts and a crash."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sunfleet.models.store import load_artifacts
from sunfleet.queries import history_sql, streams_sql
from sunfleet.queries.preparation import station_candidates
from sunfleet.sources.files import read_files
from sunfleet.sources.station_files import StationFiles
from sunfleet.sources.tables import read_with_table_schema, read_table, stream_table
from sunfleet.streaming.monitoring import DailyErrors, QualityMonitor
from sunfleet.streaming.predictions import LivePredictions
from sunfleet.streaming.station_files import StationFileIngest
from sunfleet.streaming.weather import (
    DailyWeather,
    GenerationWeatherJoin,
    LatestWeather,
)
from tests.builders import (
    make_df,
    hour,
    make_reading_line,
    make_station_file,
    write_files,
    write_table,
)
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, get_file_mtimes, collect_sorted, run_sql


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def write_landing_file(
    source_dir: str, landing_dir: Path, table: str, part: int, n_parts: int
) -> None:
    source_table = pq.read_table(f"{source_dir}/{table}.parquet")
    (landing_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    row_indices = np.random.default_rng(0).permutation(len(source_table))[part::n_parts]
    pq.write_table(
        source_table.take(row_indices),
        landing_dir / f"{table}.parquet" / f"{part}.parquet",
    )


def run_with_crash_before_commit(
    job, source_dir: str, landing_dir: Path, table: str, monkeypatch
):
    """Run three micro-batches, crashing between the second one's write and commit so that it is replayed."""
    original_store = job.store

    def store_and_crash(batch, batch_no):
        original_store(batch, batch_no)
        raise InterruptedError("made-up crash")

    def catch_up():
        return job.catch_up(
            stream_table(job.spark, str(landing_dir), table, files_per_batch=1)
        )

    write_landing_file(source_dir, landing_dir, table, 0, 3)
    catch_up()
    write_landing_file(source_dir, landing_dir, table, 1, 3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(job, "store", store_and_crash)
        catch_up()
    write_landing_file(source_dir, landing_dir, table, 2, 3)
    return catch_up()


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        pytest.param(
            DailyWeather,
            "weather_readings",
            streams_sql.DAILY_WEATHER,
            id="daily_weather",
        ),
        pytest.param(
            QualityMonitor, "plant_hours", history_sql.QUALITY_REPORT, id="quality"
        ),
    ],
)
def test_streaming_aggregations_match_sql(
    spark, folder, tmp_path, monkeypatch, job_type, table, sql
):
    result_df = run_with_crash_before_commit(
        job_type(spark, str(tmp_path / "out")), folder, tmp_path, table, monkeypatch
    )
    assert_same_rows(result_df, run_sql(sql, folder))


def test_latest_weather(spark, folder, tmp_path, monkeypatch):
    job = LatestWeather(spark, str(tmp_path / "out"))
    result_df = run_with_crash_before_commit(
        job, folder, tmp_path, "weather_readings", monkeypatch
    )
    assert_same_rows(result_df, run_sql(streams_sql.LATEST_WEATHER, folder))
    assert_same_rows(
        job.quarantined(),
        read_table(spark, folder, "weather_readings").where("ts IS NULL"),
    )


def test_predictions(spark, folder, tmp_path, monkeypatch):
    job = LivePredictions(spark, str(tmp_path / "out"), load_artifacts(spark, folder))
    result_df = run_with_crash_before_commit(
        job, folder, tmp_path, "scoring_rows", monkeypatch
    )
    assert_same_rows(result_df, run_sql(streams_sql.LIVE_PREDICTIONS, folder))
    processed_ids_df = result_df.select("row_id").union(job.unscored().select("row_id"))
    assert_same_rows(
        processed_ids_df, read_table(spark, folder, "scoring_rows").select("row_id")
    )
    assert {row.reason for row in job.unscored().collect()} == {
        "no_timestamp",
        "no_radiation",
        "no_scaler",
        "no_model",
    }


def test_daily_errors(spark, folder, tmp_path, monkeypatch):
    job = DailyErrors(
        spark, str(tmp_path / "out"), read_table(spark, folder, "plant_hours")
    )
    result_df = run_with_crash_before_commit(
        job, folder, tmp_path, "forecast_log", monkeypatch
    )
    assert_same_rows(result_df, run_sql(streams_sql.DAILY_ERRORS, folder))


def test_retracted_forecast_is_removed_from_daily_errors(spark, tmp_path):
    key = {"plant_id": "A", "model_name": "m", "ts": hour(5)}
    job = DailyErrors(
        spark,
        str(tmp_path / "out"),
        make_df(spark, "plant_hours", [key | {"row_id": 1, "generation": 1.0}]),
    )
    for batch_no, (forecast, expected) in enumerate([(3.0, [(2.0,)]), (None, [])]):
        revision = key | {
            "forecast_id": batch_no,
            "forecast": forecast,
            "issued_at": hour(batch_no),
        }
        write_table(
            tmp_path / "forecast_log.parquet" / f"{batch_no}.parquet",
            "forecast_log",
            [revision],
        )
        assert (
            collect_sorted(
                job.catch_up(stream_table(spark, str(tmp_path), "forecast_log")), "mae"
            )
            == expected
        )


def test_new_forecast_does_not_rewrite_other_date_partitions(spark, tmp_path):
    job = DailyErrors(spark, str(tmp_path / "out"), make_df(spark, "plant_hours", []))
    for day in range(2):
        mtimes_before = {
            entry
            for entry in get_file_mtimes(tmp_path / "out")
            if "part=2023-01-01" in entry[0].parts
        }
        forecast = {
            "forecast_id": day,
            "plant_id": "A",
            "model_name": "m",
            "ts": hour(24 * day),
            "forecast": 1.0,
        }
        write_table(
            tmp_path / "forecast_log.parquet" / f"{day}.parquet",
            "forecast_log",
            [forecast],
        )
        job.catch_up(stream_table(spark, str(tmp_path), "forecast_log"))
    assert set() < mtimes_before < get_file_mtimes(tmp_path / "out")


def test_new_rows_for_one_plant_rewrite_only_its_quality_report_partition(
    spark, tmp_path
):
    job = QualityMonitor(spark, str(tmp_path / "out"))
    for batch_no, plant_ids in enumerate(["ABCDEFGHIJ", "A"]):
        mtimes_before = get_file_mtimes(tmp_path / "out")
        rows = [{"plant_id": plant_id, "ts": hour(0)} for plant_id in plant_ids]
        write_table(
            tmp_path / "plant_hours.parquet" / f"{batch_no}.parquet",
            "plant_hours",
            rows,
        )
        report_df = job.catch_up(stream_table(spark, str(tmp_path), "plant_hours"))
    assert collect_sorted(
        report_df.where("duplicate_ts > 0"), "plant_id", "n_rows"
    ) == [("A", 2)]
    assert len(mtimes_before) > 3
    assert len(mtimes_before - get_file_mtimes(tmp_path / "out")) == 1


@pytest.mark.parametrize("broadcasts", [True, False])
def test_generation_weather_join(spark, folder, tmp_path, request, broadcasts):
    nearest_stations_df = station_candidates(spark, folder).where("station_rank = 0")
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    job = GenerationWeatherJoin(spark, str(tmp_path / "out"), nearest_stations_df)
    tables = ("generation_cells", "weather_readings")
    for part in range(2):
        mtimes_before = get_file_mtimes(tmp_path / "out")
        for table in tables:
            write_landing_file(folder, tmp_path, table, part, 2)
        job.catch_up(*(stream_table(spark, str(tmp_path), table) for table in tables))
    assert_same_rows(job.result(), run_sql(streams_sql.LIVE_JOIN, folder))

    # Replay the last micro-batch, as would happen after a restart.
    replayed_dfs = (
        read_with_table_schema(spark, f"{tmp_path}/{table}.parquet/1.parquet", table)
        for table in tables
    )
    job.store(job.changes(*replayed_dfs), 1)
    assert_same_rows(job.result(), run_sql(streams_sql.LIVE_JOIN, folder))
    assert mtimes_before < get_file_mtimes(tmp_path / "out")


def test_station_file_with_lexicographically_smaller_path_supersedes_existing_file(
    spark, tmp_path
):
    def make_csv(station_id: str, n_readings: int) -> bytes:
        return make_station_file(
            station_id, [make_reading_line(hour(i), 1, 2, 3) for i in range(n_readings)]
        )

    def ingest_and_count(files: dict[str, bytes]) -> dict:
        return dict(
            job.ingest(write_files(tmp_path / "landing", files))
            .groupBy("file_path")
            .count()
            .collect()
        )

    job = StationFileIngest(spark, str(tmp_path / "out"))
    first_batch = {
        "2023/m.csv": make_csv("A", 3),
        "2023/n.csv": make_csv("B", 2),
        "2023/o.csv": make_csv("C", 1),
    }
    assert ingest_and_count(first_batch | {"stray.csv": make_csv("D", 1)}) == {
        "2023/m.csv": 3,
        "2023/n.csv": 2,
        "2023/o.csv": 1,
    }
    mtimes_before = get_file_mtimes(tmp_path / "out")
    second_batch = {
        "2023/a.csv": make_csv("A", 1),
        "2023/z.csv": make_csv("B", 9),
        "2023/b.csv": make_csv("C", 0),
    }
    assert ingest_and_count(second_batch | {"2022/z.csv": make_csv("B", 4)}) == {
        "2023/a.csv": 1,
        "2023/n.csv": 2,
        "2022/z.csv": 4,
    }
    third_batch = {
        "2023/c.csv": make_csv("C", 5),
        "2023/_a.csv": make_csv("A", 7),
        "2023/empty.csv": b"",
    }
    assert ingest_and_count(third_batch) == {
        "2023/_a.csv": 7,
        "2023/n.csv": 2,
        "2022/z.csv": 4,
    }
    assert mtimes_before < get_file_mtimes(tmp_path / "out")
    assert {reason for _, reason in collect_sorted(job.rejected())} == {
        "ignored_path",
        "superseded",
        "empty",
    }
    assert_same_rows(
        job.rejected(),
        StationFiles(read_files(spark, str(tmp_path / "landing"))).rejected(),
    )
