"""Tests for directory listing, reading file splits and streaming file ingestion. All file contents are synthetic."""

import os
import subprocess
import sys
import time
from pathlib import Path
from textwrap import dedent

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from sunfleet.errors import UnreachableFilesError
from sunfleet.models.forests import DecisionTree
from sunfleet.operators.splits import TimeSplit
from sunfleet.plans.training import TrainingOptions, run_training
from sunfleet.queries import streams_sql
from sunfleet.session import default_settings
from sunfleet.sources import listing
from sunfleet.sources.files import (
    SPLIT_BYTES_CONFIG_KEY,
    Delivery,
    read_files,
    read_file_split,
)
from sunfleet.sources.history import read_history
from sunfleet.sources.prepared_files import PreparedFiles
from sunfleet.sources.station_files import StationFiles
from sunfleet.sources.tables import FILES_SCHEMA
from sunfleet.sources.workbooks import Workbooks
from sunfleet.streaming.history_intake import HistoryIngest
from sunfleet.streaming.station_files import StationFileIngest
from tests.builders import (
    make_file_rows,
    make_files_df,
    hour,
    make_prepared_file,
    make_plant_hours,
    write_files,
    write_table,
)
from tests.support import assert_same_rows, get_file_mtimes, collect_sorted, run_sql

VALID_FILE = make_prepared_file(make_plant_hours("A", 30))
FILE_WITH_DUPLICATES = make_prepared_file(make_plant_hours("A", 3) * 2)


class CountingFile(pa.BufferReader):
    n_read = 0

    def read_at(self, n_bytes, offset):
        self.n_read += n_bytes
        return super().read_at(n_bytes, offset)


@pytest.fixture
def small_ranges(spark):
    with default_settings(spark, {SPLIT_BYTES_CONFIG_KEY: "100"}):
        yield


@given(
    st.lists(st.sampled_from([b"\n", b"\r\n", b"a", b"long line"])).map(b"".join),
    st.integers(1, 12),
)
def test_splits_contain_each_line_exactly_once_for_any_split_size(content, split_size):
    splits = [
        read_file_split(pa.BufferReader(content), len(content), i, split_size)
        for i in range(len(content) // split_size + 1)
    ]
    assert [
        line for split in splits for line in split["file_bytes"].splitlines(True)
    ] == content.splitlines(True)
    assert {split["header"] for split in splits if split["file_bytes"]} == set(
        content.splitlines(True)[:1]
    )


def test_split_reader_limits_read_ahead_and_rejects_oversized_lines(monkeypatch):
    file = CountingFile(b"some line\n" * 100_000)
    assert len(read_file_split(file, file.size(), 3, 100_000)["file_bytes"]) == 100_000
    assert file.n_read < 115_000
    monkeypatch.setattr("sunfleet.sources.files.LONGEST_LINE_BYTES", 50)
    assert read_file_split(pa.BufferReader(b"x" * 100), 100, 0, 10) == {}


def test_file_splitting_preserves_rows_line_numbers_and_errors(spark, tmp_path):
    long_line = f"{hour(0)},1,2,{'é' * 300}\r\n\r\nnever,1\n".encode()
    contents = {
        "_plain_full.csv": VALID_FILE,
        "long_full.csv": b',GERACAO,"SHARE, %",NOTE\n'
        + long_line * 3
        + f"{hour(1)},3,4\r".encode(),
        "late_fault_full.csv": VALID_FILE + b"\xff",
        "early_fault_full.csv": b"\0" + VALID_FILE,
        "empty_full.csv": b"",
        "old/ignored_full.csv": VALID_FILE,
    }
    unsplit_reader = PreparedFiles(make_files_df(spark, contents))
    assert collect_sorted(
        unsplit_reader.rows(True).where("plant_id = 'long'"),
        "line_no",
        "other_columns['SHARE, %']",
    ) == [
        *((line_no, 2) for line_no in (2, 5, 8)),
        (11, 4),
    ]
    with default_settings(spark, {SPLIT_BYTES_CONFIG_KEY: "100"}):
        input_dir = write_files(tmp_path, contents)
        for split_reader in PreparedFiles.at(spark, input_dir), PreparedFiles(
            make_files_df(spark, contents)
        ):
            assert_same_rows(split_reader.rows(True), unsplit_reader.rows(True))
            assert_same_rows(split_reader.outcomes, unsplit_reader.outcomes)
    assert collect_sorted(unsplit_reader.rejected(), "reason") == [
        ("empty",),
        ("ignored_path",),
        ("not_text",),
        ("not_text",),
    ]


def test_single_file_is_read_once_across_multiple_tasks(spark, tmp_path, small_ranges):
    file = Path(write_files(tmp_path, {"A_full.csv": VALID_FILE}), "A_full.csv")
    splits = collect_sorted(
        Delivery.at(spark, str(file)).pieces(),
        "spark_partition_id()",
        "length(file_bytes)",
    )
    assert len({partition_id for partition_id, _ in splits}) > 3
    assert (sum(size for _, size in splits), max(size for _, size in splits) < 150) == (
        len(VALID_FILE),
        True,
    )
    reader = PreparedFiles.at(spark, str(tmp_path))
    file.write_bytes(b"")
    assert (
        reader.rows().count(),
        reader.columns().count(),
        reader.rejected().count(),
    ) == (30, 1, 0)


def test_all_readers_report_unreadable_files(spark, tmp_path):
    input_dir = write_files(tmp_path, {"A_full.csv": VALID_FILE, "2023/notes": b""})
    for name in ("B_full.csv", "b.xlsx", "2023/b.csv"):
        (tmp_path / name).symlink_to(tmp_path / "nowhere")
    files_df = read_files(spark, input_dir)
    readers = (
        PreparedFiles.at(spark, input_dir),
        PreparedFiles(files_df),
        Workbooks(files_df),
        StationFiles(files_df),
    )
    unreadable = [
        collect_sorted(reader.rejected().where("reason = 'unreadable'"), "file_path")
        for reader in readers
    ]
    assert unreadable == [
        [("B_full.csv",)],
        [("B_full.csv",)],
        [("b.xlsx",)],
        [("2023/b.csv",)],
    ]
    assert readers[0].rows().count() == 30


@pytest.mark.parametrize(
    "unseen", [{"_B_full.csv": b"1"}, {"old/.B": b"1"}, {"B_full.csv": b""}]
)
def test_rejects_directory_with_files_spark_would_skip(spark, tmp_path, unseen):
    write_files(tmp_path, {"A_full.csv": b"1", **unseen})
    mount = f"unseen{tmp_path.name[-1]}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./delivery", tmp_path.as_uri()
    )
    with pytest.raises(UnreachableFilesError, match="cannot see 1 files"):
        read_files(spark, f"viewfs://{mount}/delivery")
    with pytest.raises(UnreachableFilesError):
        HistoryIngest(spark, f"{tmp_path}/out").watch(f"viewfs://{mount}/delivery")


def test_new_files_are_listed_in_batches_and_offsets_are_replayable(
    tmp_path, monkeypatch
):
    def make_reader(quiet_seconds: int = 0) -> listing.FileArrivalStreamReader:
        dir_uris = (
            f"file:{write_files(tmp_path / name, {})}" for name in ("in", "ledger")
        )
        return listing.FileArrivalStreamReader(
            *dir_uris, listing.IngestLimits(20, quiet_seconds)
        )

    def read_batches(
        reader: listing.FileArrivalStreamReader, start: int, end: int
    ) -> list[list[str]]:
        partitions = reader.partitions({"manifests": start}, {"manifests": end})
        return [
            batch["file_path"].to_pylist()
            for partition in partitions
            for batch in reader.read(partition)
        ]

    monkeypatch.setattr(listing, "ENTRIES_PER_BATCH", 8)
    write_files(tmp_path / "in", {f"{i}": b"" for i in range(25)})
    initial_reader = make_reader()
    assert [initial_reader.latestOffset()["manifests"] for _ in range(3)] == [1, 2, 2]
    assert list(map(len, initial_batches := read_batches(initial_reader, 0, 2))) == [
        8,
        8,
        4,
        5,
    ]

    write_files(tmp_path / "in", {"7": b"grown", "_deep/.new": b""})
    assert make_reader(quiet_seconds=600).latestOffset() == {"manifests": 2}
    restarted_reader = make_reader()
    assert restarted_reader.latestOffset() == {"manifests": 3}
    assert (
        read_batches(restarted_reader, 0, 2),
        sorted(*read_batches(restarted_reader, 2, 3)),
    ) == (initial_batches, ["7", "_deep/.new"])


def test_running_streams_detect_new_empty_and_hidden_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {})
    history_job = HistoryIngest(spark, f"{tmp_path}/intake")
    station_job = StationFileIngest(spark, f"{tmp_path}/stations")
    queries = [
        job.watch(input_dir, "200 milliseconds") for job in (history_job, station_job)
    ]
    try:
        time.sleep(1)
        write_files(
            tmp_path / "in",
            {"_x_full.csv": VALID_FILE, ".x_full.csv": FILE_WITH_DUPLICATES},
        )
        write_files(tmp_path / "in", {"x_full.csv": b"", "2023/_.csv": b""})
        for query in queries * 2:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted(history_job.result(), "file_path", "status", "n_rows") == [
        (".x_full.csv", "quarantined", 6),
        ("2023/_.csv", "ignored_path", None),
        ("_x_full.csv", "accepted", 30),
        ("x_full.csv", "empty", None),
    ]
    assert collect_sorted(station_job.rejected(), "reason") == [
        ("empty",),
        *[("ignored_path",)] * 3,
    ]


def test_history_ingest_recovers_from_crash_and_matches_reference_sql(
    spark, tmp_path, monkeypatch, small_ranges
):
    out_of_range_file = make_prepared_file(
        [
            *make_plant_hours("B", 40),
            {"ts": hour(-1), "radiation": 5001, "humidity": -1},
        ]
    )
    first_batch = {
        "A_full.csv": VALID_FILE,
        "B_full.csv": out_of_range_file,
        "C_full.csv": b",GERACAO\n",
        "notes.txt": b"hello",
    }
    second_batch = {
        "D_full.csv": VALID_FILE + b"\0",
        "E_full.csv": make_prepared_file([]),
        "_full.csv": FILE_WITH_DUPLICATES,
        "a_full.csv": VALID_FILE,
    }
    job = HistoryIngest(spark, f"{tmp_path}/out")
    input_dir = write_files(tmp_path / "in", first_batch)
    job.ingest(input_dir)
    committed_mtimes = get_file_mtimes(tmp_path / "out")
    failed_batch_paths = []

    def store_then_fail(batch_df, batch_id):
        failed_batch_paths.extend(
            collect_sorted(batch_df.select("file_path").distinct())
        )
        HistoryIngest.store(job, batch_df, batch_id)
        raise InterruptedError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(job, "store", store_then_fail)
        job.ingest(write_files(tmp_path / "in", second_batch))
    result_df = job.ingest(
        write_files(tmp_path / "in", third_batch := {"F_full.csv": VALID_FILE})
    )
    write_table(
        tmp_path / "tables/history_files.parquet",
        FILES_SCHEMA,
        make_file_rows(first_batch | second_batch | third_batch),
    )
    assert_same_rows(
        result_df, run_sql(streams_sql.HISTORY_FILE_OUTCOMES, f"{tmp_path}/tables")
    )
    assert (
        {path for (path,) in failed_batch_paths},
        committed_mtimes < get_file_mtimes(tmp_path / "out"),
    ) == (second_batch.keys(), True)
    assert collect_sorted(job.issues().where("plant_id = 'B'"), "issue") == [
        ("above_max",),
        ("below_min",),
    ]


def test_corrected_file_clears_quarantine_and_invalid_update_preserves_history(
    spark, tmp_path
):
    headers = {"generation": "GERACAO", "radiation": "RADIACAO", "temperature": "PANEL"}
    job = HistoryIngest(spark, f"{tmp_path}/out")
    corrected_file = make_prepared_file(make_plant_hours("B", 200), headers)
    job.ingest(
        write_files(
            tmp_path / "in",
            {"A_full.csv": VALID_FILE, "B_full.csv": FILE_WITH_DUPLICATES},
        )
    )
    result_df = job.ingest(
        write_files(
            tmp_path / "in",
            {"A_full.csv": FILE_WITH_DUPLICATES, "B_full.csv": corrected_file},
        )
    )
    assert collect_sorted(result_df, "plant_id", "status", "n_rows") == [
        ("A", "quarantined", 6),
        ("B", "accepted", 200),
    ]
    assert collect_sorted(job.issues(), "plant_id", "issue") == [("A", "duplicate_ts")]
    for dataset, expected_counts in {
        "history": [("A", 30), ("B", 200)],
        "quarantine": [("A", 6)],
    }.items():
        assert (
            collect_sorted(
                read_history(spark, f"{tmp_path}/out/{dataset}")
                .groupBy("plant_id")
                .count()
            )
            == expected_counts
        )

    options = TrainingOptions(
        [DecisionTree([4])], TimeSplit(), min_rows=100, further_columns=True
    )
    training_result_df = run_training(
        spark, f"{tmp_path}/out/history", f"{tmp_path}/models", str(tmp_path), options
    )
    assert collect_sorted(training_result_df, "plant_id", "n_features") == [("B", 17)]


def test_ingest_raises_for_missing_directory_and_returns_no_rows_for_empty_directory(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        HistoryIngest(spark, f"{tmp_path}/out").ingest(f"{tmp_path}/in")
    assert (
        HistoryIngest(spark, f"{tmp_path}/out")
        .ingest(write_files(tmp_path / "in", {}))
        .collect()
        == []
    )


def test_package_is_shipped_to_tasks_and_stream_source_without_pythonpath(tmp_path):
    script = f"""
        import sys
        from pyspark.sql import SparkSession
        sys.path.insert(0, {str(Path(listing.__file__).parents[2])!r})
        from sunfleet.sources.files import Delivery
        settings = {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "1"}}
        spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
        arrivals = Delivery.arriving(spark, "in", "ledger").files()
        arrivals.writeStream.format("memory").queryName("arrived").start().processAllAvailable()
        print(spark.table("arrived").first().file_path)"""
    write_files(tmp_path / "in", {"_hidden": b""})
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        [sys.executable, "-c", dedent(script)],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
    )
    assert result.stdout.split() == [b"_hidden"], result.stderr[-2000:]
