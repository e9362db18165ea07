"""Tests for writing output partitioned by plant."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from sunfleet.session import default_settings
from sunfleet.sinks.folder_files import write_partitioned_files
from sunfleet.sinks.plant_folders import PlantPartitionedDataset
from sunfleet.sinks.runs import write_partitioned
from tests.builders import hour, make_df_from_tuples
from tests.support import assert_same_rows

SCHEMA = (
    "row_id bigint, plant_id string, ts timestamp_ntz, note string, generation double"
)
# Synthetic values that a CSV writer could corrupt through incorrect quoting, escaping, trimming or encoding.
NOTES = [
    None,
    "",
    " padded ",
    "1,5",
    'a "quote"',
    "two\nlines",
    "cr\r",
    "ação",
    "\\",
    "#",
]
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@pytest.fixture(scope="module")
def rows(spark):
    timestamps = [None, datetime(1000, 1, 2), *map(hour, range(10))]
    plant_ids = ["A/b", "a/b", "a/b ", "É"]
    return make_df_from_tuples(
        spark,
        SCHEMA,
        [
            (n, plant_ids[n % 4], timestamps[n % 11], NOTES[n % 10], n / 7 or None)
            for n in range(90)
        ],
    )


def test_plant_partitions_use_arrow_writer_instead_of_hadoop(spark, rows, tmp_path):
    dataset = PlantPartitionedDataset(spark, str(tmp_path))
    with default_settings(spark, SMALL_BATCH_CONF):
        dataset.replace(rows)
    assert_same_rows(dataset.read(SCHEMA), rows)
    writers = {
        pq.read_metadata(file).created_by.split()[0]
        for file in tmp_path.glob("run=*/plant=*/*")
    }
    assert writers == {"parquet-cpp-arrow"}


def test_partitioned_write_is_idempotent(spark, rows, tmp_path):
    sorted_df = (
        rows.selectExpr("*", "nullif(hex(plant_id), hex('É')) AS plant")
        .coalesce(1)
        .sortWithinPartitions("plant")
    )
    for _ in range(2):
        write_partitioned_files(sorted_df, str(tmp_path), "plant", "parquet")
    assert_same_rows(
        spark.read.schema(sorted_df.schema).parquet(str(tmp_path)), sorted_df
    )


def test_csv_partitions_are_byte_identical_to_spark_output(spark, rows, tmp_path):
    sorted_df = (
        rows.selectExpr("*", "hex(plant_id) AS plant")
        .coalesce(1)
        .sortWithinPartitions("plant", "row_id")
    )
    with default_settings(spark, SMALL_BATCH_CONF):
        write_partitioned(
            sorted_df, str(tmp_path / "by_task"), ["plant"], "csv", is_sorted=True
        )
    write_partitioned(sorted_df, str(tmp_path / "by_spark"), ["plant"], "csv")
    task_output, spark_output = (
        {
            file.parent.name: file.read_bytes()
            for file in (tmp_path / name).glob("*/*.csv")
        }
        for name in ("by_task", "by_spark")
    )
    assert len(task_output) == 4
    assert task_output == spark_output


def test_sort_parallelism_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sunfleet.session.ROWS_PER_SORT", 10)
    timestamps = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59),
        *map(hour, range(200)),
        datetime(9999, 12, 30),
        None,
    ]
    df = make_df_from_tuples(
        spark,
        SCHEMA,
        [(-n, "A", ts, None, 1.0) for n, ts in enumerate(timestamps)]
        + [(1, None, None, "", 1.0)],
    )
    dataset = PlantPartitionedDataset(spark, str(tmp_path))
    dataset.replace(df)
    files = sorted(tmp_path.glob("run=*/plant=A_*/part-*"))
    assert len(files) >= 20
    written_ids = [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["row_id"].to_pylist()
    ]
    assert written_ids == [-n for n in range(len(timestamps))]
    assert_same_rows(dataset.read(SCHEMA), df)
