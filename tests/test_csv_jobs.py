"""Tests for writing prepared CSV files and using them to train, evaluate and predict. All files are synthetic."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from sunfleet.columns import MODEL_MEASURES
from sunfleet.models.forests import DecisionTree
from sunfleet.operators.splits import TimeSplit
from sunfleet.plans.training import TrainingOptions, run_training
from sunfleet.queries import ingest, ingest_sql, serving, serving_sql
from sunfleet.sources.prepared_files import SHORT_HEADERS
from tests.builders import hour
from tests.support import assert_same_rows, get_data_dir, run_sql

OPTIONS = TrainingOptions([DecisionTree([6])], TimeSplit(), min_rows=100)
MEASURE_SHORT_HEADERS = {name: SHORT_HEADERS[name] for name in MODEL_MEASURES}


def test_prepared_file_scores_match_reference_sql(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    for table in ("stored_scalers", "stored_models", "history_files"):
        (tmp_path / f"{table.replace('history', 'prepared')}.parquet").symlink_to(
            f"{data_dir}/{table}.parquet"
        )
    plant_hours = run_sql(
        f"SELECT line_no::BIGINT AS row_id, * FROM ({ingest_sql.PREPARED_FILE_ROWS})",
        str(tmp_path),
    )
    pq.write_table(plant_hours, tmp_path / "plant_hours.parquet")
    result_df = serving.evaluate_from_prepared_files(spark, data_dir)
    expected_df = spark.createDataFrame(
        run_sql(serving_sql.STORED_MODEL_SCORES, str(tmp_path))
    )
    expected_df = expected_df.join(
        result_df.where("status = 'missing_column'"), "plant_id", "left_anti"
    )
    assert not expected_df.isEmpty()
    assert_same_rows(
        result_df.where("status = 'evaluated'").drop("status"), expected_df
    )
