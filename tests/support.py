"""Test helpers for comparing results and running the reference SQL queries."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting the rows so that floating-point noise does not affect their order."""
    non_float_columns = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    pdf = pd.DataFrame(
        {
            name: (
                [repr(value) for value in column.to_pylist()]
                if name in non_float_columns
                else column.to_numpy()
            )
            for name, column in zip(table.column_names, table.columns, strict=True)
        }
    )
    sort_columns = [
        *non_float_columns,
        *(name for name in table.column_names if name not in non_float_columns),
    ]
    return pdf.loc[pdf.round(6).sort_values(sort_columns).index].reset_index(drop=True)


def _get_type_name(column: pa.ChunkedArray) -> str:
    return "list" if pa.types.is_list(column.type) else str(column.type)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    for name in actual.column_names:
        assert _get_type_name(actual[name]) == _get_type_name(
            expected[name]
        ), f"{name}: {actual[name].type} != {expected[name].type}"
        if pa.types.is_floating(actual[name].type):
            matches = np.isclose(
                actual_pdf[name],
                expected_pdf[name],
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            matches = (actual_pdf[name] == expected_pdf[name]).to_numpy()
        assert (
            matches.all()
        ), f"{name} differs:\n{actual_pdf[~matches].head(2).to_string()}\n{expected_pdf[~matches].head(2).to_string()}"
        assert (
            actual[name].null_count == expected[name].null_count
        ), f"{name} holds NaN in place of null"


def get_file_mtimes(folder: Path) -> set[tuple[Path, int]]:
    return {(path, path.stat().st_mtime_ns) for path in folder.rglob("part-*")}


def read_csv_folder(folder: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(folder.rglob("*.csv"))), ignore_index=True)


def get_latest_run_dir(results_dir: Path, job_name: str) -> Path:
    """Return the report directory of a job's latest published run, without using Spark."""
    return (
        results_dir
        / job_name
        / max((results_dir / job_name).glob("_published/[0-9]*[0-9]"))
        .read_text()
        .strip()
    )


def read_report(results_dir: Path, job_name: str, report_name: str) -> pd.DataFrame:
    return read_csv_folder(get_latest_run_dir(results_dir, job_name) / report_name)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
