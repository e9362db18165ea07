"""Shortfall job: detect periods in which a plant generated far less than expected for the weather.

These periods suggest outages, curtailment or soiling. The job publishes the CSV reports ``periods`` and
``skipped_plants`` to ``shortfalls`` under the results directory. For CSV input it also writes ``rejected_files``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import TREE_MODEL
from sunfleet.models.model import AnyModel, predict_validated
from sunfleet.models.store import load_artifacts
from sunfleet.operators.relational import summarize, with_columns
from sunfleet.plans.prediction import PredictionRun, asking_for, start_prediction
from sunfleet.session import run_concurrently
from sunfleet.sinks.reports import publishing
from sunfleet.sources.history import open_history
from sunfleet.workspace import materialize

JOB = "shortfalls"
MIN_SHARE = 0.8
# A day must fall below its threshold by more than this (in MWh), so rounding errors never count as a shortfall.
_TOLERANCE = 1e-6
_DAILY_TOTAL_COLUMNS = ("n_rows", "expected_mwh", "metered_mwh")
_SUM_EXPRS = [f"sum({name}) AS {name}" for name in _DAILY_TOTAL_COLUMNS]


def daily_energy(run: PredictionRun) -> DataFrame:
    """Sum `expected_mwh` and `metered_mwh` by plant and `day`, ignoring rows with null generation.

    Scoring failures are reported in `error`. Each scoring task pre-aggregates by day, so row-level predictions are
    never shuffled or stored.
    """

    def predict_daily_totals(
        model: AnyModel, matrix: np.ndarray, rows: pa.Table
    ) -> dict:
        days, day_indices = np.unique(rows["day"].to_numpy(), return_inverse=True)
        column_weights = (
            None,
            predict_validated(model, matrix),
            rows["generation"].to_numpy(),
        )
        return {"day": days} | {
            name: np.bincount(day_indices, weights)
            for name, weights in zip(_DAILY_TOTAL_COLUMNS, column_weights, strict=True)
        }

    metered_df = run.rows.where("generation IS NOT NULL").selectExpr(
        "*", "date(ts) AS day"
    )
    output_schema = "day date, n_rows bigint, expected_mwh double, metered_mwh double"
    partial_totals_df = run.scorer.apply(
        metered_df, ["row_id", "day", "generation"], predict_daily_totals, output_schema
    )
    return summarize(
        partial_totals_df, ["plant_id", "day"], *_SUM_EXPRS, "min(error) AS error"
    )


def find_shortfall_periods(
    daily_df: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Group consecutive days on which a plant's metered energy was below `min_share` of expected into periods."""
    shortfall_days_df = daily_df.where(
        f"{min_share}D * expected_mwh - metered_mwh > {_TOLERANCE}"
    )
    islands_df = shortfall_days_df.selectExpr(
        "*", "day - row_number() OVER (PARTITION BY plant_id ORDER BY day) AS run"
    )
    period_exprs = (
        "min(day) AS first_day",
        "max(day) AS last_day",
        "int(count(*)) AS n_days",
    )
    periods_df = summarize(islands_df, ["plant_id", "run"], *period_exprs, *_SUM_EXPRS)
    return periods_df.selectExpr(
        "* EXCEPT (run)", "expected_mwh - metered_mwh AS lost_mwh"
    )


def run_shortfalls(
    spark: SparkSession,
    history_location: str,
    store_location: str,
    results_dir: str,
    model_name: str = TREE_MODEL,
    min_share: float = MIN_SHARE,
    input_format: str = "parquet",
) -> DataFrame:
    """Score the full history with the stored `model_name` models, publish the reports and return the shortfall periods.

    No size or data quality checks are applied. Missing generation is never treated as zero, and a day with no
    generation readings ends a period.
    """
    history = open_history(spark, history_location, input_format)
    requests = asking_for(with_columns(history.rows, {"batch_id": "0L"}), model_name)
    run = start_prediction(requests, load_artifacts(spark, store_location))
    daily_df = materialize(daily_energy(run))
    failed_df = daily_df.where("error IS NOT NULL").selectExpr(
        "plant_id", "'failed_scoring' AS reason"
    )
    periods_df = materialize(
        find_shortfall_periods(
            daily_df.join(failed_df, "plant_id", "left_anti"), min_share
        )
    )
    with publishing(spark, results_dir, JOB) as reports:
        run_concurrently(
            spark,
            lambda: reports.write_in_order(
                periods_df, "periods", ["plant_id", "first_day"]
            ),
            lambda: reports.write(
                run.unserved().select(*failed_df.columns).union(failed_df),
                "skipped_plants",
            ),
            lambda: reports.write(history.rejected_files, "rejected_files"),
        )
    return periods_df
