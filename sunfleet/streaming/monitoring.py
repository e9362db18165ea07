"""Streaming jobs that maintain the data quality report and forecast error metrics."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.functions.statistics import regression_metrics
from sunfleet.operators import quality
from sunfleet.operators.forecasts import FORECAST_KEY, REVISION_ORDER, with_actuals
from sunfleet.operators.relational import summarize, with_columns
from sunfleet.sinks.batch_log import BatchLog
from sunfleet.sinks.upsert import UpsertTable, by_day
from sunfleet.sources.tables import SCHEMAS
from sunfleet.streaming.job import MicroBatchJob
from sunfleet.workspace import materialize_with_metrics


def _bigint_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


class QualityMonitor(MicroBatchJob):
    """Incrementally updates each plant's data quality report as history rows arrive.

    A time-partitioned bitmap with one bit per plant and hour detects duplicate hours however far apart they arrive.
    Each batch reads only the affected partitions and adds its counts to the totals of the plants it contains.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        hours_schema = f"plant_id string, {_bigint_columns_ddl((*quality.BLOCK_KEYS[1:], 'hours_seen'))}"
        totals_ddl = _bigint_columns_ddl((*quality.BLOCK_COUNTS, "last_batch"))
        report_schema = f"plant_id string, {totals_ddl}, missing_columns array<string>, passed boolean"
        self._hours = BatchLog(
            spark, f"{output_dir}/seen_hours", hours_schema, "shiftright(block_no, 4)"
        )
        self._report = UpsertTable.hashed(
            spark, f"{output_dir}/quality_report", report_schema, "plant_id"
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        def compute_totals(counts: DataFrame) -> DataFrame:
            return quality.summarize_plant_quality(counts).selectExpr(
                "*", f"{batch_no}L AS last_batch"
            )

        def merge_totals(df: DataFrame) -> DataFrame:
            # Avoid double counting on replay: skip changes for plants whose totals already include this batch.
            is_added_expr = f"bool_or(NOT is_change AND last_batch = {batch_no}) OVER (PARTITION BY plant_id) AS is_added"
            return compute_totals(
                df.selectExpr("*", is_added_expr).where("NOT (is_change AND is_added)")
            )

        blocks, metrics = materialize_with_metrics(
            quality.count_checks_by_block(batch), self._hours.touched
        )
        previous_blocks = self._hours.earlier(metrics["touched"], batch_no)
        seen_hours = summarize(
            previous_blocks, quality.BLOCK_KEYS, "bit_or(hours_seen) AS known"
        )
        duplicate_exprs = {
            "duplicate_ts": "duplicate_ts + coalesce(bit_count(hours_seen & known), 0)"
        }
        self._report.merge(
            compute_totals(
                with_columns(
                    blocks.join(seen_hours, list(quality.BLOCK_KEYS), "left"),
                    duplicate_exprs,
                )
            ),
            merge_totals,
        )
        self._hours.append(blocks, batch_no)

    def result(self) -> DataFrame:
        return self._report.read().select(*quality.REPORT_COLUMNS)


class DailyErrors(MicroBatchJob):
    """Maintains daily error metrics per plant and model, comparing incoming forecasts with the metered `history`.

    A revision must retract the error of the forecast it replaces, so the latest forecast for each hour is stored
    with its actual, and the days affected by a batch are recomputed from those pairs.
    """

    def __init__(self, spark: SparkSession, output_dir: str, history: DataFrame):
        super().__init__(spark, output_dir)
        self.history = history
        pairs_schema = f"{SCHEMAS['forecast_log']}, actual double"
        daily_schema = "plant_id string, model_name string, calendar_day date, n_pairs bigint, mae double, rmse double"
        self._pairs = UpsertTable(
            spark, f"{output_dir}/latest_forecasts", pairs_schema, by_day("ts")
        )
        self._days = UpsertTable(
            spark, f"{output_dir}/daily_errors", daily_schema, by_day("calendar_day")
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        affected_partitions = self._pairs.upsert(
            with_actuals(batch, self.history), FORECAST_KEY, REVISION_ORDER
        )
        # Also write days with no forecast/actual pairs, to overwrite stale metrics from withdrawn forecasts.
        daily_errors = summarize(
            self._pairs.read(affected_partitions),
            ["plant_id", "model_name", "date(ts) AS calendar_day"],
            "count(forecast - actual) AS n_pairs",
            *regression_metrics("actual", "forecast", "mae", "rmse"),
        )
        self._days.overwrite_partitions(daily_errors)

    def result(self) -> DataFrame:
        return self._days.read().where("n_pairs > 0")
