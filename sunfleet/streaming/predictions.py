"""Streaming inference on incoming weather rows."""

from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import MODEL_KEY
from sunfleet.models.store import Artifacts
from sunfleet.operators.features import NO_EXTRA_FEATURES, ExtraFeatures
from sunfleet.operators.relational import union_all
from sunfleet.plans.prediction import IS_SCORABLE, asking_for, start_prediction
from sunfleet.session import run_concurrently, ship_package
from sunfleet.streaming.job import MicroBatchJob
from sunfleet.workspace import materialize

_REQUEST_COLUMNS_DDL = (
    "row_id bigint, plant_id string, model_name string, ts timestamp_ntz"
)


class LivePredictions(MicroBatchJob):
    """Appends a prediction for each request, or records the request as unscored with a reason.

    Missing values are imputed with the scalers' training means, so results do not depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        artifacts: Artifacts,
        extra_features: ExtraFeatures = NO_EXTRA_FEATURES,
    ):
        super().__init__(spark, output_dir)
        self.artifacts = artifacts
        self.extra_features = extra_features
        ship_package(spark)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        requests = asking_for(batch)
        run = start_prediction(
            requests, self.artifacts, self.extra_features, stored_means=True
        )
        reason_expr = "CASE WHEN ts IS NULL THEN 'no_timestamp' WHEN radiation IS NULL THEN 'no_radiation' ELSE status END"
        unscored = (
            run.spans.select(*MODEL_KEY, "status")
            .attach(requests, MODEL_KEY)
            .where(f"status != 'scored' OR NOT ({IS_SCORABLE})")
            .selectExpr(*requests.columns, f"{reason_expr} AS reason")
        )
        scored = materialize(run.predictions())
        failed = scored.where("predicted IS NULL").selectExpr(
            "row_id", *MODEL_KEY, "ts", "'failed_scoring' AS reason"
        )
        run_concurrently(
            self.spark,
            lambda: self.append(
                "predictions", scored.where("predicted IS NOT NULL"), batch_no
            ),
            lambda: self.append("unscored", union_all([unscored, failed]), batch_no),
        )

    def result(self) -> DataFrame:
        return self.appended(
            "predictions", f"{_REQUEST_COLUMNS_DDL}, predicted double, actual double"
        )

    def unscored(self) -> DataFrame:
        return self.appended("unscored", f"{_REQUEST_COLUMNS_DDL}, reason string")
