"""Command-line interface: ``sunfleet prepare | intake | train | evaluate | predict | explain | shortfalls``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunfleet.columns import MIN_TRAINING_ROWS, TREE_MODEL, UNUSED_VALUE_COLUMNS
from sunfleet.errors import (
    ConcurrentRunError,
    MissingArtifactError,
    UnreachableFilesError,
)
from sunfleet.models.boosting import GradientBoosting
from sunfleet.models.forests import DecisionTree, RandomForest
from sunfleet.models.power_curve import PowerCurve
from sunfleet.models.ridge import Ridge
from sunfleet.models.similar_hours import similar_hours
from sunfleet.plans.evaluation import run_evaluation
from sunfleet.plans.explanation import run_explanation
from sunfleet.plans.matching import MatchOptions
from sunfleet.plans.prediction import run_prediction
from sunfleet.plans.preparation import prepare_from_files
from sunfleet.plans.shortfalls import MIN_SHARE, run_shortfalls
from sunfleet.plans.training import TrainingOptions, run_training
from sunfleet.session import build_session
from sunfleet.sources.history import INPUT_FORMATS
from sunfleet.streaming.history_intake import HistoryIngest
from sunfleet.workspace import scratch_scope

FAMILIES = {
    family().name: family
    for family in (
        DecisionTree,
        RandomForest,
        GradientBoosting,
        Ridge,
        PowerCurve,
        similar_hours,
    )
}


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = MatchOptions(
        args.stations_per_plant,
        args.max_zero_ratio,
        not args.own_hours,
        args.generation_zone,
    )
    return prepare_from_files(
        spark,
        args.workbooks,
        args.stations,
        args.output,
        options,
        output_format=args.format,
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = TrainingOptions(
        [FAMILIES[name]() for name in args.families],
        min_rows=args.min_rows,
        further_columns=args.further_columns,
        dropped_columns=args.drop,
    )
    return run_training(
        spark, args.input, args.store, args.output, options, args.format
    )


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_evaluation(
        spark,
        args.input,
        args.store,
        args.output,
        min_rows=args.min_rows,
        input_format=args.format,
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_prediction(
        spark, args.input, args.store, args.output, args.plant, args.model, args.format
    )


def _run_intake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = HistoryIngest(spark, args.output)
    if not args.every:
        return job.ingest(args.input)
    job.watch(args.input, args.every).awaitTermination()
    return job.result()


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_explanation(
        spark, args.input, args.store, args.output, args.model, args.format
    )


def _run_shortfalls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_shortfalls(
        spark,
        args.input,
        args.store,
        args.output,
        args.model,
        args.min_share,
        args.format,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunfleet", description="Forecast the hourly output of solar plants."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    prepare = jobs.add_parser(
        "prepare",
        help="match plants to weather stations and write their hourly datasets",
    )
    prepare.set_defaults(job=_run_prepare)
    prepare.add_argument(
        "--workbooks", required=True, help="folder or archive of generation workbooks"
    )
    prepare.add_argument(
        "--stations",
        required=True,
        help="folder or archive of <year>/<station>.csv files",
    )
    prepare.add_argument(
        "--output", required=True, help="folder for the datasets and reports"
    )
    prepare.add_argument(
        "--format",
        choices=INPUT_FORMATS,
        default="parquet",
        help="format of the datasets",
    )
    prepare.add_argument(
        "--stations-per-plant", type=int, default=MatchOptions.n_stations
    )
    prepare.add_argument(
        "--max-zero-ratio", type=float, default=MatchOptions.max_zero_ratio
    )
    prepare.add_argument(
        "--own-hours",
        action="store_true",
        help="do not require hours shared by all candidates",
    )
    prepare.add_argument(
        "--generation-zone", help="time zone of the generation hours, if not UTC"
    )

    intake = jobs.add_parser(
        "intake",
        help="validate the plants' history files, and store or quarantine each",
    )
    intake.set_defaults(job=_run_intake)
    intake.add_argument(
        "--input", required=True, help="folder or archive in which the files land"
    )
    intake.add_argument(
        "--output",
        required=True,
        help="folder for the history, the quarantine and the records",
    )
    intake.add_argument(
        "--every", help='keep watching at this interval, such as "1 minute"'
    )

    train = jobs.add_parser(
        "train", help="tune, test and store models for every eligible plant"
    )
    evaluate = jobs.add_parser(
        "evaluate", help="score the stored models on the last fifth of the history"
    )
    predict = jobs.add_parser(
        "predict", help="predict generation from new weather rows"
    )
    explain = jobs.add_parser(
        "explain", help="show what each kind of input adds to every prediction"
    )
    shortfalls = jobs.add_parser(
        "shortfalls", help="find the periods in which plants produced far too little"
    )
    model_jobs = {
        train: _run_train,
        evaluate: _run_evaluate,
        predict: _predict,
        explain: _run_explain,
        shortfalls: _run_shortfalls,
    }
    for command, job in model_jobs.items():
        command.set_defaults(job=job)
        command.add_argument("--input", required=True, help="hourly rows")
        command.add_argument(
            "--format",
            choices=INPUT_FORMATS,
            default="parquet",
            help="format of the input",
        )
        command.add_argument("--store", required=True, help="model store")
        command.add_argument("--output", required=True, help="folder for the results")
    for command in (train, evaluate):
        command.add_argument(
            "--min-rows",
            type=int,
            default=MIN_TRAINING_ROWS,
            help="usable rows that a plant needs",
        )
    train.add_argument(
        "--families",
        nargs="+",
        choices=FAMILIES,
        default=[DecisionTree.name, RandomForest.name],
    )
    train.add_argument(
        "--further-columns",
        action="store_true",
        help="learn from each plant's other columns too",
    )
    train.add_argument(
        "--drop",
        nargs="*",
        default=UNUSED_VALUE_COLUMNS,
        help="further columns to leave out",
    )
    predict.add_argument(
        "--plant", help="predict only this plant, and fail if its model is missing"
    )
    for command in (predict, explain):
        command.add_argument("--model", help="use this model for all rows")
    shortfalls.add_argument(
        "--model", default=TREE_MODEL, help="the model that tells what to expect"
    )
    shortfalls.add_argument(
        "--min-share",
        type=float,
        default=MIN_SHARE,
        help="a day under this share is short",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.job(spark, args).show(truncate=False)
    except (
        FileNotFoundError,
        MissingArtifactError,
        UnreachableFilesError,
        ConcurrentRunError,
    ) as error:
        print(f"sunfleet: {error}", file=sys.stderr)
        return 1
    return 0
