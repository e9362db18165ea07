"""Isolate the plants whose data fails a Spark computation, so that the remaining plants still get results."""

from collections.abc import Callable
from dataclasses import replace

from pyspark import errors
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sunfleet.models.data import TrainingData
from sunfleet.models.model import SMALL_ROW_GROUP_OPTIONS
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import union_all
from sunfleet.workspace import materialize

# If more plants than this fail, assume the computation itself is broken and re-raise to fail the job.
MOST_CULPRITS = 20

# Errors that an expression or Python function raises on bad data. Cluster and query plan failures are excluded.
_DATA_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.NumberFormatException,
    errors.PythonException,
    errors.SparkRuntimeException,
)


def _isolate_plants(data: TrainingData, plants: Lookup) -> TrainingData:
    """Materialize the rows of `plants` so Spark cannot evaluate a failing filter before dropping the other plants."""
    subset = data.only(plants)
    return replace(subset, rows=materialize(subset.rows))


def run_with_failure_isolation(
    data: TrainingData, compute: Callable[[TrainingData], DataFrame]
) -> DataFrame:
    """Run `compute` and materialize the result, returning a single `error` row for each plant that fails.

    A failed job does not identify the responsible plant, so the plants are bisected by hash until it is found. Each
    bisection costs two runs on progressively smaller subsets. There is no overhead if nothing fails.
    """
    results = []
    pending = [(data, 0)]
    n_failed_plants = 0
    while pending:
        subset, depth = pending.pop()
        try:
            results.append(materialize(compute(subset), **SMALL_ROW_GROUP_OPTIONS))
        except _DATA_ERRORS as error:
            bucket_expr = f"pmod(xxhash64(plant_id, {depth}), 2)"
            halves = [
                Lookup.of(subset.plants.table.where(f"{bucket_expr} = {bucket}"))
                for bucket in (0, 1)
            ]
            if sum(half.n_rows for half in halves) > 1:
                pending += [
                    (_isolate_plants(subset, half), depth + 1)
                    for half in halves
                    if half.n_rows
                ]
            elif (n_failed_plants := n_failed_plants + 1) <= MOST_CULPRITS:
                results.append(
                    subset.plants.table.select(
                        "plant_id", lit(str(error).strip()).alias("error")
                    )
                )
            else:
                raise
    return union_all(results)
