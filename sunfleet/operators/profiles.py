"""Profile the history with resampling and approximate aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sunfleet.columns import MODEL_MEASURES
from sunfleet.functions import sql_literal
from sunfleet.functions.times import month_start
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, union_all
from sunfleet.operators.splits import TEST_SHARE

# At this accuracy, the quantile sketch has a rank error of at most 0.1 percentage points.
_QUANTILE_ACCURACY = 1000
# A theta sketch of 2^14 hashes is exact up to that many values, and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def daily_sums(
    df: DataFrame, measures: Sequence[str] = ("generation", "radiation")
) -> DataFrame:
    """Resample each plant to gap-free daily sums. Days without rows or values are filled with 0."""
    aggregates = {
        "n_rows": "count(*)",
        **{f"{name}_sum": f"coalesce(sum({name}), 0)" for name in measures},
    }
    daily_df = summarize(
        df,
        ["plant_id", "date(ts) AS day"],
        *(f"{expr} AS {name}" for name, expr in aggregates.items()),
    )
    return (
        daily_df.selectExpr(
            "*", "lead(day) OVER (PARTITION BY plant_id ORDER BY day) AS next_day"
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(next_day, day), 1) - 1)) AS later",
        )
        .selectExpr(
            "plant_id",
            "date_add(day, later) AS calendar_day",
            *(f"if(later = 0, {name}, 0) AS {name}" for name in aggregates),
        )
    )


def combine_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union `plant_id`, `ts` and `generation` from each source, adding `source_table` and dropping null timestamps."""
    return union_all(
        df.selectExpr(
            f"{sql_literal(name)} AS source_table", "plant_id", "ts", "generation"
        ).where("ts IS NOT NULL")
        for name, df in sources.items()
    )


def monthly_totals(combined_df: DataFrame) -> DataFrame:
    """Aggregate row counts and generation per source, plant and month."""
    return summarize(
        combined_df,
        ["source_table", "plant_id", f"{month_start('ts')} AS month_start"],
        "count(*) AS n_rows",
        "count(generation) AS n_values",
        "sum(generation) AS generation_sum",
    )


def measure_quantiles(
    history: DataFrame,
    measures: Sequence[str] = MODEL_MEASURES,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of each plant's measures to help detect wrong units and stuck sensors."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch_exprs = ", ".join(
        f"""struct('{name}' AS measure_name, count({name}) AS n_values,
            percentile_approx({name}, array({probabilities}), {_QUANTILE_ACCURACY}) AS estimates)"""
        for name in measures
    )
    return (
        summarize(history, ["plant_id"], f"array({sketch_exprs}) AS sketches")
        .selectExpr("plant_id", "inline(sketches)")
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            "plant_id",
            "measure_name",
            f"array({', '.join(map(str, percentiles))})[place] AS pct",
            "n_values",
            "estimate",
        )
    )


def monthly_coverage(history: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct counts of plants and plant-hours per month."""
    approx_distinct = (
        f"theta_sketch_estimate(theta_sketch_agg(xxhash64({{}}), {_SKETCH_BITS}))"
    )
    return summarize(
        history,
        [f"{month_start('ts')} AS month_start"],
        "count(*) AS n_rows",
        f"{approx_distinct.format('plant_id')} AS approx_plants",
        f"{approx_distinct.format('plant_id, ts')} AS approx_plant_hours",
    )


def holdout_cutoffs(df: DataFrame, test_fraction: float = TEST_SHARE) -> DataFrame:
    """Return an approximate `cutoff_ts` per plant, with exact train and test row counts.

    Rows with the same timestamp always fall on the same side of the cutoff.
    """
    cutoff_expr = f"percentile_approx(ts, {1 - test_fraction}D, {_QUANTILE_ACCURACY}) AS cutoff_ts"
    return summarize(
        Lookup.of(summarize(df, ["plant_id"], cutoff_expr)).attach(
            df.selectExpr("plant_id", "ts"), ["plant_id"]
        ),
        ["plant_id"],
        "count(*) AS n_rows",
        "max(cutoff_ts) AS cutoff_ts",
        "count_if(ts <= cutoff_ts) AS n_train",
        "count_if(ts > cutoff_ts) AS n_test",
    )
