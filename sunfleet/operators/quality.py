"""Data quality checks on plant history: required measures, duplicate timestamps and physical range limits."""

from pyspark.sql import DataFrame

from sunfleet.columns import (
    MIN_TRAINING_ROWS,
    MODEL_MEASURES,
    PHYSICAL_LIMITS,
    REQUIRED_MEASURES,
)
from sunfleet.functions import sql_literal_list
from sunfleet.functions.times import epoch_micros
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize

IS_USABLE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_MEASURES)

_MICROS_PER_HOUR = 3_600_000_000

BLOCK_KEYS = ("plant_id", "block_no", "past_the_hour")
_HOUR_BITMAP_SQL = "bit_or(shiftleft(1L, int(pmod(hour_no, 64))))"
_COUNTS = {
    "n_rows": "count(*)",
    "n_usable": f"count_if({IS_USABLE})",
    "duplicate_ts": f"count(*) - bit_count({_HOUR_BITMAP_SQL})",
    **{f"n_{name}": f"count({name})" for name in REQUIRED_MEASURES},
    **{limit.name: f"count_if({limit.crossed})" for limit in PHYSICAL_LIMITS},
}
BLOCK_COUNTS = tuple(_COUNTS)
VIOLATION_COUNTS = ("duplicate_ts", *(limit.name for limit in PHYSICAL_LIMITS))
REPORT_COLUMNS = ("plant_id", "n_rows", "missing_columns", *VIOLATION_COUNTS, "passed")


def _with_block_keys(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "*",
        f"{epoch_micros('ts')} AS micros",
        f"micros div {_MICROS_PER_HOUR} AS hour_no",
        f"micros % {_MICROS_PER_HOUR} AS past_the_hour",
        "shiftright(hour_no, 6) AS block_no",
    )


def count_checks_by_block(history: DataFrame) -> DataFrame:
    """Compute the counts for all checks and the `hours_seen` bitmap per plant and 64-hour block.

    The bitmap tracks a block's distinct timestamps with one bit per hour, so duplicates are found without shuffling
    every timestamp. Each sub-hour offset gets separate blocks, which keeps the count exact.
    """
    count_exprs = (f"{expr} AS {name}" for name, expr in _COUNTS.items())
    return summarize(
        _with_block_keys(history),
        BLOCK_KEYS,
        *count_exprs,
        f"{_HOUR_BITMAP_SQL} AS hours_seen",
    )


def summarize_plant_quality(block_counts_df: DataFrame) -> DataFrame:
    """Sum the output of `count_checks_by_block` per plant, and add `missing_columns` and a `passed` flag."""
    missing_exprs = ", ".join(
        f"if(n_{name} = 0, '{name}', NULL)" for name in REQUIRED_MEASURES
    )
    return summarize(
        block_counts_df,
        ["plant_id"],
        *(f"sum({name}) AS {name}" for name in BLOCK_COUNTS),
    ).selectExpr(
        "*",
        f"array_compact(array({missing_exprs})) AS missing_columns",
        f"size(missing_columns) = 0 AND {' + '.join(VIOLATION_COUNTS)} = 0 AS passed",
    )


def quality_report(history: DataFrame) -> DataFrame:
    """Return a pass/fail result per plant, with a violation count for each check. Nulls pass the range checks."""
    return summarize_plant_quality(count_checks_by_block(history)).selectExpr(
        *REPORT_COLUMNS
    )


def check_eligibility(
    history: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return each plant's training `status`: failed_quality, too_small or eligible. One invalid row fails the plant."""
    status_expr = f"""CASE WHEN NOT passed THEN 'failed_quality' WHEN n_usable < {min_rows} THEN 'too_small'
        ELSE 'eligible' END"""
    return summarize_plant_quality(count_checks_by_block(history)).selectExpr(
        "plant_id", "n_rows", "n_usable", f"{status_expr} AS status"
    )


def list_issues(quality_df: DataFrame) -> DataFrame:
    """Unpivot the output of `summarize_plant_quality` to one row per plant, `issue` and `column_name`.

    Plants without issues produce no rows.
    """

    def build_issue_sql(
        issue_type: str, column: str, n_rows: str = "NULL", limit: object = "NULL"
    ) -> str:
        return f"""struct('{issue_type}' AS issue, {column} AS column_name, bigint({n_rows}) AS n_rows,
            double({limit}) AS limit_value)"""

    violation_exprs = [
        build_issue_sql("duplicate_ts", "'ts'", "duplicate_ts"),
        *(
            build_issue_sql(limit.issue, f"'{limit.measure}'", limit.name, limit.value)
            for limit in PHYSICAL_LIMITS
        ),
    ]
    missing_expr = f"transform(missing_columns, name -> {build_issue_sql('missing_column', 'name')})"
    return quality_df.selectExpr(
        "plant_id",
        f"inline({missing_expr} || filter(array({', '.join(violation_exprs)}), found -> found.n_rows > 0))",
    )


def list_file_issues(df: DataFrame, file_columns_df: DataFrame) -> DataFrame:
    """Run `list_issues` for files. A column is missing if it is absent from `column_names`, not if it is all null."""
    missing_expr = f"array_except(array({sql_literal_list(REQUIRED_MEASURES)}), column_names) AS missing_columns"
    quality_df = summarize_plant_quality(count_checks_by_block(df)).drop(
        "missing_columns"
    )
    return list_issues(
        file_columns_df.selectExpr("plant_id", missing_expr).join(
            quality_df, "plant_id", "left"
        )
    )


def find_duplicate_hours(history: DataFrame) -> DataFrame:
    """Find duplicate (`plant_id`, `ts`) keys. `n_versions` is 1 for exact duplicates and higher if values conflict."""
    duplicate_blocks = Lookup.of(
        count_checks_by_block(history).where("duplicate_ts > 0").selectExpr(*BLOCK_KEYS)
    )
    versions_df = summarize(
        duplicate_blocks.attach(_with_block_keys(history), BLOCK_KEYS, "left_semi"),
        ["plant_id", "ts", *MODEL_MEASURES],
        "count(*) AS n_rows",
        "min(row_id) AS first_row_id",
        "max(row_id) AS last_row_id",
    )
    return summarize(
        versions_df,
        ["plant_id", "ts"],
        "sum(n_rows) - 1 AS n_extra",
        "count(*) AS n_versions",
        "min(first_row_id) AS first_row_id",
        "max(last_row_id) AS last_row_id",
    ).where("n_extra > 0")


def split_by_range(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the history into rows within all physical limits and out-of-range rows with their `issues`."""
    out_of_range = f"({' OR '.join(limit.crossed for limit in PHYSICAL_LIMITS)})"
    issue_exprs = ", ".join(
        f"""if({limit.crossed}, struct('{limit.measure}' AS column_name, '{limit.issue}' AS issue,
            {limit.measure} AS bad_value, {limit.value}D AS limit_value), NULL)"""
        for limit in PHYSICAL_LIMITS
    )
    return (
        history.where(f"{out_of_range} IS NOT TRUE"),
        history.where(out_of_range).selectExpr(
            "*", f"array_compact(array({issue_exprs})) AS issues"
        ),
    )
