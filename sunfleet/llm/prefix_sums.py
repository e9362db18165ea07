"""Compute global prefix sums without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sunfleet.operators.relational import summarize
from sunfleet.workspace import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the sum of `value_expr` over all preceding rows when sorted by `order_by`.

    Rows are range-partitioned and summed within each partition. Only the per-partition totals go through a single
    task, and the resulting offsets are broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )
    offsets = summarize(
        partitioned, ["range_no"], f"sum({value_expr}) AS total"
    ).selectExpr(
        "range_no", "sum(total) OVER (ORDER BY range_no) - total AS range_start"
    )
    window_clause = f"OVER (PARTITION BY range_no ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return partitioned.join(broadcast(offsets), "range_no").selectExpr(
        *df.columns,
        f"range_start + sum({value_expr}) {window_clause} - ({value_expr}) AS {output_col}",
    )
