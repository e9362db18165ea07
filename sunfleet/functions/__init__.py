"""Scalar and aggregate expression builders.

The builders take and return Spark SQL strings, so they can be nested and used in ``selectExpr``, ``where`` and
``spark.sql``. They use only built-in functions and are independent of the session time zone.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expr) for expr in expressions]


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression in a generator so Spark does not re-evaluate it for each filter on it."""
    return f"explode(array({expr}))"


def sql_literal(value: str) -> str:
    """Quote a string as a SQL literal. Dollar signs are also escaped to prevent ``${name}`` variable substitution."""
    return (
        "'"
        + value.translate({ord("\\"): r"\\", ord("'"): r"\'", ord("$"): r"\u0024"})
        + "'"
    )


def sql_literal_list(values: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(sql_literal(value) for value in values)
