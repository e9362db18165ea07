"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunfleet.functions import exprs


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer recognize it as empty."""
    return spark.createDataFrame([], schema).limit(0)


def summarize(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by key columns or aliased expressions, and compute aliased SQL aggregates."""
    return df.groupBy(*exprs(*keys)).agg(*exprs(*aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    latest_df = summarize(
        df,
        keys,
        f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS winner",
    )
    return latest_df.selectExpr(*keys, "winner.*")


def with_columns(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column names to SQL expressions."""
    projection = {name: f"`{name}`" for name in df.columns} | dict(column_exprs)
    return df.selectExpr(*(f"{expr} AS `{name}`" for name, expr in projection.items()))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast exactly the columns in `schema`, in schema order, filling missing columns with nulls."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return df.selectExpr(
        *(
            f"CAST({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
    )
