"""Append-only log of streamed rows, partitioned so each micro-batch reads only the dates it affects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sunfleet import storage
from sunfleet.operators.relational import conform_to_schema, empty_dataframe


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned as ``part=<partition>/batch_no=<n>``. `partition` is a date or integer SQL expression."""

    spark: SparkSession
    path: str
    schema: str
    partition: str

    @property
    def touched(self) -> str:
        """SQL aggregate that collects the distinct partition values to pass to `earlier`."""
        return f"collect_set(string({self.partition})) AS touched"

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: a replayed batch overwrites its previous attempt."""
        (
            conform_to_schema(batch_df, self.schema)
            .selectExpr(
                "*", f"string({self.partition}) AS part", f"{batch_id} AS batch_no"
            )
            .hint("rebalance", "part")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part", "batch_no")
            .parquet(self.path)
        )

    def earlier(self, partitions: Sequence[str], batch_id: int) -> DataFrame:
        """Read the rows written to the given partitions by batches before `batch_id`."""
        partition_dirs = sorted(
            {f"part={value}" for value in partitions}
            & set(storage.list_names(self.spark, self.path))
        )
        if not partition_dirs:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(
            f"{self.schema}, part string, batch_no bigint"
        ).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in partition_dirs))
        return df.where(f"batch_no < {batch_id}").drop("part", "batch_no")
