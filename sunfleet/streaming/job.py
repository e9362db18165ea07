"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sunfleet import storage
from sunfleet.operators.relational import empty_dataframe
from sunfleet.sources.files import Delivery
from sunfleet.sources.listing import IngestLimits
from sunfleet.workspace import scratch_scope


class MicroBatchJob(ABC):
    """Base class for a streaming query that maintains tables under `output_dir`.

    Arbitrarily late data is accepted, so no watermark could evict entries from Spark's state store. Jobs keep their
    state in time-partitioned tables instead. The last batch may be replayed after a restart.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.output_dir = spark, output_dir

    def changes(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream whose micro-batches are passed to `store`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Update the job's tables with one micro-batch from `changes`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. ``1 minute``). If unset, process available data and stop."""

        def store_batch(batch: DataFrame, batch_no: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch, batch_no)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.foreachBatch(store_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def append(
        self, table: str, df: DataFrame, batch_no: int, *partitions: str
    ) -> None:
        """Append rows to a table. Each batch has its own partition, so a replay overwrites the previous attempt."""
        df.write.mode("overwrite").partitionBy(*partitions).parquet(
            f"{self.output_dir}/{table}/batch_no={batch_no}"
        )

    def appended(self, table: str, schema: str) -> DataFrame:
        """Read all rows written to a table by `append`. The schema may include the `batch_no` partition column."""
        path = f"{self.output_dir}/{table}"
        if not storage.exists(self.spark, path):
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*StructType.fromDDL(schema).names)
        )


class FileStreamJob(MicroBatchJob):
    """Base class for jobs that ingest every file landing in a directory or archive, regardless of name or size."""

    def content(self, delivery: Delivery) -> DataFrame:
        """Return the delivered files in the format that `store` expects."""
        return delivery.files()

    def watch(
        self,
        location: str,
        interval: str = "1 minute",
        limits: IngestLimits = IngestLimits(),
    ) -> StreamingQuery:
        """Poll for new files every `interval` until the query is stopped. Raise if `location` does not exist."""
        delivery = Delivery.arriving(
            self.spark, location, f"{self.output_dir}/arrivals", limits
        )
        return self.start(self.content(delivery), interval=interval)

    def ingest(self, location: str, limits: IngestLimits = IngestLimits()) -> DataFrame:
        """Ingest all files that have landed since the last run, and return the result."""
        query = self.watch(location, "0 seconds", limits)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()
