"""Tables that tasks read directly from shared storage, for data that may be too large to broadcast."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame

from sunfleet import storage
from sunfleet.llm.worker_memory import release_worker_memory
from sunfleet.workspace import new_temp_path

# Parquet options for tables of packed arrays, which do not benefit from dictionary encoding.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size": str(2**18),
    "parquet.page.size.row.check.min": "1",
}


class SharedTable(NamedTuple):
    """A Parquet table whose `location` must be accessible from the executors through an Arrow file system."""

    location: str

    @classmethod
    def of(cls, df: DataFrame) -> "SharedTable":
        path = new_temp_path(df.sparkSession, "table")
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
        return cls(storage.require_path(df.sparkSession, path))

    def batches(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Stream the whole table from within a task, in batches of at most `batch_size` rows."""
        file_system, root = storage.resolve_arrow_path(self.location)
        for file_info in file_system.get_file_info(FileSelector(root)):
            if file_info.base_name.startswith("part-"):
                with pq.ParquetFile(
                    file_info.path, filesystem=file_system, pre_buffer=False
                ) as file:
                    yield from file.iter_batches(batch_size, use_threads=False)
                release_worker_memory()
