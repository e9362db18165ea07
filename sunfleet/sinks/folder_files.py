"""Partitioned file writer for high-cardinality keys that writes directly from Spark tasks.

Spark's built-in writer creates a Hadoop writer for every partition directory and, on a local file system, spawns several
processes to set permissions. With only a few hundred rows per directory, that overhead dominates the write. This module
writes through Arrow instead, producing the same layout and formats as Spark's writer.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_csv

from sunfleet import storage
from sunfleet.session import ship_package
from sunfleet.sinks import csv

_ROW_GROUP_BYTES = 32 * 2**20
# Spark reads this partition value as null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_FileWriter = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]


def _write_parquet(file: pa.NativeFile, parts: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(parts)
    buffer = []
    buffered_bytes = 0
    with pq.ParquetWriter(file, first_batch.schema, store_schema=False) as writer:
        for batch in chain([first_batch], parts):
            if buffered_bytes >= _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        writer.write_table(pa.Table.from_batches(buffer))


def _write_csv_lines(
    header: str, file: pa.NativeFile, parts: Iterator[pa.RecordBatch]
) -> None:
    file.write(f"{header}\n".encode())
    for batch in parts:
        lines = pa.ListArray.from_arrays(
            [0, len(batch)], batch["line"].cast(pa.binary())
        )
        file.write(pc.binary_join(lines, b"\n")[0].as_py() + b"\n")


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at key boundaries, yielding (key value, slice) pairs with the key column dropped."""
    for batch in batches:
        runs = pc.run_end_encode(batch[key])
        data = batch.drop_columns(key)
        for value, (start, end) in zip(
            runs.values.to_pylist(),
            pairwise([0, *runs.run_ends.to_pylist()]),
            strict=True,
        ):
            yield _NULL_PARTITION_VALUE if value is None else value, data.slice(
                start, end - start
            )


def _write_partition_files(
    path: str,
    key: str,
    ending: str,
    write: _FileWriter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, root = storage.resolve_arrow_path(path)
    file_name = f"part-{TaskContext.get().partitionId():05}.{ending}"
    n_files = 0
    for value, group in groupby(_split_batches_by_key(batches, key), key=itemgetter(0)):
        partition_dir = f"{root}/{key}={value}"
        temp_path = f"{partition_dir}/.{uuid.uuid4().hex}.draft"
        file_system.create_dir(partition_dir)
        with file_system.open_output_stream(temp_path) as file:
            write(file, map(itemgetter(1), group))
        file_system.move(temp_path, f"{partition_dir}/{file_name}")
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})


def write_partitioned_files(
    df: DataFrame, path: str, key: str, file_format: str
) -> None:
    """Write Parquet or CSV files to ``<path>/<key>=<value>``, preserving row order. `path` must be accessible to Arrow.

    Each Spark partition must be sorted by `key` first, and key values must be strings valid in directory names. Completed
    files are renamed using the partition ID, so a retried task overwrites its own output instead of duplicating rows.
    """
    spark, write = df.sparkSession, _write_parquet
    if file_format == "csv":
        data_columns = [name for name in df.columns if name != key]
        row_struct = struct(*(f"`{name}`" for name in data_columns))
        df = df.select(key, to_csv(row_struct, csv.WRITE_OPTIONS).alias("line"))
        header_df = spark.range(1).select(
            to_csv(struct(*map(lit, data_columns)), csv.WRITE_OPTIONS)
        )
        write = partial(_write_csv_lines, header_df.first()[0])
    ship_package(spark)
    write_files = partial(
        _write_partition_files,
        storage.require_path(spark, path),
        key,
        file_format,
        write,
    )
    df.mapInArrow(write_files, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()
