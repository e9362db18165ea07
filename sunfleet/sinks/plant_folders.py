"""Datasets partitioned by plant, where writing a plant overwrites only that plant's partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, concat, expr, lit
from pyspark.sql.types import StructType

from sunfleet.functions.times import epoch_hours
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.session import get_sort_partition_count, get_compute_partition_count
from sunfleet.sinks.runs import RunTable, write_partitioned

# Plant IDs contain slashes and accents, and some differ only by case or a trailing space. The partition value is
# therefore a readable slug plus a hash of the exact ID, and the original ID is kept as a data column.
PLANT_PARTITION_EXPR = "left(regexp_replace(plant_id, '[^A-Za-z0-9]+', '-'), 48) || '_' || hex(xxhash64(plant_id))"
TIME_SORT_COLUMNS = ("ts", "row_id")

# All timestamps in the years 1 to 9999 are within this many hours of the Unix epoch.
_MAX_HOUR_OFFSET = 2**27


def _range_partition_key_sql(rows: DataFrame, sort_columns: Sequence[str]) -> str:
    """Build SQL for a numeric key ordered by `plant_no`, then by hour if the first sort column is a `timestamp_ntz`."""
    if not sort_columns or dict(rows.dtypes).get(sort_columns[0]) != "timestamp_ntz":
        return "plant_no"
    hour_expr = f"greatest(least({epoch_hours(f'`{sort_columns[0]}`')}, {_MAX_HOUR_OFFSET - 1}), {-_MAX_HOUR_OFFSET})"
    return f"plant_no * {2 * _MAX_HOUR_OFFSET} + {hour_expr}"


def _partition_and_sort(
    rows: DataFrame, sort_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows clustered by plant and sorted, with a `plant` partition column, and that column's distinct values.

    Range partitioning balances the tasks, so a large plant is written by several tasks as consecutive sorted files.
    Sorting is fast only when the key's 8-byte prefix determines the order. Plant IDs share prefixes, so a numeric
    surrogate key is used instead.
    """
    spark = rows.sparkSession
    n_buckets = get_compute_partition_count(rows.sparkSession)
    bucket_expr = f"pmod(xxhash64(plant_id), {n_buckets})"
    plant_no_expr = f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY plant_id) * {n_buckets}L + {bucket_expr} AS plant_no"
    plants, stats = Lookup.measured(
        summarize(rows, ["plant_id"], "count(*) AS n_rows").selectExpr(
            "*", f"{PLANT_PARTITION_EXPR} AS plant", plant_no_expr
        ),
        "coalesce(sum(n_rows), 0) AS n_rows",
    )
    sort_exprs = ["coarse_order", *map(asc_nulls_last, sort_columns)]
    sorted_df = (
        plants.select("plant_id", "plant", "plant_no")
        .attach(rows, ["plant_id"], "left")
        .selectExpr(
            *(f"`{name}`" for name in rows.columns),
            "plant",
            f"{_range_partition_key_sql(rows, sort_columns)} AS coarse_order",
        )
        .repartitionByRange(
            get_sort_partition_count(spark, stats["n_rows"]), *sort_exprs
        )
        .sortWithinPartitions(*sort_exprs)
    )
    return sorted_df.drop("coarse_order"), plants.table.select("plant")


def _get_plant_partitions(plants: DataFrame | None) -> DataFrame | None:
    return (
        None
        if plants is None
        else plants.select("plant_id")
        .distinct()
        .selectExpr(f"{PLANT_PARTITION_EXPR} AS plant")
    )


def write_csv_by_plant(rows: DataFrame, path: str) -> None:
    """Write rows to a new path as ``plant=<name>/part-*.csv``, sorted by timestamp within each plant."""
    write_partitioned(
        _partition_and_sort(rows, TIME_SORT_COLUMNS)[0],
        path,
        ["plant"],
        "csv",
        is_sorted=True,
    )


class PlantPartitionedDataset:
    """A Parquet or CSV dataset laid out as ``<path>/run=<name>/plant=<name>/part-*``.

    A published catalog maps each plant to its current run, so read through this class rather than from the files directly.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.table = RunTable(spark, path, ["plant"], file_format)

    def replace(
        self,
        rows: DataFrame,
        sort_columns: Sequence[str] = TIME_SORT_COLUMNS,
        emptied: DataFrame | None = None,
    ) -> None:
        """Overwrite the plants in `rows`, sorted by `sort_columns` (nulls last), and drop any other plants in `emptied`.

        All changes are committed atomically, and only after every task has succeeded.
        """
        self.table.replace(
            *_partition_and_sort(rows, sort_columns),
            _get_plant_partitions(emptied),
            is_sorted=True,
        )

    def read(
        self, schema: str | StructType, plants: DataFrame | None = None
    ) -> DataFrame:
        """Read the dataset, optionally filtered to `plants`. Returns an empty DataFrame if it was never written."""
        return self.table.read(schema, _get_plant_partitions(plants))

    def locate(self, plants: DataFrame) -> DataFrame:
        """Return the current partition directory (`folder`) of each given plant that exists in the dataset."""
        catalog_entries = plants.selectExpr(
            "plant_id", f"{PLANT_PARTITION_EXPR} AS plant"
        ).join(self.table.catalog(), "plant")
        partition_dir = concat(
            lit(self.table.path), expr("'/run=' || run || '/plant=' || plant")
        )
        return catalog_entries.select("plant_id", partition_dir.alias("folder"))
