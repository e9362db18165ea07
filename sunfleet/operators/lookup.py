"""Join lookup tables to large tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from sunfleet.functions import exprs
from sunfleet.session import get_task_slots, get_compute_partition_count
from sunfleet.workspace import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "sunfleet.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 128 * 2**20
JOIN_ROWS_PER_CHUNK = 1_000_000

# Replication of a key's lookup rows is not worth limiting while its total weight is below this many rows.
_CHEAP_REPLICATION_LIMIT = 2**22


def _size_in_bytes_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL estimating a value's size in bytes in a Spark row, which compressed file sizes would understate."""
    if isinstance(data_type, StringType):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        field_sizes = " + ".join(
            _size_in_bytes_sql(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
        return f"(16L + {field_sizes})"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_in_bytes_sql(f"map_entries({expr})", ArrayType(entry_type), depth)
    if isinstance(data_type, ArrayType):
        item, acc = f"item_{depth}", f"total_{depth}"
        item_size = _size_in_bytes_sql(item, data_type.elementType, depth + 1)
        return f"coalesce(aggregate({expr}, 24L, ({acc}, {item}) -> {acc} + {item_size}), 8L)"
    return "8L"


def _size_aggregates(df: DataFrame) -> tuple[str, str]:
    row_size = " + ".join(
        _size_in_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return "count(*) AS lookup_rows", f"coalesce(sum({row_size}), 0) AS lookup_bytes"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of plants, stations or files, with measured upper bounds on its size.

    `attach` broadcasts it only if the data the join reads fits within the broadcast limit. Otherwise both sides are
    shuffled and hot keys are salted.
    """

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        return cls.measured(df)[0]

    @classmethod
    def measured(cls, df: DataFrame, *metric_exprs: str) -> tuple[Lookup, dict]:
        """Materialize `df` and return the lookup with its metrics, including any extra aliased aggregates."""
        table, metrics = materialize_with_metrics(
            df, *_size_aggregates(df), *metric_exprs
        )
        return cls(table, metrics["lookup_rows"], metrics["lookup_bytes"]), metrics

    @property
    def is_small(self) -> bool:
        limit = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES)
        )
        return self.n_bytes <= int(limit)

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Use it when the other join side has few rows per key."""
        return broadcast(self.table) if self.is_small else self.table

    def where(self, condition: str) -> Lookup:
        return replace(self, table=self.table.where(condition))

    def select(self, *columns: str) -> Lookup:
        return replace(self, table=self.table.selectExpr(*columns))

    def within(self, other: Lookup, keys: Sequence[str]) -> Lookup:
        """Keep the rows whose key is in `other` (left semi join)."""
        return replace(
            self,
            table=self.table.join(other.select(*keys).hinted, list(keys), "left_semi"),
        )

    def without(self, other: Lookup, keys: Sequence[str]) -> Lookup:
        """Keep the rows whose key is not in `other` (left anti join)."""
        return replace(
            self,
            table=self.table.join(other.select(*keys).hinted, list(keys), "left_anti"),
        )

    def _as_joined(self, keys: Sequence[str], how: str) -> Lookup:
        """Remeasure only the data a join reads, since the stored size bounds ignore filters and projections."""
        table = (
            self.table.select(*keys).distinct()
            if how in ("left_semi", "left_anti")
            else self.table
        )
        return Lookup(table, *table.selectExpr(*_size_aggregates(table)).first())

    def attach(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` with the lookup table; `how` is inner, left, left_semi or left_anti."""
        lookup = self if self.is_small else self._as_joined(keys, how)
        if lookup.is_small:
            return df.join(broadcast(lookup.table), list(keys), how)
        df, lookup_df = salt_hot_keys(df, lookup.table, keys, JOIN_ROWS_PER_CHUNK)
        return df.join(lookup_df, [*keys, "chunk"], how).drop("chunk")


def _limit_replication(
    hot_keys: Lookup, lookup_df: DataFrame, keys: Sequence[str], weight: str
) -> Lookup:
    """Cap `n_chunks` where replicated lookup rows would outweigh a key's input rows, but not below the task slots."""
    task_slots = get_task_slots(lookup_df.sparkSession)
    if (
        not hot_keys.n_rows
        or hot_keys.table.where(f"n_chunks > {task_slots}").isEmpty()
    ):
        return hot_keys
    row_weights_df = lookup_df.selectExpr(*keys, f"{weight} AS weight").join(
        hot_keys.select(*keys).hinted, list(keys), "left_semi"
    )
    key_weights_df = row_weights_df.groupBy(*keys).agg(*exprs("sum(weight) AS weight"))
    max_replicas = (
        f"greatest(n_rows, {_CHEAP_REPLICATION_LIMIT}) div greatest(weight, 1)"
    )
    n_chunks_expr = (
        f"int(least(n_chunks, greatest({task_slots}, {max_replicas}))) AS n_chunks"
    )
    return Lookup.of(
        hot_keys.table.join(key_weights_df, list(keys), "left").selectExpr(
            *keys, n_chunks_expr
        )
    )


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_chunk: int,
    key_counts: Lookup | None = None,
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `chunk` salt column to both join sides to spread each hot key across multiple tasks.

    A key with more than `rows_per_chunk` rows is split into chunks of about that size, up to a few per shuffle
    partition, and its lookup rows are replicated for each chunk. All other keys have one chunk. Pass `key_counts` to
    skip the counting pass if each key's `n_rows`, or an upper bound on it, is known.

    `weight` is a SQL expression for the size of a lookup row, measured in input rows. Keys with heavy lookup rows get
    fewer, larger chunks, so the replicated data grows with the size of either side rather than with their product.
    """
    is_hot = f"n_rows > {rows_per_chunk}"
    n_chunks_expr = f"int(least(ceil(n_rows / {rows_per_chunk}), {4 * get_compute_partition_count(df.sparkSession)})) AS n_chunks"
    if key_counts and key_counts.is_small:
        hot_keys = key_counts.where(is_hot).select(*keys, "n_rows", n_chunks_expr)
    else:
        counts_df = (
            key_counts.table
            if key_counts
            else df.groupBy(*keys).agg(*exprs("count(*) AS n_rows"))
        )
        hot_keys = Lookup.of(
            counts_df.where(is_hot).selectExpr(*keys, "n_rows", n_chunks_expr)
        )
    hot_keys = (
        _limit_replication(hot_keys, lookup_df, keys, weight) if weight else hot_keys
    ).select(*keys, "n_chunks")
    # Derive the salt from a hash of the row so that task retries are deterministic.
    hash_columns = ", ".join(
        f"`{field.name}`"
        for field in df.schema
        if not isinstance(field.dataType, MapType)
    )
    return (
        df.join(hot_keys.hinted, list(keys), "left").selectExpr(
            "* EXCEPT (n_chunks)",
            f"if(n_chunks IS NULL, 0, int(pmod(xxhash64({hash_columns}), n_chunks))) AS chunk",
        ),
        lookup_df.join(hot_keys.hinted, list(keys), "left").selectExpr(
            "* EXCEPT (n_chunks)",
            "explode(sequence(0, coalesce(n_chunks, 1) - 1)) AS chunk",
        ),
    )
