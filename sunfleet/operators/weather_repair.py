"""Impute missing hours and invalid values from nearby stations by inverse distance weighting (Shepard, 1968).

An hour missing from one candidate station is dropped for every nearby plant, so repairing the feed yields more rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sunfleet.columns import PHYSICAL_LIMITS, WEATHER_FEATURES
from sunfleet.operators.day_totals import (
    HOURS_PER_DAY,
    add_hours,
    factorize_keys,
    rebatch_by_key,
    with_day_and_hour,
)
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.nearest import N_STATIONS, StationIndex
from sunfleet.operators.relational import summarize, union_all, with_columns
from sunfleet.session import (
    run_concurrently,
    ship_package,
    get_sort_partition_count,
    get_compute_partition_count,
)

# Lower bound on the distance used for weighting, for very close or co-located neighbors.
_MIN_DISTANCE_KM = 1
_STATION_DAY_KEYS = ["station_id", "day_start"]
_ARRIVAL_ORDER = ["received_at", "reading_id"]
# Reading columns that are replicated to a station's neighbors.
_SHARED_COLUMNS = ["hour", *_ARRIVAL_ORDER, *WEATHER_FEATURES]
_DAYS_PER_BLOCK = 1024
_PARTS_PER_BATCH = 4096


def neighbor_weights(stations: DataFrame, n_neighbors: int = N_STATIONS) -> Lookup:
    """Pair each station with coordinates (`needy`) with its nearest neighbors (`station_id`) and their `weight`."""
    sites = stations.selectExpr("station_id AS plant_id", "lat", "lon")
    neighbors = (
        StationIndex(stations, n_neighbors + 1)
        .nearest(sites)
        .where("station_id != plant_id")
    )
    ranked = neighbors.selectExpr(
        "*", "row_number() OVER (PARTITION BY plant_id ORDER BY station_rank) AS place"
    )
    weight_expr = f"pow(greatest(distance_km, {_MIN_DISTANCE_KM}), -2) AS weight"
    return Lookup.of(
        ranked.where(f"place <= {n_neighbors}").selectExpr(
            "station_id", "plant_id AS needy", weight_expr
        )
    )


def _null_if_out_of_range(measure: str) -> str:
    is_out_of_range = " OR ".join(
        limit.crossed for limit in PHYSICAL_LIMITS if limit.measure == measure
    )
    return f"if({is_out_of_range}, NULL, {measure})"


def _build_station_day_grid(stations: Lookup, days: Lookup) -> DataFrame:
    """Cross join stations and days by hashing the days into blocks and joining each station to every block."""
    n_blocks = days.n_rows // _DAYS_PER_BLOCK + 1
    station_blocks = stations.table.selectExpr(
        "station_id", f"explode(sequence(0L, {n_blocks - 1}L)) AS block"
    )
    partitioned = station_blocks.repartition(
        get_compute_partition_count(station_blocks.sparkSession), "station_id", "block"
    )
    return (
        days.select("*", f"pmod(xxhash64(day_start), {n_blocks}) AS block")
        .attach(partitioned, ["block"])
        .drop("block")
    )


def _reported_days(readings: DataFrame) -> Lookup:
    """Return each `day_start` that has readings, with a `wanted` bitmask of the hours reported by any station."""
    timestamps = readings.select("ts").distinct()
    day_start_expr = "ts - hour(ts) * INTERVAL 1 HOUR AS day_start"
    return Lookup.of(
        summarize(
            timestamps, [day_start_expr], "bit_or(shiftleft(1, hour(ts))) AS wanted"
        )
    )


def _latest_reading_indices(
    day_ids: np.ndarray, readings: pa.RecordBatch
) -> np.ndarray:
    """Return the index of the last received reading for each hour, ordered by day ID and hour."""
    hour_ids = day_ids * HOURS_PER_DAY + readings["hour"].to_numpy()
    keys = readings.select(_ARRIVAL_ORDER).add_column(0, "cell", pa.array(hour_ids))
    sort_keys = [(name, "ascending") for name in keys.column_names]
    order = np.int64(pc.sort_indices(keys, sort_keys, null_placement="at_start"))
    return order[np.diff(hour_ids[order], append=-1) != 0]


def _pack_days(
    private: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row per station-day, deduplicating readings by hour to reduce the shuffle size."""
    for batch in map(with_day_and_hour, filter(len, batches)):
        day_ids = factorize_keys(batch.select(_STATION_DAY_KEYS))
        latest_idx = _latest_reading_indices(day_ids, batch)
        batch = batch.take(latest_idx)
        offsets = np.int32(
            np.searchsorted(day_ids[latest_idx], np.arange(day_ids.max() + 2))
        )
        packed = batch.select(_STATION_DAY_KEYS).take(offsets[:-1])
        for name, columns in (("shared", _SHARED_COLUMNS), ("private", private)):
            packed = packed.append_column(
                name,
                pa.ListArray.from_arrays(
                    offsets, batch.select(columns).to_struct_array()
                ),
            )
        yield packed


def _weighted_means(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return each group's weighted mean, clipped to the range of its values.

    Entries with a NaN value or weight are ignored. Groups with no valid entries get NaN.
    """
    is_valid = ~np.isnan(values * weights)
    group_ids = group_ids[is_valid]
    values = values[is_valid]
    weights = weights[is_valid]
    low = np.full(n_groups, np.inf)
    high = np.full(n_groups, -np.inf)
    np.minimum.at(low, group_ids, values)
    np.maximum.at(high, group_ids, values)
    with np.errstate(invalid="ignore"):
        return np.clip(
            np.bincount(group_ids, weights * values, n_groups)
            / np.bincount(group_ids, weights, n_groups),
            low,
            high,
        )


def _unpack_days(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack sorted station-day rows into one row per `wanted` hour.

    Each row holds the station's own reading, if any, and its neighbors' weighted means as ``<measure>_lent``.
    """
    for packed in rebatch_by_key(batches, _STATION_DAY_KEYS, _PARTS_PER_BATCH):
        shared, private = (
            pa.RecordBatch.from_struct_array(packed[name].flatten())
            for name in ("shared", "private")
        )
        day_ids = factorize_keys(packed.select(_STATION_DAY_KEYS))
        source_ids = factorize_keys(packed.select([*_STATION_DAY_KEYS, "lender"]))
        parent_idx = np.repeat(
            np.arange(len(packed)), pc.list_value_length(packed["shared"])
        )
        latest_idx = _latest_reading_indices(source_ids[parent_idx], shared)
        hour_ids = (
            day_ids[parent_idx[latest_idx]] * HOURS_PER_DAY
            + shared["hour"].to_numpy()[latest_idx]
        )
        weights = packed["weight"].to_numpy(zero_copy_only=False)[parent_idx]
        own_idx_by_hour = np.full((day_ids[-1] + 1) * HOURS_PER_DAY, -1)
        is_own = np.isnan(weights)
        own_idx_by_hour[hour_ids[is_own[latest_idx]]] = (np.cumsum(is_own) - 1)[
            latest_idx[is_own[latest_idx]]
        ]

        grid_idx, hour = np.nonzero(
            packed["wanted"].fill_null(0).to_numpy()[:, None]
            >> np.arange(HOURS_PER_DAY)
            & 1
        )
        output_keys = packed.select(_STATION_DAY_KEYS).take(grid_idx)
        output_ids = day_ids[grid_idx] * HOURS_PER_DAY + hour
        own_idx, own_batches = pa.array(
            own_idx_by_hour[output_ids], mask=own_idx_by_hour[output_ids] < 0
        ), (shared.filter(is_own), private)
        columns = {
            name: batch[name].take(own_idx)
            for batch in own_batches
            for name in batch.column_names
        }
        columns |= {
            "ts": add_hours(output_keys["day_start"], hour),
            "station_id": output_keys["station_id"],
        }
        for name in WEATHER_FEATURES:
            values = shared[name].to_numpy(zero_copy_only=False)
            means = _weighted_means(
                hour_ids, values[latest_idx], weights[latest_idx], len(own_idx_by_hour)
            )
            columns[f"{name}_lent"] = pa.array(means[output_ids], from_pandas=True)
        yield pa.record_batch(columns)


def repair_weather(
    readings: DataFrame, stations: DataFrame, n_neighbors: int = N_STATIONS
) -> DataFrame:
    """Return one row per station and reported hour, with `filled_measures`, for the given stations with coordinates.

    Duplicate readings for an hour resolve to the last one received. Missing or physically impossible radiation,
    temperature and humidity values are replaced by the weighted mean of the neighbors' valid values, or null if there
    are none. Imputed values are never used to impute others, and all other columns are unchanged. Readings are
    shuffled once, packed into rows by station-day.
    """
    spark, stations = readings.sparkSession, Lookup.of(
        stations.select("station_id", "lat", "lon")
    )
    station_readings = stations.select("station_id").attach(
        readings.where("ts IS NOT NULL"), ["station_id"], "left_semi"
    )
    days, weights = run_concurrently(
        spark,
        lambda: _reported_days(station_readings),
        lambda: neighbor_weights(stations.table, n_neighbors),
    )
    cleaned = with_columns(
        station_readings,
        {name: _null_if_out_of_range(name) for name in WEATHER_FEATURES},
    )
    private_columns = [
        name for name in cleaned.columns if name not in ("station_id", *_SHARED_COLUMNS)
    ]
    array_fields = {"shared": _SHARED_COLUMNS, "private": private_columns}
    template = cleaned.selectExpr("*", "0L AS hour", "ts AS day_start")
    packed_template = template.selectExpr(
        *_STATION_DAY_KEYS,
        *(
            f"array(struct({', '.join(fields)})) AS {name}"
            for name, fields in array_fields.items()
        ),
    )
    mean_placeholders = (f"0D AS {name}_lent" for name in WEATHER_FEATURES)
    unpacked_template = template.selectExpr(
        *_SHARED_COLUMNS, *private_columns, "station_id", *mean_placeholders
    )

    ship_package(spark)
    packed = cleaned.mapInArrow(
        partial(_pack_days, private_columns), packed_template.schema.toNullable()
    )
    targets = Lookup.of(
        union_all(
            [
                weights.table,
                stations.table.selectExpr("station_id", "station_id AS needy"),
            ]
        )
    )
    replicated = targets.attach(packed, ["station_id"]).selectExpr(
        "* EXCEPT (needy, station_id, private)",
        "needy AS station_id",
        "station_id AS lender",
        "if(weight IS NULL, private, array()) AS private",
    )
    grid = _build_station_day_grid(stations, days).selectExpr(
        "*", *(f"array() AS {name}" for name in array_fields)
    )
    hourly = (
        union_all([replicated, grid])
        .repartition(
            get_sort_partition_count(
                spark, stations.n_rows * days.n_rows * HOURS_PER_DAY
            ),
            *_STATION_DAY_KEYS,
        )
        .sortWithinPartitions(*_STATION_DAY_KEYS, "lender")
        .mapInArrow(_unpack_days, unpacked_template.schema.toNullable())
    )
    filled_name_exprs = ", ".join(
        f"if({name} IS NULL AND {name}_lent IS NOT NULL, '{name}', NULL)"
        for name in WEATHER_FEATURES
    )
    imputation_exprs = {
        name: f"coalesce({name}, {name}_lent)" for name in WEATHER_FEATURES
    }
    repaired = with_columns(
        hourly.selectExpr(
            "*", f"array_compact(array({filled_name_exprs})) AS filled_measures"
        ),
        imputation_exprs,
    )
    return repaired.select(*readings.columns, "filled_measures")
