"""An exact k-nearest-neighbor join of plants and stations, without a radius limit or a cross join.

Stations are counted in a hierarchical grid of cubic cells, with 64 children per cell. The search for each plant starts
at the top level and descends by equi-joins. At each level it prunes cells that lie entirely beyond a cell known to
contain k stations. Dense clusters, remote plants, the poles and the date line need no special handling.
"""

from pyspark.sql import DataFrame

from sunfleet.functions.geodesy import FLATTENING, unit_vector, with_distance_km
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize
from sunfleet.session import get_compute_partition_count

N_STATIONS = 3

_AXES = ("x", "y", "z")
_CHILDREN_PER_CELL = 64
_LEVELS = range(1, 11)  # The finest cells are 12 m wide.


def _finest_cell_sql() -> str:
    """Build SQL for a point's finest cell ID. Each level adds two bits per axis, so a parent's ID is a prefix."""
    bit_fields = (
        f"shiftleft(shiftright({axis}_step, {2 * level}) & 3, {6 * level + 2 * axis_index})"
        for level in range(len(_LEVELS))
        for axis_index, axis in enumerate(_AXES)
    )
    return " | ".join(bit_fields)


def _chord_angle_sql(delta_template: str) -> str:
    """Build SQL for a chord's central angle. `delta_template` gives its extent along the axis placeholder ``{0}``."""
    squared_chord = " + ".join(
        f"pow({delta_template.format(axis)}, 2)" for axis in _AXES
    )
    return f"2 * asin(least(sqrt({squared_chord}) / 2, 1D))"


def _within_horizon_sql(angle: str) -> str:
    """Build a predicate for whether a point at `angle` could be as near on the ellipsoid as one at angle `horizon`."""
    return f"{angle} * (1 - {FLATTENING}D) <= horizon + 1e-12"


class StationIndex:
    """A hierarchical spatial index of stations. Build it once and query it for any number of plants."""

    def __init__(
        self, stations: DataFrame, k: int = N_STATIONS, stations_per_cell: int = 32
    ):
        if k < 1:
            raise ValueError(f"a plant needs at least one station, not {k}")
        self.k = k
        grid_size = 4 ** len(_LEVELS)
        # Among co-located stations, only the k lowest IDs can ever be selected.
        self._stations = Lookup.of(
            stations.selectExpr(
                "*",
                "row_number() OVER (PARTITION BY lat, lon ORDER BY station_id) AS place",
            )
            .where(f"place <= {k}")
            .selectExpr(
                "* EXCEPT (lat, lon)",
                "lat AS station_lat",
                "lon AS station_lon",
                *unit_vector("lat", "lon"),
            )
            .selectExpr(
                "*",
                *(
                    f"least(floor(({axis} + 1) / 2 * {grid_size}), {grid_size - 1}) AS {axis}_step"
                    for axis in _AXES
                ),
            )
            .selectExpr(
                "* EXCEPT (place, x_step, y_step, z_step)",
                f"{_finest_cell_sql()} AS finest_cell",
            )
        )
        self._cells, metrics = Lookup.measured(
            summarize(
                self._stations.table.selectExpr(
                    "*", f"explode(sequence(1, {_LEVELS[-1]})) AS level"
                ),
                [
                    "level",
                    f"shiftright(finest_cell, 6 * ({_LEVELS[-1]} - level)) AS cell",
                ],
                "count(*) AS n_stations",
                *(
                    f"{bound}({axis}) AS {axis}_{bound}"
                    for axis in _AXES
                    for bound in ("min", "max")
                ),
            ),
            f"coalesce(max(if(n_stations > {stations_per_cell}, level, 0)), 0) AS crowded_level",
        )
        self._depth = min(metrics["crowded_level"] + 1, _LEVELS[-1])

    def _promising_cells(self, plants: DataFrame) -> DataFrame:
        """Return the deepest-level candidate cells that may contain one of each plant's k nearest stations.

        `horizon` is an angular search radius known to contain k stations.
        """
        plant_columns = [*plants.columns, *_AXES]
        candidates_df = (
            plants.repartition(
                get_compute_partition_count(plants.sparkSession), "plant_id"
            )
            .selectExpr("*", *unit_vector("lat", "lon"))
            .selectExpr(
                "*",
                "pi() AS horizon",
                f"explode(sequence(0L, {_CHILDREN_PER_CELL - 1}L)) AS entry",
            )
        )
        for level in range(1, self._depth + 1):
            join_key = "cell" if level == 1 else f"cell div {_CHILDREN_PER_CELL}"
            cells = self._cells.where(f"level = {level}").select(
                "*", f"{join_key} AS entry"
            )
            candidates_df = (
                (cells if cells.is_small else Lookup.of(cells.table))
                .attach(candidates_df, ["entry"])
                .selectExpr(
                    *plant_columns,
                    "cell AS entry",
                    f"{_chord_angle_sql('greatest({0}_min - {0}, {0} - {0}_max, 0D)')} AS nearest_angle",
                    f"""least(horizon, min(if(n_stations >= {self.k},
                        {_chord_angle_sql("greatest({0} - {0}_min, {0}_max - {0})")}, NULL)) OVER (PARTITION BY plant_id))
                        AS horizon""",
                )
                .where(_within_horizon_sql("nearest_angle"))
            )
        return candidates_df.selectExpr(*plant_columns, "entry", "horizon")

    def nearest(self, plants: DataFrame, *extra_columns: str) -> DataFrame:
        """Join plants to their k nearest stations, adding `station_id`, `distance_km` and `station_rank` (0 is nearest).

        Plants without coordinates are dropped. Distance ties are broken by the lower station ID. `extra_columns`
        names additional station columns to include.
        """
        stations = self._stations.select(
            "station_id",
            *extra_columns,
            "station_lat",
            "station_lon",
            *(f"{axis} AS station_{axis}" for axis in _AXES),
            f"shiftright(finest_cell, {6 * (_LEVELS[-1] - self._depth)}) AS entry",
        )
        angle_window = "PARTITION BY plant_id ORDER BY angle ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        kth_angle = f"nth_value(angle, {self.k}) OVER ({angle_window})"
        # Prefilter by angle, which is cheap, so the exact distance is computed for only a few stations.
        pairs_df = (
            stations.attach(
                self._promising_cells(plants.where("lat IS NOT NULL")), ["entry"]
            )
            .selectExpr("*", f"{_chord_angle_sql('station_{0} - {0}')} AS angle")
            .where(_within_horizon_sql("angle"))
            .selectExpr(
                "* EXCEPT (horizon)", f"coalesce({kth_angle}, angle) AS horizon"
            )
            .where(_within_horizon_sql("angle"))
        )
        return (
            with_distance_km(pairs_df, ("lat", "lon"), ("station_lat", "station_lon"))
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY plant_id ORDER BY distance_km, station_id) AS place",
            )
            .where(f"place <= {self.k}")
            .selectExpr(
                *plants.columns,
                "place - 1 AS station_rank",
                "station_id",
                "distance_km",
                *extra_columns,
            )
        )
