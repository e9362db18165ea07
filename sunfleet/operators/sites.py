"""Extract plant and station locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sunfleet.functions.geodesy import is_valid_coordinate
from sunfleet.functions.text import parse_number
from sunfleet.operators.relational import summarize, union_all
from sunfleet.workspace import materialize_with_metrics

# The map's bounds in degrees, inclusive.
VIEWPORT_LAT = (-34, 6)
VIEWPORT_LON = (-74, -28)


def plant_sites(solar: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return each plant's `n_rows`, `n_undated`, and its first row's `lat` and `lon` (both null if invalid)."""
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    return summarize(
        solar,
        ["plant_id"],
        "count(*) AS n_rows",
        "count_if(ts IS NULL) AS n_undated",
        f"min_by(lat, {sort_key}) AS lat",
        f"min_by(lon, {sort_key}) AS lon",
    ).selectExpr(
        "* EXCEPT (lat, lon)",
        *(
            f"if({is_valid_coordinate('lat', 'lon')}, {name}, NULL) AS {name}"
            for name in ("lat", "lon")
        ),
    )


def parse_headers(headers: DataFrame) -> DataFrame:
    """Parse the coordinates in raw station headers into numeric `lat` and `lon` columns."""
    return headers.selectExpr(
        "*", f"{parse_number('lat_text')} AS lat", f"{parse_number('lon_text')} AS lon"
    )


def station_sites(headers: DataFrame) -> DataFrame:
    """Return each station's `file_path`, `lat` and `lon` from its earliest valid header, along with `n_headers`."""
    return summarize(
        headers.where(f"station_id != '' AND {is_valid_coordinate('lat', 'lon')}"),
        ["station_id"],
        "min(struct(folder_year, file_path, lat, lon)) AS earliest",
        "count(*) AS n_headers",
    ).selectExpr(
        "station_id", "earliest.file_path", "earliest.lat", "earliest.lon", "n_headers"
    )


def build_map_layers(
    plants: DataFrame,
    stations: DataFrame,
    lat_range: tuple[float, float] = VIEWPORT_LAT,
    lon_range: tuple[float, float] = VIEWPORT_LON,
) -> DataFrame:
    """Build the map points for plants and stations, with each layer's point count and an `in_viewport` flag."""
    layers = {"plant": plants.where("lat IS NOT NULL"), "station": stations}
    points_df, layer_counts = materialize_with_metrics(
        union_all(
            sites_df.selectExpr(
                f"'{site_kind}' AS site_kind",
                f"{site_kind}_id AS site_id",
                "lat",
                "lon",
            )
            for site_kind, sites_df in layers.items()
        ),
        *(
            f"count_if(site_kind = '{site_kind}') AS {site_kind}"
            for site_kind in layers
        ),
    )
    return points_df.selectExpr(
        "*",
        "lat BETWEEN {} AND {} AND lon BETWEEN {} AND {} AS in_viewport".format(
            *lat_range, *lon_range
        ),
        f"if(site_kind = 'plant', {layer_counts['plant']}L, {layer_counts['station']}L) AS n_in_layer",
    )
