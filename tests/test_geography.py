import random

import pytest

from sunfleet.functions.geodesy import with_distance_km
from sunfleet.operators.components import group_by_shared_stations
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.nearest import StationIndex
from tests.builders import make_df_from_tuples
from tests.support import collect_sorted

PLANT_SCHEMA = "plant_id string, lat double, lon double"
STATION_SCHEMA = "station_id string, lat double, lon double"
EDGE_CASE_COORDINATES = [
    (90.0, 0.0),
    (-90.0, 45.0),
    (0.0, 180.0),
    (0.0, -179.99),
    (0.0, 0.0),
    (89.9, -120.0),
]


def assign_site_ids(prefix: str, sites: list[tuple]) -> list[tuple]:
    return [(f"{prefix}{i:03}", *site) for i, site in enumerate(sites)]


def brute_force_nearest(
    spark, plants: list[tuple], stations: list[tuple], k: int
) -> list[tuple]:
    pairs_df = make_df_from_tuples(
        spark,
        f"{PLANT_SCHEMA}, station_id string, a double, b double",
        [p + s for p in plants for s in stations],
    )
    distances_pdf = (
        with_distance_km(pairs_df, ("lat", "lon"), ("a", "b"))
        .toPandas()
        .sort_values(["distance_km", "station_id"])
    )
    return [
        (plant_id, rank, station_id)
        for plant_id, group in distances_pdf.groupby("plant_id")
        for rank, station_id in enumerate(group.station_id[:k])
    ]


def nearest(spark, plants, stations, k, stations_per_cell=128) -> list[tuple]:
    index = StationIndex(
        make_df_from_tuples(spark, STATION_SCHEMA, stations), k, stations_per_cell
    )
    return collect_sorted(
        index.nearest(make_df_from_tuples(spark, PLANT_SCHEMA, plants)),
        "plant_id",
        "station_rank",
        "station_id",
    )


def make_skewed_sites() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)

    def sample_points(lat, lon, spread, count):
        return [
            (
                lat + rng.uniform(-spread, spread),
                lon + rng.uniform(-2 * spread, 2 * spread),
            )
            for _ in range(count)
        ]

    stations = (
        sample_points(0, 0, 90, 60)
        + sample_points(-10, -40, 0.002, 60)
        + sample_points(-12, -42, 3, 60)
        + [(-20.0, -45.0)] * 30
    )
    plants = (
        sample_points(0, 0, 90, 40)
        + sample_points(-10, -40, 0.003, 15)
        + sample_points(-15, -43, 8, 30)
        + [(-20.0, -45.0)] * 2
    )
    return assign_site_ids("P", plants + EDGE_CASE_COORDINATES), assign_site_ids(
        "S", stations + EDGE_CASE_COORDINATES[:4]
    )


@pytest.mark.parametrize(("k", "stations_per_cell"), [(3, 128), (1, 16), (5, 2)])
def test_nearest_stations_match_brute_force(spark, k, stations_per_cell):
    plants, stations = make_skewed_sites()
    assert nearest(
        spark, plants, stations, k, stations_per_cell
    ) == brute_force_nearest(spark, plants, stations, k)


def test_nearest_stations_without_broadcasts(spark, no_broadcasts):
    plants, stations = make_skewed_sites()
    assert nearest(spark, plants, stations, 3) == brute_force_nearest(
        spark, plants, stations, 3
    )


def test_ranks_stations_by_ellipsoidal_not_spherical_distance(spark):
    stations = [("east", 0.0, 0.997), ("north", 1.0, 0.0)]
    assert nearest(spark, [("P", 0.0, 0.0)], stations, 1) == [("P", 0, "north")]


def test_nearest_with_fewer_than_k_stations(spark):
    plants = [("P", -10.0, -40.0), ("nowhere", None, None)]
    assert nearest(spark, plants, [("far", 12.0, 130.0), ("near", -9.0, -40.0)], 3) == [
        ("P", 0, "near"),
        ("P", 1, "far"),
    ]
    assert nearest(spark, plants, [], 3) == []
    with pytest.raises(ValueError, match="at least one station"):
        nearest(spark, plants, [], 0)


def test_connected_components_span_long_chains_and_hubs(spark):
    chain_edges = [
        (f"chain{i:03}", rank, f"c{i + rank}") for i in range(200) for rank in range(2)
    ]
    hub_edges = [
        (f"hub{i:03}", rank, f"h{i}" if rank == 0 else "centre")
        for i in range(50)
        for rank in range(2)
    ]
    candidates_df = make_df_from_tuples(
        spark,
        "plant_id string, station_rank int, station_id string",
        [*chain_edges, *hub_edges, ("alone", 0, "own")],
    )
    components_df = group_by_shared_stations(Lookup.of(candidates_df))
    expected = {
        "c": ("chain000", 200, 201),
        "h": ("hub000", 50, 51),
        "a": ("alone", 1, 1),
    }
    plant_ids = sorted(
        {plant_id for plant_id, _, _ in chain_edges + hub_edges} | {"alone"}
    )
    assert collect_sorted(components_df) == [
        (plant_id, *expected[plant_id[0]]) for plant_id in plant_ids
    ]


def test_distances_between_near_antipodal_points(spark):
    # Half a meridian, an arc of the equator, and the worked example from Karney's "Algorithms for geodesics" (2013).
    reference_cases = [
        (0.0, 0.0, 0.0, 180.0, 20003.931458625),
        (-10.0, -40.0, 10.0, 140.0, 20003.931458625),
        (90.0, 0.0, -90.0, 30.0, 20003.931458625),
        (0.0, 0.0, 0.0, 179.0, 19926.188851996),
        (-30.0, 0.0, 29.9, 179.8, 19989.832827610),
        (-29.9, 179.8, 30.0, 0.0, 19989.832827610),
    ]
    pairs_df = make_df_from_tuples(
        spark,
        "a double, b double, c double, d double, expected double",
        reference_cases,
    )
    errors = collect_sorted(
        with_distance_km(pairs_df, ("a", "b"), ("c", "d")),
        "abs(distance_km - expected)",
    )
    assert max(errors)[0] < 1e-5
