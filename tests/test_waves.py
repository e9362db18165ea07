"""Test the inputs to a resumable preparation batch, using a synthetic fleet with duplicate and incomplete rows."""

import pytest

from sunfleet.columns import SOLAR_SOURCE
from sunfleet.operators import alignment
from sunfleet.plans.matching import FleetInputs, FleetMatch, MatchOptions
from tests.builders import make_df, hour, numbered
from tests.support import collect_sorted

OPTIONS = MatchOptions(n_stations=2)
NOON = hour(12)
PLANTS = {"A": -5, "B": -15, "C": -25, "D": -35}


@pytest.fixture(scope="module")
def inputs(spark) -> FleetInputs:
    base_cell = {
        "energy_source": SOLAR_SOURCE,
        "day_text": "2023-01-01",
        "hour_text": "12",
        "generation_text": "2",
    }
    cells = [
        base_cell | {"plant_id": name, "lat_text": str(lat), "lon_text": "-40"}
        for name, lat in PLANTS.items()
    ]
    cells = numbered(
        [*cells, cells[1] | {"generation_text": None}, cells[3] | {"day_text": None}]
    )
    cells += [cells[0], cells[0] | {"row_id": 99, "plant_id": None}]
    station_lats = {
        f"{name} {kind}": lat - offset
        for name, lat in PLANTS.items()
        for kind, offset in (("near", 0.1), ("far", 0.2))
    }
    base_header = {
        "folder_year": 2023,
        "lon_text": "-40",
        "measure_names": ["radiation"],
    }
    headers = [
        base_header | {"file_path": name, "station_id": name, "lat_text": str(lat)}
        for name, lat in station_lats.items()
    ]
    readings = [
        {"station_id": name, "ts": NOON, "radiation": 500.0}
        for name in (*station_lats, "C far", None)
    ]
    readings.append({"station_id": "A near", "ts": None, "radiation": 1.0})
    tables = {
        "generation_cells": cells,
        "station_headers": headers,
        "weather_readings": readings,
    }
    return FleetInputs.landed(
        *(make_df(spark, table, rows) for table, rows in tables.items())
    )


def test_hourly_join_only_receives_readings_from_selected_stations(inputs, monkeypatch):
    monkeypatch.setattr(
        alignment, "joined_rows", lambda solar, hours, readings: readings
    )
    assert collect_sorted(FleetMatch(inputs, OPTIONS).datasets(), "station_id") == [
        ("A near",),
        ("B near",),
        ("C near",),
    ]
