"""Tests for the file-based preparation job, using a synthetic fleet with one scenario per plant."""

from collections import defaultdict
from dataclasses import replace
from datetime import date
from itertools import product

import pytest
from sunfleet.plans.matching import FleetInputs, FleetMatch, MatchOptions
from sunfleet.queries.preparation import prepare_fleet_from_files
from sunfleet.sources.files import read_files
from sunfleet.sources.station_files import MEASURE_HEADERS, StationFiles
from sunfleet.sources.workbooks import Workbooks
from tests.builders import (
    STATION_HEADERS,
    hour,
    make_reading_line,
    sheet_row,
    make_station_file,
    make_df_from_tuples,
    make_workbook,
    write_files,
)
from tests.support import get_data_dir, collect_sorted

NOON_TIMESTAMPS = [hour(12 + 24 * day) for day in range(-1, 3)]
OPTIONS = MatchOptions(n_stations=2)


def make_station_files(
    station_id: str,
    lat: float,
    values_fn=lambda ts: (500, 25, 60),
    extra_headers=(),
    hours=NOON_TIMESTAMPS,
) -> dict[str, bytes]:
    return {
        f"{year}/{station_id}.csv": make_station_file(
            station_id,
            [make_reading_line(ts, *values_fn(ts)) for ts in hours if ts.year == year],
            lat,
            titles=[*STATION_HEADERS, *extra_headers],
        )
        for year in {ts.year for ts in hours}
    }


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> tuple[str, str]:
    plant_latitudes = {
        "boundary": -5,
        "fallback": -15,
        "late station": -25,
        "no station": -35,
        "no weather": -45,
    }
    rows = [
        sheet_row(plant_id, ts, 0 if ts.day == 2 else 2, lat)
        for plant_id, lat in plant_latitudes.items()
        for ts in NOON_TIMESTAMPS
    ]
    rows += [
        sheet_row("no site", NOON_TIMESTAMPS[0], lat="?"),
        sheet_row("no site", NOON_TIMESTAMPS[1], lat=-5),
    ]
    rows += [
        sheet_row("off hours", hour(3), lat=-5),
        sheet_row("bad day", NOON_TIMESTAMPS[1], lat=-15),
    ]
    rows += [[*rows[-1][:2], "Total", *rows[-1][3:]]]
    station_files = {
        **make_station_files(
            "one live day",
            -5.1,
            lambda ts: (9 * (ts.day == 1), 25, 60, 0),
            [MEASURE_HEADERS["precipitation"]],
        ),
        **make_station_files("unused", -5.2),
        **make_station_files(
            "dead extra", -15.1, lambda ts: (500, 25, 60, ""), ["SOME OTHER SENSOR"]
        ),
        **make_station_files(
            "twice", -15.2, hours=[*NOON_TIMESTAMPS, NOON_TIMESTAMPS[1]]
        ),
        **make_station_files("new", -25.1, hours=NOON_TIMESTAMPS[1:]),
        **make_station_files(
            "gappy",
            -25.2,
            hours=[NOON_TIMESTAMPS[0], NOON_TIMESTAMPS[1], NOON_TIMESTAMPS[3]],
        ),
        **make_station_files("dark", -35.1, lambda ts: (0, 25, 60)),
        **make_station_files("cold", -35.2, lambda ts: (500, "", 60)),
        **make_station_files("early", -45.1, hours=NOON_TIMESTAMPS[1:2]),
        **make_station_files("later", -45.2, hours=NOON_TIMESTAMPS[2:]),
    }
    input_dir = tmp_path_factory.mktemp("delivery")
    workbooks = {"book.xlsx": make_workbook(rows), "broken.xlsx": b"made-up damage"}
    return write_files(input_dir / "books", workbooks), write_files(
        input_dir / "stations", station_files
    )


@pytest.fixture(scope="module")
def inputs(spark, delivery) -> FleetInputs:
    workbooks_df, station_files_df = (
        read_files(spark, input_dir) for input_dir in delivery
    )
    return FleetInputs.delivered(
        Workbooks(workbooks_df), StationFiles(station_files_df)
    )


def test_matching_with_lenient_options_and_plant_register(spark, inputs):
    sites = [
        ("no site", -25.0, -40.0),
        ("bad day", -15.0, -40.0),
        ("no weather", -45.0, -40.0),
    ]
    register_df = make_df_from_tuples(
        spark, "plant_id string, lat double, lon double", sites
    )
    match = FleetMatch(
        replace(inputs, register=register_df),
        replace(OPTIONS, shared_hours=False, skip_undated_plants=False),
    )
    assert collect_sorted(match.summary(), "plant_id", "station_id", "n_rows") == [
        ("bad day", "twice", 2),
        ("no site", "new", 1),
        ("no weather", "early", 1),
    ]


def brute_force_station_match(solar_rows, candidates, readings, checked_measures):
    """Yield each matched plant's station, joined row count and day span by materializing the full join."""
    for plant_id, station_ids in candidates.items():
        plant_rows = [row for row in solar_rows if row.plant_id == plant_id]
        joined = [
            (row.ts.date(), dict(zip(reporting_stations, combination, strict=True)))
            for year in {
                year for station_id in station_ids for year in readings[station_id]
            }
            for reporting_stations in [
                [
                    station_id
                    for station_id in station_ids
                    if year in readings[station_id]
                ]
            ]
            for row in plant_rows
            for combination in product(
                *(
                    readings[station_id][year].get(row.ts, [])
                    for station_id in reporting_stations
                )
            )
        ]
        if not joined or any(row.ts is None for row in plant_rows):
            continue
        days = {day for day, _ in joined}
        n_days = (max(days) - min(days)).days + 1
        for station_id in station_ids:
            daily_sums = defaultdict(float)
            for (day, combination), measure in product(
                joined, checked_measures.get(station_id, [])
            ):
                daily_sums[day, measure] += (
                    combination.get(station_id, {}).get(measure) or 0
                )
            nonzero_day_counts = [
                sum(abs(daily_sums[day, measure]) >= 1e-6 for day in days)
                for measure in checked_measures.get(station_id, [])
            ]
            if nonzero_day_counts and n_days - min(nonzero_day_counts) <= 0.75 * n_days:
                yield plant_id, station_id, len(joined), n_days
                break


def test_sample_data_preparation_matches_brute_force_reference(spark):
    data_dir = get_data_dir("sf0.01")
    workbooks_df, station_files_df = (
        read_files(spark, f"{data_dir}/{table}.parquet")
        for table in ("generation_books", "station_files")
    )
    match = FleetMatch(
        FleetInputs.delivered(Workbooks(workbooks_df), StationFiles(station_files_df))
    )
    candidates = defaultdict(list)
    readings = defaultdict(dict)
    for row in match.candidates.table.orderBy("station_rank").collect():
        candidates[row.plant_id].append(row.station_id)
    for row in match.readings.collect():
        readings[row.station_id].setdefault(row.year, {}).setdefault(row.ts, []).append(
            row.asDict() | row.other_measures
        )

    expected = sorted(
        brute_force_station_match(
            match.solar.collect(),
            candidates,
            readings,
            dict(match.inputs.judged.collect()),
        )
    )
    assert len(expected) > 10
    assert (
        collect_sorted(
            prepare_fleet_from_files(spark, data_dir),
            "plant_id",
            "station_id",
            "n_rows",
            "total_days",
        )
        == expected
    )
