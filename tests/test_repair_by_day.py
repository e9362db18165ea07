"""Tests for weather repair when a day's readings span multiple partitions and Arrow batches."""

from datetime import timedelta
from itertools import groupby

import pytest

from sunfleet.operators.weather_repair import repair_weather
from sunfleet.session import default_settings
from tests.builders import make_df, hour, numbered, make_df_from_tuples

TIMESTAMPS = [*map(hour, range(48)), hour(3) + timedelta(minutes=30)]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_station_day_is_repaired_as_one_group_regardless_of_partitioning(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    sites = [("A", 0.0, 0.0), ("B", 0.0, 1.0), ("mute", 0.0, 0.5)]
    readings = [
        {
            "station_id": station_id,
            "ts": ts,
            "radiation": value,
            "pressure": value,
            "received_at": received_at,
        }
        for station_id, value, received_at in (
            ("A", 9.0, hour(99)),
            ("A", 10.0, hour(99)),
            ("A", 7.0, None),
        )
        for ts in TIMESTAMPS
    ] + [
        {"station_id": "B", "ts": ts, "radiation": 30.0 if ts == hour(0) else -1.0}
        for ts in TIMESTAMPS[:5]
    ]
    readings_df = make_df(
        spark, "weather_readings", numbered(readings, "reading_id")
    ).repartition(5)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        rows = repair_weather(
            readings_df,
            make_df_from_tuples(
                spark, "station_id string, lat double, lon double", sites
            ),
        ).collect()

    expected = {("A", ts): (10, 10, []) for ts in TIMESTAMPS}
    expected |= {
        (station_id, ts): (10, None, ["radiation"])
        for station_id in ("B", "mute")
        for ts in TIMESTAMPS
    }
    expected |= {
        ("B", hour(0)): (30, None, []),
        ("mute", hour(0)): (pytest.approx(20), None, ["radiation"]),
    }
    assert len(rows) == len(expected)
    assert {
        (row.station_id, row.ts): (row.radiation, row.pressure, row.filled_measures)
        for row in rows
    } == expected
    contiguous_group_keys = [
        key
        for key, _ in groupby((row.station_id, row.ts.replace(hour=0)) for row in rows)
    ]
    assert len(contiguous_group_keys) == len(set(contiguous_group_keys))
