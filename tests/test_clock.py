"""Tests for detecting the clock offset between a plant and its weather station."""

import re

import pytest

from sunfleet.operators.clock import scan_clock_offsets
from sunfleet.operators.lookup import Lookup
from tests.builders import hour, make_df_from_tuples
from tests.support import collect_sorted


@pytest.mark.parametrize("max_shift", [6, 30])
def test_joins_shifted_hours_across_days_without_broadcasting_readings(
    spark, max_shift
):
    radiation = {
        h: float(h * 37 % 101) for h in [*range(40), *range(45, 90), 22.5, 25.5]
    }
    generation = {
        h: radiation.get(h + 2, 1.0) if h + 2 in radiation else None
        for h in [*range(-3, 95), 23.5]
    }
    generation_rows = [("plant", hour(h), value) for h, value in generation.items()]
    weather_rows = [("station", hour(h), value) for h, value in radiation.items()]
    offsets_df = scan_clock_offsets(
        make_df_from_tuples(
            spark,
            "plant_id string, ts timestamp_ntz, generation double",
            generation_rows,
        ),
        make_df_from_tuples(
            spark, "station_id string, ts timestamp_ntz, radiation double", weather_rows
        ),
        Lookup.of(
            make_df_from_tuples(
                spark, "plant_id string, station_id string", [("plant", "station")]
            )
        ),
        max_shift,
    )
    metered_hours = [h for h, value in generation.items() if value is not None]
    shifts = range(-max_shift, max_shift + 1)
    expected = [
        (shift, sum(h + shift in radiation for h in metered_hours), shift == 2)
        for shift in shifts
    ]
    assert collect_sorted(offsets_df, "shift_hours", "n_pairs", "is_best") == expected
    assert not re.search(
        r"BroadcastHashJoin \[station_id#\d+, ",
        offsets_df._jdf.queryExecution().executedPlan().toString(),
    )
