"""Tests for aligning plant data with candidate station readings by day."""

import pytest

from sunfleet.operators import alignment
from sunfleet.operators.lookup import Lookup
from sunfleet.session import default_settings
from sunfleet.workspace import materialize
from tests.builders import make_df, hour, numbered, make_df_from_tuples
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def fleet(spark):
    """Build 72 hours of plant data. Station A covers every hour; B reports each of the first 30 twice."""
    solar_rows = [(n, "P", hour(n), 1.0) for n in range(72)]
    solar_df = make_df_from_tuples(
        spark,
        "row_id bigint, plant_id string, ts timestamp_ntz, generation double",
        solar_rows,
    )
    hours_by_station = {"A": range(72), "B": [*range(30)] * 2}
    readings = [
        {"station_id": name, "ts": hour(n), "radiation": float(n)}
        for name, hours in hours_by_station.items()
        for n in hours
    ]
    readings_df = make_df(
        spark, "weather_readings", numbered(readings, "reading_id")
    ).selectExpr("*", "2000 AS year")
    schema = "plant_id string, station_rank int, station_id string, years array<int>, may_join boolean"
    candidates_df = make_df_from_tuples(
        spark,
        schema,
        [("P", rank, name, [2000], True) for rank, name in enumerate(hours_by_station)],
    )
    return (
        solar_df,
        Lookup.of(alignment.with_reporting_years(candidates_df)),
        readings_df,
    )


def test_matches_candidates_across_arrow_batches_without_sort_aggregate(
    spark, fleet, monkeypatch, capsys
):
    monkeypatch.setattr(
        alignment, "materialize", lambda df: df.explain() or materialize(df)
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        matches = alignment.MatchedHours(*fleet, k=3, shared_only=True)
    reading_counts = collect_sorted(
        matches.table, "ts", "is_joined", "n_readings_0", "n_readings_1", "n_readings_2"
    )
    assert sorted(reading_counts) == [
        (hour(n), n < 30, 1, 2 if n < 30 else None, None) for n in range(72)
    ]
    assert "SortAggregate" not in capsys.readouterr().out
