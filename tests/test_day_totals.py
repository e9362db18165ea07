"""Tests for packing hourly totals into daily rows."""

from datetime import datetime

import pyarrow as pa

from sunfleet.operators.day_totals import totals_by_day, unpack_days
from tests.builders import make_df_from_tuples


def test_splits_timestamps_into_day_and_hour_per_batch(spark, capsys):
    timestamps = [
        datetime(1000, 1, 2, 5),
        datetime(1969, 12, 31, 23, 30),
        datetime(2023, 3, 12, 2),
    ]
    hourly_df = make_df_from_tuples(
        spark, "id int, ts timestamp_ntz", [(1, ts) for ts in timestamps * 2]
    )
    daily_df = totals_by_day(hourly_df, ["id"], ["id"], "day")
    rows = daily_df.orderBy("day_start").collect()
    _, hourly_totals = unpack_days(pa.array([row.day for row in rows]), 1)
    assert [row.day_start for row in rows] == [ts.replace(hour=0) for ts in timestamps]
    assert (hourly_totals["hour"].tolist(), hourly_totals["sums"].tolist()) == (
        [5, 23, 2],
        [[2]] * 3,
    )
    daily_df.explain()
    assert "hour(" not in capsys.readouterr().out
