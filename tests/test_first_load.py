"""Tests for the initial load of the merged history, using synthetic data with duplicate and incomplete rows."""

import pytest

from sunfleet.errors import ConcurrentRunError
from sunfleet.sinks.runs import RunTable
from sunfleet.workspace import get_shared_root
from tests.builders import numbered, make_plant_hours, make_df_from_tuples
from tests.support import collect_sorted

HOURLY_ROWS = numbered(
    [
        *make_plant_hours("A", 4, step_hours=400),
        *make_plant_hours("B", 3, step_hours=400),
    ]
)
NULL_KEY_ROWS = [
    HOURLY_ROWS[0] | {"row_id": 20, "plant_id": None},
    HOURLY_ROWS[1] | {"row_id": 21, "ts": None},
]
DUPLICATE_ROWS = [HOURLY_ROWS[2], HOURLY_ROWS[3] | {"row_id": -1, "generation": None}]


def test_initial_load_rejects_non_empty_table(spark, tmp_path):
    table = RunTable(spark, str(tmp_path), ["part"])
    schema = "value int, part string"
    table.fill(make_df_from_tuples(spark, schema, [(1, "a")]))
    with pytest.raises(ConcurrentRunError):
        table.fill(make_df_from_tuples(spark, schema, [(2, "b")]))
    assert collect_sorted(table.read("value int")) == [(1,)]
