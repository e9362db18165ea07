"""Tests for joining a filtered or projected lookup table that is too large to broadcast in full."""

import pytest

from sunfleet.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from sunfleet.session import default_settings
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("columns", "condition", "how", "is_broadcast"),
    [
        (["key", "id"], "id < 20", "inner", True),
        (["*"], "true", "left_semi", True),
        (["*"], "true", "left_anti", True),
        (["*"], "id < 20", "left", False),
    ],
)
def test_join_shuffles_only_if_pruned_lookup_exceeds_limit(
    spark, capsys, columns, condition, how, is_broadcast
):
    lookup = Lookup.of(
        spark.range(500).selectExpr(
            "nullif(id % 10, 3) AS key", "id", "repeat('x', 200) AS note"
        )
    )
    df = spark.range(40).selectExpr("nullif(id % 20, 5) AS key")
    pruned_lookup = lookup.where(condition).select(*columns)
    with default_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = pruned_lookup.attach(df, ["key"], how)
        joined_df.explain()
        assert_same_rows(joined_df, df.join(pruned_lookup.table, "key", how))
    assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast
