import pytest

from sunfleet.operators.lookup import Lookup, salt_hot_keys
from tests.builders import make_df_from_tuples
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id < 1000 THEN 'hot' WHEN id > 1005 THEN string(id % 200) END AS key",
    )


@pytest.fixture
def facts(spark):
    return make_df_from_tuples(
        spark,
        "key string, fact int",
        [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4), (None, 5)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, facts, no_broadcasts, how):
    joined_df = Lookup.of(facts).attach(rows, ["key"], how)
    assert_same_rows(joined_df, rows.join(facts, "key", how))


def test_broadcasts_only_tables_measured_below_size_limit(
    spark, rows, facts, no_broadcasts, capsys
):
    large_df = facts.selectExpr(
        "key",
        "array_repeat(named_struct('text', repeat('x', 1000)), 100) AS compressible",
    )
    spark.conf.set("sunfleet.broadcastLimitBytes", "100000")
    for lookup_df, is_broadcast in ((facts, True), (large_df, False)):
        Lookup.of(lookup_df).attach(rows, ["key"]).explain()
        assert ("SortMergeJoin" not in capsys.readouterr().out) == is_broadcast


def test_salting_balances_hot_key_and_replicates_only_its_lookup_rows(rows, facts):
    salted_df, replicated_df = salt_hot_keys(rows, facts, ["key"], rows_per_chunk=100)
    assert (
        salted_df.groupBy("key", "chunk").count().selectExpr("max(count)").first()[0]
        < 140
    )
    assert dict(replicated_df.groupBy("fact").count().collect()) == {
        1: 10,
        2: 10,
        3: 1,
        4: 1,
        5: 1,
    }


def test_large_lookup_rows_are_replicated_only_once_per_core(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(600 * parallelism).selectExpr(
        "id", "if(id % 2 = 0, 'heavy', 'light') AS key"
    )
    lookup_df = spark.createDataFrame(
        [("heavy", 10**7), ("light", 10)], "key string, n_nodes int"
    )
    salted_df, replicated_df = salt_hot_keys(
        df, lookup_df, ["key"], rows_per_chunk=100, weight="n_nodes"
    )
    assert dict(replicated_df.groupBy("key").count().collect()) == {
        "heavy": parallelism,
        "light": 3 * parallelism,
    }
    assert salted_df.join(replicated_df, ["key", "chunk"]).count() == 600 * parallelism
