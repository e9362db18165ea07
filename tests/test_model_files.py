"""Tests that model tables use small Parquet row groups to limit reader memory."""

from pathlib import Path

import pyarrow.parquet as pq

from sunfleet.models.data import TrainingData
from sunfleet.models.family import ModelFamily
from sunfleet.models.search import ModelSearch
from sunfleet.models.store import ModelStore
from sunfleet.workspace import new_temp_path, scratch_scope
from tests.builders import make_df, numbered, make_plant_hours

N_MODELS, N_NODES = 200, 4000
# Synthetic leaf-only trees, with hashed values so the data does not compress.
NODES_EXPR = f"""transform(sequence(0, {N_NODES - 1}), n -> struct(n AS tree, 0 AS node, string(NULL) AS feature,
    double(NULL) AS threshold, int(NULL) AS left_node, int(NULL) AS right_node,
    xxhash64(plant_id, n) / 7D AS node_value, xxhash64(n, plant_id) AS weight, 0D AS impurity)) AS nodes"""


def count_models_per_row_group(files: list[Path]) -> list[int]:
    footers = [pq.read_metadata(file) for file in files]
    return [
        footer.row_group(i).num_rows
        for footer in footers
        for i in range(footer.num_row_groups)
    ]


def test_model_store_writes_small_row_groups(spark, tmp_path):
    plants_df = spark.range(N_MODELS, numPartitions=1).selectExpr(
        "string(id) AS plant_id", "'forest' AS model_name"
    )
    store = ModelStore(spark, str(tmp_path))
    store.save(models=plants_df.selectExpr("*", NODES_EXPR))
    row_group_sizes = count_models_per_row_group(
        list(tmp_path.glob("revisions/*/part-*"))
    )
    assert sum(row_group_sizes) == N_MODELS
    assert max(row_group_sizes) < N_MODELS / 2
    assert (
        store.load_all().models.rows.selectExpr("sum(size(nodes))").first()[0]
        == N_MODELS * N_NODES
    )


class LargeModelFamily(ModelFamily):
    name, grid = "bulky", [{}]

    def fit(self, data, tasks):
        nodes = NODES_EXPR.replace("plant_id", "part")
        return (
            tasks.repartition(1)
            .selectExpr("*", f"explode(sequence(1, {N_MODELS})) AS part")
            .selectExpr("*", nodes)
        )


def test_fitted_models_are_materialized_in_small_row_groups(spark):
    data = TrainingData.build(
        make_df(spark, "plant_hours", numbered(make_plant_hours("plant", 30)))
    )
    with scratch_scope(spark):
        scratch_dir = Path(new_temp_path(spark, "table").removeprefix("file:")).parent
        assert ModelSearch(data, [LargeModelFamily()])._refitted.count() == N_MODELS
        files = [
            file
            for file in scratch_dir.glob("*/part-*")
            if "nodes" in pq.read_schema(file).names
        ]
        assert max(count_models_per_row_group(files)) < N_MODELS / 2
