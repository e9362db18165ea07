"""Tests for the sinks, the model store and the shared workspace directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from sunfleet import workspace
from sunfleet.errors import ConcurrentRunError, MissingArtifactError
from sunfleet.models.store import ModelStore, load_artifacts
from sunfleet.operators.lookup import Lookup
from sunfleet.sinks.csv import write_report
from sunfleet.sinks.plant_folders import PlantPartitionedDataset
from sunfleet.sinks.reports import get_latest_reports, publishing
from sunfleet.sinks.runs import PublishedRuns
from sunfleet.sources.history import read_history
from sunfleet.sources.tables import read_table
from tests.builders import make_df, hour, numbered, make_df_from_tuples
from tests.odd_tables import PLANTS, write_edge_case_tables
from tests.support import assert_same_rows, get_file_mtimes, collect_sorted

SCHEMA = "row_id bigint, plant_id string, ts timestamp_ntz, note string"


def list_data_files(root_dir: Path) -> set[Path]:
    return set(root_dir.glob("**/*=*/part-*"))


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_partitioned_dataset_round_trips_special_characters_in_ids_and_text(
    spark, tmp_path, file_format
):
    plant_ids = [*PLANTS, "..", "Ã" * 300, "a:b*[c]", "_x"]
    notes = [
        None,
        "",
        " 1,5 ",
        'say "hi"',
        "two\nlines",
        "two\r\nlines",
        "back\\slash\\",
        "#",
        "null",
        '"',
        '""',
    ]
    df = make_df_from_tuples(
        spark,
        SCHEMA,
        [
            (i, plant_id, hour(i), note)
            for plant_id in plant_ids
            for i, note in enumerate(notes)
        ],
    )
    dataset = PlantPartitionedDataset(spark, str(tmp_path), file_format)
    dataset.replace(df)
    assert_same_rows(dataset.read(SCHEMA), df)
    assert len({path.parent.name.lower() for path in list_data_files(tmp_path)}) == len(
        plant_ids
    )


def test_skewed_partition_is_split_into_sorted_files_and_replaced_independently(
    spark, tmp_path
):
    skewed_rows = [
        (i, "hot", None if i < 5 else hour(-i // 3), None) for i in range(400)
    ]
    dataset = PlantPartitionedDataset(spark, str(tmp_path))
    dataset.replace(
        make_df_from_tuples(spark, SCHEMA, [*skewed_rows, (0, "other", hour(0), None)])
    )
    part_files = sorted(tmp_path.glob("run=*/plant=hot_*/part-*"))
    written_ids = [
        row["row_id"]
        for path in part_files
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert len(part_files) > 4
    assert written_ids == [
        row[0]
        for row in sorted(skewed_rows, key=lambda row: (row[2] or hour(1), row[0]))
    ]

    untouched_files = list_data_files(tmp_path) - set(part_files)
    dataset.replace(make_df_from_tuples(spark, SCHEMA, [(1, "hot", hour(0), "new")]))
    assert collect_sorted(dataset.read(SCHEMA), "plant_id", "note") == [
        ("hot", "new"),
        ("other", None),
    ]
    assert untouched_files < list_data_files(tmp_path)


def test_interrupted_write_leaves_published_data_readable(spark, tmp_path, monkeypatch):
    def make_notes_df(plant_ids: str, note: str):
        return make_df_from_tuples(
            spark, SCHEMA, [(0, plant_id, hour(0), note) for plant_id in plant_ids]
        )

    dataset = PlantPartitionedDataset(spark, str(tmp_path))
    dataset.replace(make_notes_df("AB", "old"))
    mtimes_before = get_file_mtimes(tmp_path)
    snapshot_df = dataset.read(SCHEMA)
    # Simulate a task failure, then a crash between writing the last file and the commit marker.
    failing_expr = "if(plant_id = 'C', raise_error('made up'), note) AS note"
    with pytest.raises(Exception, match="made up"):
        dataset.replace(
            workspace.materialize(make_notes_df("AC", "lost")).selectExpr(
                "* EXCEPT (note)", failing_expr
            )
        )
    with monkeypatch.context() as patch:
        patch.setattr("sunfleet.storage.write_marker", lambda *_: None)
        dataset.replace(make_notes_df("AC", "lost"))
    assert collect_sorted(dataset.read(SCHEMA), "plant_id", "note") == [
        ("A", "old"),
        ("B", "old"),
    ]

    dataset.replace(make_notes_df("AD", "new"))
    assert collect_sorted(dataset.read(SCHEMA), "plant_id", "note") == [
        ("A", "new"),
        ("B", "old"),
        ("D", "new"),
    ]
    assert collect_sorted(read_history(spark, str(tmp_path)), "plant_id") == [
        ("A",),
        ("B",),
        ("D",),
    ]
    assert (
        mtimes_before < get_file_mtimes(tmp_path),
        collect_sorted(snapshot_df, "note"),
    ) == (True, [("old",)] * 2)
    partition_dirs = {
        plant_id: Path(path)
        for plant_id, path in collect_sorted(dataset.locate(make_notes_df("ABC", "")))
    }
    assert [
        pq.read_table(path)["note"].to_pylist() for path in partition_dirs.values()
    ] == [["new"], ["old"]]
    active_run_dirs = set(tmp_path.glob("run=*")) - set(
        map(Path, dataset.table.retired_runs())
    )
    assert active_run_dirs == {path.parent for path in partition_dirs.values()}


def test_replace_raises_on_existing_unpublished_data(spark, tmp_path):
    (tmp_path / "plant=A_1").mkdir()
    with pytest.raises(ValueError, match="no run has published"):
        PlantPartitionedDataset(spark, str(tmp_path)).replace(
            make_df_from_tuples(spark, SCHEMA, [])
        )


def test_runs_are_tracked_and_only_one_concurrent_run_is_published(spark, tmp_path):
    runs = PublishedRuns(spark, str(tmp_path))
    run_names = [None]
    for count in range(10):
        assert (runs.count(), runs.last(), runs.all()) == (
            count,
            run_names[-1],
            run_names[1:],
        )
        with runs.publishing() as run_name:
            run_names.append(run_name)
    with pytest.raises(
        ConcurrentRunError
    ), runs.publishing(), runs.publishing() as first_committed:
        pass
    assert runs.last() == first_committed


def test_reports_are_published_atomically_and_isolated_per_run(spark, tmp_path):
    def get_row_counts() -> list[int]:
        return [
            get_latest_reports(spark, str(tmp_path), "job").read(name, SCHEMA).count()
            for name in ("results", "skipped")
        ]

    def run_job(n_results: int, n_skipped: int | None) -> None:
        with publishing(spark, str(tmp_path), "job") as reports:
            reports.write_in_order(
                make_df_from_tuples(spark, SCHEMA, [(0, "A", hour(0), "")] * n_results),
                "results",
            )
            if n_skipped is None:
                raise InterruptedError("made-up stop")
            reports.write(
                make_df_from_tuples(spark, SCHEMA, [(0, "B", hour(0), "")] * n_skipped),
                "skipped",
            )

    assert get_latest_reports(spark, str(tmp_path), "job") is None
    run_job(2, 1)
    with pytest.raises(InterruptedError):
        run_job(5, None)
    assert get_row_counts() == [2, 1]
    run_job(0, 3)
    assert get_row_counts() == [0, 3]


def test_empty_report_is_not_written(spark, tmp_path):
    write_report(make_df_from_tuples(spark, SCHEMA, []), str(tmp_path), "report")
    assert not (tmp_path / "report").exists()


def test_store_state_is_independent_of_save_order(spark, tmp_path):
    log_dir = write_edge_case_tables(tmp_path / "logs")
    log_dfs = [
        read_table(spark, log_dir, table)
        for table in ("stored_scalers", "stored_models")
    ]
    bulk_store, reversed_store = (
        ModelStore(spark, str(tmp_path / name)) for name in ("at_once", "backwards")
    )
    bulk_store.apply_saves(*log_dfs)
    for condition in ("hour(saved_at) = 1", "hour(saved_at) = 0", "true"):
        reversed_store.apply_saves(*(df.where(condition) for df in log_dfs))

    assert reversed_store.catalog().collect() == bulk_store.catalog().collect()
    names = [row.artifact_name for row in reversed_store.catalog().collect()]
    assert names == sorted(names)
    actual = reversed_store.load_all()
    expected = load_artifacts(spark, log_dir)
    assert_same_rows(actual.scalers.table, expected.scalers.table)
    assert_same_rows(actual.models.rows, expected.models.rows)


@pytest.fixture
def model(spark):
    def make_single_leaf_model(plant_id: str, name: str, value: float | None):
        nodes = value and [{"tree": 0, "node": 0, "node_value": value}]
        return make_df(
            spark,
            "stored_models",
            [{"plant_id": plant_id, "model_name": name, "nodes": nodes}],
        )

    return make_single_leaf_model


def load_leaf_values(store: ModelStore) -> list[tuple]:
    return collect_sorted(
        store.load_all().models.rows, "plant_id", "nodes[0].node_value"
    )


def test_save_is_append_only_and_visible_only_after_commit(
    spark, model, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path / "models"))
    store.save(models=model("A", "m", 1.0).union(model("B", "m", 2.0)))
    mtimes_before = get_file_mtimes(tmp_path)
    with monkeypatch.context() as patch:
        # Simulate a crash between writing the rows and the commit marker.
        patch.setattr("sunfleet.storage.write_marker", lambda *_: None)
        store.save(models=model("B", "m", 9.0))
    store.save(models=model("A", "m", 3.0))
    assert mtimes_before < get_file_mtimes(tmp_path)
    compacted = store.compact_into(str(tmp_path / "compacted"))
    assert (
        load_leaf_values(store)
        == load_leaf_values(compacted)
        == [("A", 3.0), ("B", 2.0)]
    )
    assert collect_sorted(compacted.catalog(), "n_saves") == [(1,), (1,)]


def test_load_reads_only_latest_index_and_active_revisions_after_many_saves(
    spark, model, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    for revision_no in range(1, 101):
        store.save(
            models=model("B" if revision_no == 7 else "A", "m", float(revision_no))
        )
    assert collect_sorted(store.catalog(), "plant_id", "n_saves") == [
        ("A", 99),
        ("B", 1),
    ]
    assert collect_sorted(
        store.load_all(as_of=store.revisions()[5]).models.rows, "nodes[0].node_value"
    ) == [(6.0,)]

    def corrupt_files_except(*preserved_prefixes: str) -> None:
        for path in tmp_path.glob("*/*/part-*"):
            if not str(path.relative_to(tmp_path)).startswith(preserved_prefixes):
                path.write_bytes(
                    b"spoiled on purpose, so that any read of it would fail"
                )

    corrupt_files_except(
        "indexes/000000100", "revisions/000000100", "revisions/000000007"
    )
    assert load_leaf_values(store) == [("A", 100.0), ("B", 7.0)]
    corrupt_files_except("indexes/000000100", "revisions/000000007")
    plant_models_df = store.load_all(
        Lookup.of(make_df_from_tuples(spark, "plant_id string", [("B",)]))
    ).models.rows
    assert (
        collect_sorted(plant_models_df, "nodes[0].node_value")
        == collect_sorted(store.load("B", "m"), "nodes[0].node_value")
        == [(7.0,)]
    )


def test_legacy_store_without_index_supports_load_and_save(spark, model, tmp_path):
    (tmp_path / "committed").mkdir()
    for revision_no, (plant_id, value) in enumerate(
        [("A", 1.0), ("B", 2.0), ("A", 3.0)]
    ):
        revision = f"{revision_no:09}-old"
        metadata_exprs = (
            "'model' AS artifact_kind",
            "0L AS save_id",
            "true AS overrides",
            f"'{revision}' AS revision",
        )
        revision_df = model(plant_id, "m", value).selectExpr(
            "* EXCEPT (saved_at)", "localtimestamp() AS saved_at", *metadata_exprs
        )
        revision_df.write.parquet(f"{tmp_path}/revisions/{revision}")
        (tmp_path / "committed" / revision).touch()
    store = ModelStore(spark, str(tmp_path))
    assert load_leaf_values(store) == [("A", 3.0), ("B", 2.0)]
    store.save(models=model("B", "m", 4.0))
    assert (load_leaf_values(store), collect_sorted(store.catalog(), "n_saves")) == (
        [("A", 3.0), ("B", 4.0)],
        [(2,), (2,)],
    )


def test_bucketed_store_supports_load_and_save_with_any_bucket_count(
    spark, model, tmp_path
):
    models_df = model("A", "m", 1.0).union(model("B", "m", 2.0)).drop("saved_at")
    metadata_exprs = (
        "'model' AS artifact_kind",
        "TIMESTAMP_NTZ '2999-01-01' AS saved_at",
        "0L AS save_id",
        "plant_id AS part",
    )
    models_df.selectExpr("*", *metadata_exprs).write.partitionBy("part").parquet(
        str(tmp_path / "models")
    )
    store = ModelStore(spark, str(tmp_path / "models"))
    store.save(models=model("A", "m", 3.0))
    assert load_leaf_values(store) == [("A", 3.0), ("B", 2.0)]


def test_save_overwrites_only_artifact_with_matching_key(spark, model, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    store.save(
        models=model("A", "b_c", 1.0)
        .union(model("A_b", "c", 2.0))
        .union(model("A", "processor", 3.0))
    )
    store.save(models=model("A", "b_c", 4.0).union(model("A", "broken", None)))
    values = [
        store.load(*key).first().nodes[0].node_value
        for key in (("A", "b_c"), ("A_b", "c"), ("A", "processor"))
    ]
    assert values == [4.0, 2.0, 3.0]
    assert collect_sorted(
        store.catalog().where("artifact_name = 'A_b_c'"), "plant_id", "n_saves"
    ) == [("A", 2), ("A_b", 1)]
    for missing_key in (("A",), ("A", "broken"), ("a", "b_c")):
        assert not store.exists(*missing_key)
        with pytest.raises(MissingArtifactError):
            store.load(*missing_key)


def test_materialize_uses_checkpoint_dir_and_scratch_scope_deletes_only_its_own_files(
    spark,
):
    def list_input_files(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_files = list_input_files(workspace.materialize(spark.range(3)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in scoped_files + list_input_files(unscoped_df)
    )
    assert not any(path.exists() for path in scoped_files)
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
