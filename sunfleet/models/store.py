"""Persistent storage for scalers and models.

An *artifact* is a plant's scaler or one of its models. Saves are upserts: only an artifact's latest save is
*current*. If that save is not *loadable* (it has no content), the artifact is treated as missing.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sunfleet import storage
from sunfleet.columns import COLUMN_PREFIX, MODEL_KEY
from sunfleet.errors import MissingArtifactError
from sunfleet.functions import sql_literal, sql_literal_list
from sunfleet.models.further import with_extra_measures
from sunfleet.models.model import (
    CUSTOM_MODEL_REGISTRY,
    MODEL_SCHEMA,
    SMALL_ROW_GROUP_OPTIONS,
)
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import (
    conform_to_schema,
    get_latest_rows,
    empty_dataframe,
    summarize,
    union_all,
    with_columns,
)
from sunfleet.session import run_concurrently
from sunfleet.sinks.runs import PublishedRuns
from sunfleet.sources.tables import RANGES_TYPE, read_table, table_path

SCALER_NAME = "processor"

_ARTIFACT_KEYS = ["plant_id", "artifact_kind", "model_name"]
_SAVE_KEYS = [*_ARTIFACT_KEYS, "saved_at", "save_id", "revision"]
_MODEL_ROWS_SCHEMA = (
    f"plant_id string, model_name string, {MODEL_SCHEMA}, features array<string>, ranges {RANGES_TYPE},"
    " params map<string, double>"
)
_SCHEMA = (
    f"{_MODEL_ROWS_SCHEMA}, artifact_kind string, saved_at timestamp_ntz, save_id bigint, revision string, overrides boolean,"
    " train_end_ts timestamp_ntz"
)
_INDEX_SCHEMA = (
    "plant_id string, artifact_kind string, model_name string, saved_at timestamp_ntz, save_id bigint, revision string,"
    " loadable boolean, kind string, features array<string>, n_trees int, n_nodes int"
)
_HAS_CONTENT = """if(artifact_kind = 'scaler', size(ranges) > 0,
    size(nodes.node) > 0 OR size(linear) > 0 OR kind IS NOT NULL) IS TRUE"""


class StoredModels(NamedTuple):
    """The current models. `saved` lists them all with a `loadable` flag, and `rows` holds the loadable ones.

    `use_further` is true if any model was trained on a plant's extra measures.
    """

    saved: Lookup
    rows: DataFrame
    use_further: bool = False

    @property
    def names(self) -> Lookup:
        """`plant_id` and `model_name` of the loadable models."""
        return self.saved.where("loadable").select(*MODEL_KEY)

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the `further` map of extra measures if any model needs it."""
        return with_extra_measures(df) if self.use_further else df

    def faults(self, df: DataFrame, features: Sequence[str]) -> Lookup:
        """Return each saved model with the `fault` that prevents it from scoring `df` with `features`, or null."""
        saved = self.saved
        available_expr = f"array({sql_literal_list(features)})"
        if self.use_further:
            extra_names_df = with_extra_measures(df).selectExpr(
                "plant_id", "explode(map_keys(further)) AS title"
            )
            extra_features_df = summarize(
                extra_names_df,
                ["plant_id"],
                f"collect_set('{COLUMN_PREFIX}' || title) AS own_features",
            )
            saved = Lookup.of(saved.table.join(extra_features_df, "plant_id", "left"))
            available_expr += " || coalesce(own_features, array())"
        return saved.select(
            *MODEL_KEY,
            f"""CASE WHEN NOT loadable THEN 'unloadable_model'
                WHEN kind NOT IN ({sql_literal_list(["", *CUSTOM_MODEL_REGISTRY])}) THEN 'unknown_kind'
                WHEN size(array_except(features, {available_expr})) > 0 THEN 'missing_feature' END AS fault""",
        )


class Artifacts(NamedTuple):
    """The current loadable scalers and the current models."""

    scalers: Lookup
    models: StoredModels


def get_latest_scalers(saves_df: DataFrame) -> Lookup:
    """Return each plant's latest scaler from a save log, by `saved_at` then `scaler_id`, unless it is empty."""
    latest_df = get_latest_rows(saves_df, ["plant_id"], ["saved_at", "scaler_id"])
    return Lookup.of(
        latest_df.where("size(ranges) > 0").selectExpr("plant_id", "ranges")
    )


def get_latest_models(saves_df: DataFrame) -> StoredModels:
    """Return the latest models from a save log. Deduplication uses only metadata, to avoid shuffling the nodes."""
    metadata_df = saves_df.selectExpr(
        "* EXCEPT (nodes)", "(size(nodes.node) > 0) IS TRUE AS loadable"
    )
    latest = Lookup.of(
        get_latest_rows(metadata_df, MODEL_KEY, ["saved_at", "model_id"])
    )
    models_df = (
        latest.where("loadable")
        .select("model_id")
        .attach(saves_df, ["model_id"], "left_semi")
    )
    default_exprs = ("string(NULL) AS kind", "CAST(NULL AS array<string>) AS features")
    return StoredModels(
        latest.select(*MODEL_KEY, "loadable", *default_exprs),
        conform_to_schema(models_df, _MODEL_ROWS_SCHEMA),
    )


def _to_save_records(scalers: DataFrame | None, models: DataFrame | None) -> DataFrame:
    dfs = []
    if scalers is not None:
        dfs.append(
            scalers.selectExpr(
                "*", "'scaler' AS artifact_kind", f"'{SCALER_NAME}' AS model_name"
            )
        )
    if models is not None:
        dfs.append(models.selectExpr("*", "'model' AS artifact_kind"))
    return union_all(dfs)


def _summarize_saves(stored_df: DataFrame) -> DataFrame:
    """Aggregate stored rows into one row per save, with the index columns and the `overrides` flag."""
    size_exprs = (
        f"int(sum(if(size(nodes.node) > 0, size({array_expr}), NULL))) AS {name}"
        for name, array_expr in (
            ("n_trees", "array_distinct(nodes.tree)"),
            ("n_nodes", "nodes.node"),
        )
    )
    agg_exprs = (
        f"bool_or({_HAS_CONTENT}) AS loadable",
        "first(kind) AS kind",
        "first(features) AS features",
        *size_exprs,
    )
    return summarize(stored_df, [*_SAVE_KEYS, "overrides"], *agg_exprs)


def _get_latest_saves(saves_df: DataFrame, turn: str) -> DataFrame:
    """Return each artifact's latest save, ignoring those written before a save with `overrides` set.

    `turn` names the column that defines the write order.
    """
    partition_by = f"PARTITION BY {', '.join(_ARTIFACT_KEYS)}"
    is_overridden = f"({turn} < max(if(overrides, {turn}, NULL)) OVER ({partition_by})) IS TRUE AS is_overridden"
    row_number = f"row_number() OVER ({partition_by} ORDER BY is_overridden, saved_at DESC, save_id DESC, {turn} DESC) AS place"
    return conform_to_schema(
        saves_df.selectExpr("*", is_overridden)
        .selectExpr("*", row_number)
        .where("place = 1"),
        _INDEX_SCHEMA,
    )


class ModelStore:
    """Stores scalers and models in an append-only log of Parquet directories (*revisions*), indexing the current saves.

    Each save writes one revision and a new index without modifying existing files. Both become visible only once
    published, so artifacts saved in one call are committed atomically. A load reads the latest index and only the
    revisions it references, regardless of the length of the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._runs = PublishedRuns(spark, path)

    def _unindexed_revisions(self) -> list[str]:
        """List legacy revisions from before version 0.3. The empty name denotes version 0.1's bucket directories."""
        return ["", *storage.list_names(self.spark, f"{self.path}/committed")]

    def _read(self, revisions: Iterable[str]) -> DataFrame:
        def list_subdirs(revision: str) -> list[str]:
            if revision:
                return [f"revisions/{revision}"]
            return [
                name
                for name in storage.list_names(self.spark, self.path)
                if name.startswith("part=")
            ]

        paths = [
            f"{self.path}/{subdir}"
            for revision in revisions
            for subdir in list_subdirs(revision)
        ]
        reader = self.spark.read.schema(_SCHEMA).option("recursiveFileLookup", "true")
        stored_df = (
            reader.parquet(*paths) if paths else empty_dataframe(self.spark, _SCHEMA)
        )
        return with_columns(stored_df, {"revision": "coalesce(revision, '')"})

    def revisions(self) -> list[str]:
        """List the published revisions, oldest first. Any of them can be passed to `load_all` as `as_of`."""
        return self._runs.all()

    def _index(self, as_of: str | None = None) -> DataFrame:
        if revision := as_of or self._runs.last():
            index_path = storage.require_path(
                self.spark, f"{self.path}/indexes/{revision}"
            )
            return self.spark.read.schema(_INDEX_SCHEMA).parquet(index_path)
        return _get_latest_saves(
            _summarize_saves(self._read(self._unindexed_revisions())), turn="revision"
        )

    def _append(self, saves_df: DataFrame, **metadata_exprs: str) -> None:
        with self._runs.publishing() as revision:
            revision_df = conform_to_schema(
                with_columns(saves_df, {**metadata_exprs, "revision": f"'{revision}'"}),
                _SCHEMA,
            )
            writer = revision_df.sortWithinPartitions("plant_id").write.options(
                **SMALL_ROW_GROUP_OPTIONS
            )
            writer.parquet(f"{self.path}/revisions/{revision}")
            index_df = self._index()
            updates_df = _summarize_saves(self._read([revision]))
            combined_df = union_all(
                [
                    index_df.selectExpr("*", "0 AS turn"),
                    updates_df.selectExpr("*", "1 AS turn"),
                ]
            )
            _get_latest_saves(combined_df, "turn").write.parquet(
                f"{self.path}/indexes/{revision}"
            )

    def save(
        self, scalers: DataFrame | None = None, models: DataFrame | None = None
    ) -> None:
        """Upsert artifacts by plant and name, leaving all others unchanged.

        A model saved with its own `ranges` always uses them for scaling, even if its plant's scaler changes.
        """
        now = datetime.now(UTC).replace(tzinfo=None)
        self._append(
            _to_save_records(scalers, models),
            saved_at=f"TIMESTAMP_NTZ '{now}'",
            save_id="0L",
            overrides="true",
        )

    def save_trained(self, scalers: DataFrame, models: DataFrame) -> None:
        """Like `save`, but other models that depend on a replaced scaler are saved again with its old ranges."""
        if storage.exists(self.spark, self.path):
            existing = self.load_all(Lookup.of(scalers.select("plant_id")))
            dependent_df = existing.scalers.attach(
                existing.models.rows.where("ranges IS NULL").drop("ranges"),
                ["plant_id"],
            )
            retrained = Lookup.of(models.select(*MODEL_KEY).distinct())
            models = union_all(
                [models, retrained.attach(dependent_df, MODEL_KEY, "left_anti")]
            )
        self.save(scalers, models)

    def apply_saves(self, scaler_saves: DataFrame, model_saves: DataFrame) -> None:
        """Merge timestamped save logs, keeping each artifact's latest save. Idempotent and order-independent."""
        scalers = scaler_saves.withColumnRenamed("scaler_id", "save_id")
        self._append(
            _to_save_records(
                scalers, model_saves.withColumnRenamed("model_id", "save_id")
            )
        )

    def compact_into(self, path: str) -> "ModelStore":
        """Copy only the current saves to a new store at `path` and return it. This store is not modified."""
        current, stats = Lookup.measured(
            self._index().select(*_SAVE_KEYS), "collect_set(revision) AS revisions"
        )
        compacted = ModelStore(self.spark, path)
        compacted._append(
            current.attach(self._read(stats["revisions"]), _SAVE_KEYS, "left_semi")
        )
        return compacted

    def catalog(self) -> DataFrame:
        """Return one row per artifact, sorted by name. `artifact_name` is a display label and may not be unique.

        Computing `n_saves` scans the keys and timestamps of all revisions, but not their content.
        """
        history_df = self._read([*self._unindexed_revisions(), *self.revisions()])
        counts_df = summarize(
            history_df,
            _ARTIFACT_KEYS,
            "count(DISTINCT struct(saved_at, save_id)) AS n_saves",
        )
        name_expr = (
            "plant_id || '_' || replace(lower(model_name), ' ', '_') AS artifact_name"
        )
        return (
            self._index()
            .join(counts_df, _ARTIFACT_KEYS)
            .selectExpr(
                *_ARTIFACT_KEYS,
                name_expr,
                "n_saves",
                "saved_at",
                "loadable",
                "n_trees",
                "n_nodes",
            )
            .orderBy("artifact_name", *_ARTIFACT_KEYS)
        )

    def _artifact(self, plant_id: str, model_name: str | None) -> DataFrame | None:
        kind, name = (
            ("scaler", SCALER_NAME) if model_name is None else ("model", model_name)
        )
        key_filter = f"plant_id = {sql_literal(plant_id)} AND artifact_kind = '{kind}' AND model_name = {sql_literal(name)}"
        current_df = self._index().where(f"{key_filter} AND loadable")
        if entry := current_df.first():
            return (
                self._read([entry.revision])
                .where(key_filter)
                .join(current_df, _SAVE_KEYS, "left_semi")
            )
        return None

    def exists(self, plant_id: str, model_name: str | None = None) -> bool:
        """Return whether a plant's model, or its scaler if `model_name` is omitted, can be loaded."""
        return self._artifact(plant_id, model_name) is not None

    def load(self, plant_id: str, model_name: str | None = None) -> DataFrame:
        """Load the rows of a plant's model, or of its scaler if `model_name` is omitted."""
        if (artifact_df := self._artifact(plant_id, model_name)) is None:
            raise MissingArtifactError(
                f"plant {plant_id!r} has no stored {model_name or 'scaler'}"
            )
        return artifact_df

    def load_all(
        self, plants: Lookup | None = None, as_of: str | None = None
    ) -> Artifacts:
        """Load a snapshot of the artifacts, optionally for some `plants` or `as_of` a revision.

        Later saves do not affect the result.
        """
        index_df = self._index(as_of)
        current, stats = Lookup.measured(
            (
                index_df.join(plants.select("plant_id").hinted, "plant_id", "left_semi")
                if plants
                else index_df
            ),
            f"count_if(exists(features, name -> startswith(name, '{COLUMN_PREFIX}'))) AS n_further",
            "collect_set(if(loadable, revision, NULL)) AS revisions",
        )
        stored_df = self._read(stats["revisions"])

        def load_content(kind: str) -> DataFrame:
            kind_filter = f"artifact_kind = '{kind}'"
            loadable_keys = current.where(f"loadable AND {kind_filter}").select(
                *_SAVE_KEYS
            )
            return loadable_keys.attach(
                stored_df.where(kind_filter), _SAVE_KEYS, "left_semi"
            )

        saved = current.where("artifact_kind = 'model'").select(
            *MODEL_KEY, "loadable", "kind", "features"
        )
        models = StoredModels(
            saved,
            conform_to_schema(load_content("model"), _MODEL_ROWS_SCHEMA),
            stats["n_further"] > 0,
        )
        return Artifacts(
            Lookup.of(load_content("scaler").select("plant_id", "ranges")), models
        )


def load_artifacts(spark: SparkSession, location: str) -> Artifacts:
    """Load artifacts from a `ModelStore`, or from a directory with `stored_scalers` and `stored_models` save logs."""
    if not storage.exists(
        spark, table_path(storage.require_path(spark, location), "stored_models")
    ):
        return ModelStore(spark, location).load_all()
    return Artifacts(
        *run_concurrently(
            spark,
            lambda: get_latest_scalers(read_table(spark, location, "stored_scalers")),
            lambda: get_latest_models(read_table(spark, location, "stored_models")),
        )
    )
