"""Experiments outside the standard training job: decision tree diagnostics and the impact of feature selection."""

from dataclasses import replace

from pyspark.sql import DataFrame

from sunfleet.models.importance import (
    feature_importance,
    restrict_scalers,
    select_features,
)
from sunfleet.models.search import ModelSearch
from sunfleet.models.store import ModelStore
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize


def retrain_on_selection(
    full_search: ModelSearch, store: ModelStore, n_features: int
) -> DataFrame:
    """Retrain a single-family search on each plant's top features, save the models and compare test RMSE."""
    if len(full_search.families) != 1:
        raise ValueError("features are selected for one model family at a time")
    data = full_search.data
    selections = Lookup.of(
        select_features(
            feature_importance(full_search.models, data.features), n_features
        )
    )
    reduced_search = ModelSearch(
        replace(data, scalers=restrict_scalers(data.scalers, selections)),
        full_search.families,
    )
    store.save(
        full_search.scalers,
        selections.select("plant_id", "selected AS features").attach(
            reduced_search.models, ["plant_id"]
        ),
    )

    full_scores = full_search.test_scores().selectExpr(
        "plant_id", "n_train", "n_test", "rmse AS full_rmse"
    )
    reduced_scores = reduced_search.test_scores().selectExpr(
        "plant_id", "rmse AS reduced_rmse"
    )
    return selections.attach(
        full_scores.join(reduced_scores, "plant_id"), ["plant_id"]
    ).selectExpr(
        "plant_id",
        "n_train",
        "n_test",
        "selected",
        "kept_importance",
        "full_rmse",
        "reduced_rmse",
    )


def describe_trees(search: ModelSearch) -> DataFrame:
    """Return the leaf count and train/test MSE of each plant's decision tree. Training error comes from leaf impurity."""
    tree_stats = summarize(
        search.models.selectExpr("plant_id", "inline(nodes)"),
        ["plant_id"],
        "max(if(node = 0, impurity, NULL)) AS train_variance",
        "int(count_if(feature IS NULL)) AS n_leaves",
        "sum(if(feature IS NULL, weight * impurity, 0)) AS train_error",
    )
    return tree_stats.join(search.test_scores(), "plant_id").selectExpr(
        "plant_id",
        "n_train",
        "train_variance",
        "n_leaves",
        "least(train_error / n_train, train_variance) AS train_mse",
        "mse AS test_mse",
    )
