"""Time-series grid search shared by all model families: cross-validate, select, refit and test."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from sunfleet.columns import MODEL_KEY
from sunfleet.functions import sql_literal, sql_literal_list
from sunfleet.functions.statistics import (
    regression_metrics,
    population_variance,
    r_squared,
)
from sunfleet.models.data import TrainingData
from sunfleet.models.family import ModelFamily, fit_families, score_families
from sunfleet.models.model import SMALL_ROW_GROUP_OPTIONS
from sunfleet.models.scoring import build_scorer
from sunfleet.operators.lookup import Lookup
from sunfleet.operators.relational import summarize, union_all
from sunfleet.workspace import materialize


def _fold_label_stats(data: TrainingData) -> DataFrame:
    """Compute the label count and variance of each fold's training and validation sets, per plant."""
    fold_expr = f"explode(sequence(greatest(segment - 1, 0), {data.split.n_folds - 1})) AS fold_no"
    labels = {
        "fit": "if(segment <= fold_no, generation, NULL)",
        "valid": "if(segment > fold_no, generation, NULL)",
    }
    return summarize(
        data.training_rows.selectExpr("plant_id", "segment", "generation", fold_expr),
        ["plant_id", "fold_no"],
        *(f"count({label}) AS n_{subset}" for subset, label in labels.items()),
        *(
            f"{population_variance(label)} AS {subset}_variance"
            for subset, label in labels.items()
        ),
    )


class ModelSearch:
    """Tunes and refits the given model families for every plant. Results are computed lazily.

    Ranking candidates requires cross-validation folds, so without folds each family must have a single candidate.
    With `refit_all`, every candidate is refitted and tested, not just the best.
    """

    def __init__(
        self,
        data: TrainingData,
        families: Sequence[ModelFamily],
        refit_all: bool = False,
    ):
        if len({family.name for family in families}) < len(families):
            raise ValueError("each model family needs a name of its own")
        if not data.split.n_folds and any(len(family.grid) > 1 for family in families):
            raise ValueError(
                "choosing among several candidates needs a split with folds"
            )
        self.data = data
        self.families = families
        self.refit_all = refit_all

    @property
    def _params(self) -> str:
        """SQL expression that resolves `params` from a row's model name and candidate."""
        branches = [
            f"if(model_name = {sql_literal(family.name)}, {family.params}, NULL)"
            for family in self.families
        ]
        return f"coalesce({', '.join([*branches, 'CAST(NULL AS map<string, double>)'])}) AS params"

    @cached_property
    def _scored_folds(self) -> DataFrame:
        errors_df = score_families(self.data, self.families)
        r2_exprs = (
            f"{r_squared(f'n_{subset}', f'{subset}_error / n_{subset}', f'{subset}_variance')} AS {subset}_r2"
            for subset in ("fit", "valid")
        )
        return materialize(
            errors_df.join(
                _fold_label_stats(self.data), ["plant_id", "fold_no"], "left"
            ).selectExpr(
                *MODEL_KEY,
                "candidate",
                self._params,
                "fold_no",
                "n_fit",
                "n_valid",
                *r2_exprs,
                "error",
            )
        )

    @property
    def fold_scores(self) -> DataFrame:
        """`fit_r2` and `valid_r2` per plant, model, candidate and fold."""
        return self._scored_folds.where("error IS NULL").drop("error")

    @property
    def candidates(self) -> DataFrame:
        """Cross-validation scores and `score_rank` per candidate. `is_best` flags the first candidate with rank 1."""

        def build_mean_expr(term: str) -> str:
            # Sum in fold order so that equivalent candidates get identical means and tie deterministically.
            return (
                f"aggregate(folds, 0D, (total, fold) -> total + {term}) / size(folds)"
            )

        score_expr = "mean_r2"
        for family in self.families:
            if family.score_decimals is not None:
                rounded_expr = f"round(mean_r2, {family.score_decimals})"
                score_expr = f"if(model_name = {sql_literal(family.name)}, {rounded_expr}, {score_expr})"
        rank_window = (
            f"PARTITION BY plant_id, model_name ORDER BY {score_expr} DESC NULLS LAST"
        )
        return (
            summarize(
                self.fold_scores.repartition(*MODEL_KEY),
                [*MODEL_KEY, "candidate"],
                "first(params) AS params",
                "max(n_valid) AS n_valid",
                "sort_array(collect_list(struct(fold_no, fit_r2, valid_r2))) AS folds",
            )
            .selectExpr(
                "*",
                f"{build_mean_expr('fold.fit_r2')} AS mean_fit_r2",
                f"{build_mean_expr('fold.valid_r2')} AS mean_r2",
            )
            .selectExpr(
                "* EXCEPT (folds)",
                f"sqrt({build_mean_expr('pow(fold.valid_r2 - mean_r2, 2)')}) AS std_r2",
                f"rank() OVER ({rank_window}) AS score_rank",
                f"row_number() OVER ({rank_window}, candidate) = 1 AS is_best",
            )
        )

    @cached_property
    def _chosen(self) -> Lookup:
        """The candidates selected for refitting."""
        if self.data.split.n_folds:
            failed_df = self._scored_folds.where("error IS NOT NULL").select("plant_id")
            eligible_df = self.candidates.select(
                *MODEL_KEY, "candidate", "is_best"
            ).join(failed_df, "plant_id", "left_anti")
            return Lookup.of(
                eligible_df if self.refit_all else eligible_df.where("is_best")
            )
        name_expr = f"explode(CAST(array({sql_literal_list(family.name for family in self.families)}) AS array<string>))"
        return self.data.plants.select(
            "plant_id",
            f"{name_expr} AS model_name",
            "0 AS candidate",
            "true AS is_best",
        )

    @cached_property
    def _refitted(self) -> DataFrame:
        tasks_df = self._chosen.table.selectExpr(
            *MODEL_KEY, "candidate", f"{self.data.split.final_fold} AS fold_no"
        )
        return materialize(
            fit_families(self.data, self.families, tasks_df).drop("fold_no"),
            **SMALL_ROW_GROUP_OPTIONS,
        )

    @cached_property
    def _tested(self) -> DataFrame:
        scorer = build_scorer(
            self.data, self._refitted.where("error IS NULL"), "model_name", "candidate"
        )
        scores_df = summarize(
            scorer.predict(self.data.test_rows, "row_id", "generation", checked=True),
            [*MODEL_KEY, "candidate", "error"],
            "count(*) AS n_test",
            *regression_metrics("generation", "predicted"),
        )
        return materialize(scores_df)

    @cached_property
    def failures(self) -> Lookup:
        """The plants for which any family failed, with the first `error`, its `model_name` and its `step`.

        The steps are validation, fit and test. A failure excludes all of the plant's models, across families.
        """
        steps = {"validation": self._scored_folds} if self.data.split.n_folds else {}
        failure_template = (
            "struct({} AS place, model_name, '{}' AS step, error) AS failure"
        )
        errors_df = union_all(
            results_df.where("error IS NOT NULL").selectExpr(
                "plant_id", failure_template.format(step_idx, step)
            )
            for step_idx, (step, results_df) in enumerate(
                (steps | {"fit": self._refitted, "test": self._tested}).items()
            )
        )
        first_failure_df = summarize(errors_df, ["plant_id"], "min(failure) AS failure")
        return Lookup.of(first_failure_df.select("plant_id", "failure.*").drop("place"))

    def _without_failures(self, df: DataFrame) -> DataFrame:
        return (
            self.failures.attach(df, ["plant_id"], "left_anti")
            if self.failures.n_rows
            else df
        )

    @property
    def models(self) -> DataFrame:
        """The rows of the best model per plant and family, refitted on the plant's full training set."""
        refitted_df = self._without_failures(self._refitted).selectExpr(
            "* EXCEPT (error)", self._params
        )
        if self.refit_all:
            return self._chosen.where("is_best").attach(
                refitted_df, [*MODEL_KEY, "candidate"], "left_semi"
            )
        return refitted_df

    @property
    def scalers(self) -> DataFrame:
        """The scalers that correspond to `models`."""
        return self._without_failures(self.data.scalers.table)

    def test_scores(self) -> DataFrame:
        """Return all test-set metrics for each refitted candidate, with `n_train`, `n_test` and `params`."""
        scores_df = self._without_failures(self._tested).selectExpr(
            "* EXCEPT (error)", self._params
        )
        return self.data.plants.select("plant_id", "n_train").attach(
            scores_df, ["plant_id"]
        )
