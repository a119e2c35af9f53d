"""Cross-validation: per-fold models, out-of-fold scores and ensemble predictions for new cases."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from riskloom.columns import FOLD, SCORE
from riskloom.distributed.actions import map_concurrently
from riskloom.functions.scalars import array_mean
from riskloom.functions.sql import alias, array, quote_identifiers
from riskloom.models.fitted import FittedModel, add_probabilities
from riskloom.models.inputs import ModelInput
from riskloom.models.learners import Learner, NeuralNet
from riskloom.operators.cases import labelled
from riskloom.operators.folds import FoldSplitter
from riskloom.operators.matrix import FEATURES, pack_arrays
from riskloom.sources.partitioned import FoldTables
from riskloom.sources.workspace import Workspace

MEMBER_SCORES = "member_scores"

# Wider inputs are packed and written without a shuffle, which would cost an extra write to disk.
_MAX_SHUFFLED_WIDTH = 32


@dataclass(frozen=True)
class FoldedInput:
    """A model input stored partitioned by fold, so that every training pass reads from files."""

    tables: FoldTables
    data: ModelInput
    n_folds: int

    @classmethod
    def store(
        cls, workspace: Workspace, name: str, data: ModelInput, folds: FoldSplitter
    ) -> "FoldedInput":
        """Assign folds and write all cases, with unlabelled cases in a separate partition."""
        cases = folds.assign(data.cases)
        if len(data.predictors) <= _MAX_SHUFFLED_WIDTH:
            # Avoid small files: MLlib runs one task per file for every tree level or epoch.
            cases = cases.hint("rebalance", FOLD)
        else:
            cases = pack_arrays(cases)
        tables = FoldTables.write(workspace, name, cases)
        return cls(tables, replace(data, cases=tables.cases), folds.n_folds)

    def cross_validate(
        self, learner: Learner, stop_on_held_out: bool = False
    ) -> list[FittedModel]:
        """Fit one model per fold concurrently, training each on the remaining folds.

        ``stop_on_held_out`` uses the held-out fold for early stopping. This leaves more data for
        training but makes the out-of-fold scores optimistically biased.
        """
        spark = self.data.cases.sparkSession
        folds = range(self.n_folds)

        def build_train_set(fold: int) -> ModelInput:
            cases = self.tables.training(fold)
            n_fits = max(self.data.n_fits, self.n_folds)
            return _validate_training_data(
                replace(self.data, cases=cases, n_fits=n_fits)
            )

        def fit_fold(fold: int) -> FittedModel:
            return learner.fit(
                train_sets[fold],
                self.tables.held_out(fold) if stop_on_held_out else None,
            )

        train_sets = map_concurrently(spark, build_train_set, folds)
        if isinstance(learner, NeuralNet) and not stop_on_held_out:
            labelled_data = replace(
                self.data, cases=self.data.cases.filter(isnotnull(FOLD))
            )
            models = learner.fit_each(
                labelled_data, [col(FOLD) != fold for fold in folds]
            )
        else:
            models = map_concurrently(spark, fit_fold, folds)
        return [replace(model, held_out_fold=fold) for fold, model in enumerate(models)]


def fit_on_all(data: ModelInput, learner: Learner) -> FittedModel:
    """Fit a single model on all labelled cases."""
    return learner.fit(
        _validate_training_data(replace(data, cases=labelled(data.cases)))
    )


def _validate_training_data(train: ModelInput) -> ModelInput:
    if not train.predictors or train.cases.isEmpty():
        raise ValueError("there are no labelled cases or no predictors to train on")
    return train


def predict_ensemble(cases: DataFrame, models: Sequence[FittedModel]) -> DataFrame:
    """Replace ``features`` with the per-model ``member_scores`` and their mean, ``score``.

    Cases in a fold are scored only by the models that held that fold out; other cases are scored
    by all models. The data is partitioned by fold, so each file is still read only once.
    """
    if FOLD not in cases.columns:
        return _average_member_scores(cases, models)
    folds = sorted({model.held_out_fold for model in models} - {None})
    out_of_fold = (
        _average_member_scores(
            cases.filter(col(FOLD) == fold),
            [m for m in models if m.held_out_fold == fold],
        )
        for fold in folds
    )
    return reduce(
        DataFrame.union,
        out_of_fold,
        _average_member_scores(cases.filter(isnull(FOLD)), models),
    )


def _average_member_scores(
    cases: DataFrame, models: Sequence[FittedModel]
) -> DataFrame:
    passthrough_cols = [name for name in cases.columns if name != FEATURES]
    score_cols = [f"_vote_{index}" for index in range(len(models))]
    if all(model.scorer for model in models):
        cases = add_probabilities(cases, dict(zip(score_cols, models, strict=True)))
    else:
        for model, name in zip(models, score_cols, strict=True):
            cases = model.predict(cases, name)
    scored_df = cases.selectExpr(
        *quote_identifiers(passthrough_cols),
        alias(array(score_cols, "DOUBLE"), MEMBER_SCORES),
    )
    return scored_df.withColumn(SCORE, expr(array_mean(MEMBER_SCORES)))
