"""Learners: estimator hyperparameters and the logic to fit them on a single training set."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, xxhash64

from riskloom.columns import CASE_ID, PREDS, TARGET
from riskloom.distributed.actions import map_concurrently, materialize
from riskloom.functions import kernels
from riskloom.functions.tree_kernels import SplitParams
from riskloom.models import boosting
from riskloom.models.binning import CodeValues, fit_bin_grid
from riskloom.models.boosting import TreeParams, TrainingSet
from riskloom.models.fitted import (
    PREDICTION,
    PROBABILITY,
    VECTOR,
    FittedModel,
    decode_features,
)
from riskloom.models.forest import fit_forest
from riskloom.models.inputs import CLASS_WEIGHT, ModelInput
from riskloom.models.perceptron import fit_perceptrons
from riskloom.operators.matrix import FEATURES, unpack_arrays
from riskloom.sources.workspace import Workspace

# One in this many training cases is held out for early stopping.
EARLY_STOPPING_FOLDS = 5

# Limit how many forest nodes are split at a time, so that their histograms fit in the CPU cache.
_HISTOGRAM_MB_PER_TASK = 64

_IS_VALIDATION = "_stopping"
_LABEL = "_label"


class Learner(Protocol):
    """Interface for fitting a model on labelled cases."""

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit on ``train``. Early stopping uses ``validation_df`` or a holdout from ``train``."""


@dataclass(frozen=True)
class Classifier:
    """A wrapper for any preconfigured probabilistic MLlib classifier."""

    estimator: Estimator

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit on all of ``train``."""
        model = _fit(self.estimator, _prepare_mllib_input(train, train.cases))
        model = _strip_training_summary(train.cases.sparkSession, model)
        return FittedModel("classifier", model, train.predictors)


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with L2 regularization. Requires imputed input."""

    penalty: float = 0.001

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit on all of ``train``."""
        estimator = LogisticRegression(regParam=self.penalty, standardization=False)
        return Classifier(estimator).fit(train)


@dataclass(frozen=True)
class BoostedTrees:
    """MLlib's gradient-boosted trees, with up to 64 leaves per tree by default.

    Training stops when the validation loss stops decreasing, and keeps the trees up to the best
    round. If ``stop_early`` is false, all ``max_rounds`` are run on the full training set.

    Categorical features are split on sets of levels. If ``rate_smoothing`` is set, they are instead
    target-encoded with each level's default rate in the training data, shrunk towards the overall
    rate with ``rate_smoothing`` as the pseudo-count.
    """

    seed: int
    learning_rate: float = 0.05
    max_rounds: int = 2_000
    max_depth: int = 6
    feature_share: float = 1.0
    max_bins: int = 32
    min_leaf_cases: int = 20
    stop_early: bool = True
    rate_smoothing: float | None = None

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit on ``train``. Early stopping uses ``validation_df`` or a holdout from ``train``."""
        max_codes = max(predictor.n_codes for predictor in train.predictors)
        booster = GBTClassifier(
            stepSize=self.learning_rate,
            maxIter=self.max_rounds,
            maxDepth=self.max_depth,
            maxBins=max(self.max_bins, max_codes),
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_cases,
            seed=self.seed,
        )
        cases = train_df = train.cases
        if self.stop_early:
            cases = _flag_validation_rows(train.cases, validation_df, self.seed)
            train_df = cases.filter(~col(_IS_VALIDATION))
            booster.setParams(validationIndicatorCol=_IS_VALIDATION, validationTol=0.0)

        use_target_encoding = self.rate_smoothing is not None
        code_values = (
            _fit_target_encoding(train, train_df, self.rate_smoothing)
            if use_target_encoding
            else {}
        )
        # MLlib's categorical splits need at least as many rows as codes; otherwise treat as ordinal.
        nominal = (
            not use_target_encoding and train_df.limit(max_codes).count() == max_codes
        )
        model = _fit(booster, _prepare_mllib_input(train, cases, code_values, nominal))
        return _calibrate_intercept(
            FittedModel("boosted_trees", model, train.predictors, code_values), train
        )


@dataclass(frozen=True)
class HistogramBooster(BoostedTrees):
    """``BoostedTrees`` on cached, binned data, with one pass per tree instead of one per level."""

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit on ``train``. Early stopping uses ``validation_df`` or a holdout from ``train``."""
        if self.stop_early:
            cases = _flag_validation_rows(train.cases, validation_df, self.seed)
        else:
            cases = train.cases.withColumn(_IS_VALIDATION, lit(False))
        split_params = SplitParams(self.min_leaf_cases, self.feature_share)
        tree_params = TreeParams(
            self.seed,
            self.learning_rate,
            self.max_depth,
            1.0,
            split_params,
            is_newton=False,
        )
        training_set = _build_training_set(
            train, cases, self.rate_smoothing, self.max_bins
        )
        model = boosting.fit_with_loss_early_stopping(
            training_set, tree_params, self.max_rounds
        )
        return FittedModel(
            "histogram_booster", model, train.predictors, training_set.rates
        )


@dataclass(frozen=True)
class EarlyStoppingBooster:
    """Boosted trees that stop once the validation AUC has not improved for ``patience`` rounds.

    The model is truncated to its best round unless ``keep_all_rounds`` is set. Category levels are
    ordered by their smoothed default rate in the training data.
    """

    seed: int
    learning_rate: float = 0.05
    max_rounds: int = 2_000
    max_depth: int = 6
    feature_share: float = 0.8
    max_bins: int = 32
    min_leaf_cases: int = 20
    l1: float = 0.1
    l2: float = 10.0
    patience: int = 100
    keep_all_rounds: bool = False
    rate_smoothing: float = 100.0

    def __post_init__(self):
        if not 2 <= self.max_bins <= 256 or self.l2 <= 0:
            raise ValueError("max_bins must lie between 2 and 256, and l2 above 0")

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit on ``train``. AUC is evaluated on ``validation_df`` or a holdout from ``train``."""
        train_df = train.cases
        if validation_df is None:
            cases = _flag_validation_rows(train.cases, None, self.seed)
            train_df = cases.filter(~col(_IS_VALIDATION))
            validation_df = cases.filter(_IS_VALIDATION)
        flagged_train_df = train_df.withColumn(_IS_VALIDATION, lit(False))
        training_set = _build_training_set(
            train, flagged_train_df, self.rate_smoothing, self.max_bins
        )
        split_params = SplitParams(self.min_leaf_cases, l1=self.l1, l2=self.l2)
        code_values = training_set.rates
        tree_args = self.seed, self.learning_rate, self.max_depth, self.feature_share
        model, aucs = boosting.fit_with_auc_early_stopping(
            training_set,
            _select_tree_columns(
                train, validation_df.withColumn(_IS_VALIDATION, lit(True))
            ),
            TreeParams(*tree_args, split_params, is_newton=True),
            self.patience,
            self.max_rounds,
        )
        if not self.keep_all_rounds:
            model = replace(model, trees=model.trees[: boosting.find_best_round(aucs)])
        return FittedModel(
            "patient_booster", model, train.predictors, code_values, watched_aucs=aucs
        )


@dataclass(frozen=True)
class RandomForest:
    """A random forest that samples ``feature_share`` of the predictors at each split.

    It regresses on the 0/1 label, which picks the same splits as Gini impurity. MLlib's forest
    classifier merges leaves with the same majority class, and because defaults are rare that would
    remove most of the variation in predicted probability.
    """

    seed: int
    n_trees: int = 101
    max_depth: int = 9
    min_leaf_cases: int = 3
    feature_share: float = 0.676
    max_bins: int = 32

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit each tree on a bootstrap sample of all of ``train``."""
        forest = RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_cases,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxMemoryInMB=_HISTOGRAM_MB_PER_TASK,
            seed=self.seed,
        )
        model = _fit(forest, _prepare_mllib_input(train, train.cases))
        return FittedModel("random_forest", model, train.predictors)


@dataclass(frozen=True)
class HistogramForest(RandomForest):
    """``RandomForest`` on cached, binned data, exploiting the sparsity of one-hot predictors."""

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit each tree on a bootstrap sample of all of ``train``."""
        weights = dict(train.cases.groupBy(TARGET).agg(F.max(train.weight)).collect())
        model = fit_forest(
            train.cases,
            fit_bin_grid(
                train.cases, [p.n_codes for p in train.predictors], {}, self.max_bins
            ),
            SplitParams(self.min_leaf_cases, self.feature_share),
            (self.n_trees, self.max_depth),
            [weights.get(label, 1.0) for label in (0, 1)],
            self.seed,
            train.n_fits,
        )
        return FittedModel("histogram_forest", model, train.predictors)


@dataclass(frozen=True)
class NeuralNet:
    """A neural network with one hidden ReLU layer. Requires scaled, imputed input.

    It minimises the summed cross-entropy plus ``penalty`` times half the sum of squared weights.
    An epoch is one pass over the data. Training stops once the validation loss has not improved for
    ``patience`` epochs, and the best network is kept.
    """

    seed: int
    hidden_units: int = 16
    max_epochs: int = 100
    patience: int = 10
    penalty: float = 30.0

    def fit(
        self, train: ModelInput, validation_df: DataFrame | None = None
    ) -> FittedModel:
        """Fit on ``train``. Early stopping uses ``validation_df`` or a holdout from ``train``."""
        cases = _flag_validation_rows(train.cases, validation_df, self.seed)
        return self._fit_nets(
            train, cases, [(~col(_IS_VALIDATION), col(_IS_VALIDATION))]
        )[0]

    def fit_each(
        self, data: ModelInput, subsets: Sequence[Column]
    ) -> list[FittedModel]:
        """Fit one network per subset, as ``fit`` would, but sharing each pass over the data."""

        def build_split_filters(subset: Column) -> tuple[Column, Column]:
            is_validation = _build_validation_flag(data.cases.filter(subset), self.seed)
            return (
                (subset, subset)
                if is_validation is None
                else (subset & ~is_validation, subset & is_validation)
            )

        spark = data.cases.sparkSession
        return self._fit_nets(
            data, data.cases, map_concurrently(spark, build_split_filters, subsets)
        )

    def _fit_nets(
        self,
        data: ModelInput,
        cases: DataFrame,
        split_filters: Sequence[tuple[Column, Column]],
    ) -> list[FittedModel]:
        """Fit one network per pair of (training, validation) filter conditions."""
        nets = fit_perceptrons(
            cases,
            [
                tuple(when(condition, data.weight).otherwise(0.0) for condition in pair)
                for pair in split_filters
            ],
            (len(data.predictors), self.hidden_units),
            penalty=self.penalty,
            max_epochs=self.max_epochs,
            patience=self.patience,
            seed=self.seed,
        )
        return [FittedModel("neural_net", net, data.predictors) for net in nets]


def _build_validation_flag(train_df: DataFrame, seed: int) -> Column | None:
    """Return a hash-based validation flag, or None if either side of the split would be empty."""
    # Salt the hash so that the holdout is independent of folds shuffled with the same seed.
    is_validation = (
        pmod(xxhash64(lit("part"), lit(seed), CASE_ID), EARLY_STOPPING_FOLDS) == 0
    )
    return (
        None
        if train_df.filter(is_validation).isEmpty()
        or train_df.filter(~is_validation).isEmpty()
        else is_validation
    )


def _flag_validation_rows(
    train_df: DataFrame, validation_df: DataFrame | None, seed: int
) -> DataFrame:
    """Return the training and validation rows in one DataFrame, with a validation flag.

    If ``validation_df`` is missing or empty, a holdout is taken from ``train_df``. If there are too
    few rows to split, every row is used for both training and validation.
    """
    if validation_df is None or validation_df.isEmpty():
        if (is_validation := _build_validation_flag(train_df, seed)) is not None:
            return train_df.withColumn(_IS_VALIDATION, is_validation)
        validation_df = train_df
    flagged_validation_df = validation_df.withColumn(_IS_VALIDATION, lit(True))
    return train_df.withColumn(_IS_VALIDATION, lit(False)).unionByName(
        flagged_validation_df
    )


def _calibrate_intercept(model: FittedModel, train: ModelInput) -> FittedModel:
    """Calibrate a booster's overall odds to the observed odds, which preserves its ranking.

    This compensates for MLlib's booster having no intercept. Adding 0.5 to each class keeps the
    factor finite when there are no defaults.
    """

    def smoothed_odds(probability: Column) -> Column:
        return (F.sum(train.weight * probability) + 0.5) / (
            F.sum(train.weight * (1 - probability)) + 0.5
        )

    observed_over_predicted = smoothed_odds(col(TARGET)) / smoothed_odds(col(PREDS))
    [factor] = model.predict(train.cases, PREDS).select(observed_over_predicted).first()
    return replace(model, odds_factor=factor)


def _fit_target_encoding(
    train: ModelInput, cases: DataFrame, smoothing: float
) -> CodeValues:
    """Compute the smoothed default rate of each category code in ``cases``."""
    cardinalities = {
        idx: p.n_codes for idx, p in enumerate(train.predictors) if p.n_codes
    }
    if not cardinalities:
        return {}
    counts_df = cases.select(FEATURES, TARGET).mapInArrow(
        partial(kernels.code_counts, sizes=cardinalities),
        "place long, code long, defaults long, n long",
    )
    agg_exprs = F.sum("defaults").alias("defaults"), F.sum("n").alias("n")
    rows = counts_df.groupBy("place", "code").agg(*agg_exprs).filter("n > 0").collect()
    overall_rate = sum(row.defaults for row in rows) / sum(row.n for row in rows)
    default_rates = {
        idx: [overall_rate] * n_codes for idx, n_codes in cardinalities.items()
    }
    for idx, code, n_defaults, n_cases in rows:
        default_rates[idx][code] = (n_defaults + smoothing * overall_rate) / (
            n_cases + smoothing
        )
    return default_rates


def _build_training_set(
    train: ModelInput, cases: DataFrame, smoothing: float | None, n_bins: int
) -> TrainingSet:
    """Build a ``TrainingSet``, fitting the target encoding and bin edges on training rows only."""
    train_df = cases.filter(~col(_IS_VALIDATION))
    code_values = (
        {} if smoothing is None else _fit_target_encoding(train, train_df, smoothing)
    )
    grid = fit_bin_grid(
        train_df, [p.n_codes for p in train.predictors], code_values, n_bins
    )
    return TrainingSet(
        _select_tree_columns(train, cases), grid, code_values, train.n_fits
    )


def _select_tree_columns(train: ModelInput, cases: DataFrame) -> DataFrame:
    selected_df = cases.select(
        FEATURES, _IS_VALIDATION, col(TARGET).cast("double"), train.weight
    )
    return selected_df.filter(isnotnull(_IS_VALIDATION)).toDF(
        FEATURES, "watched", "label", "weight"
    )


def _prepare_mllib_input(
    train: ModelInput,
    cases: DataFrame,
    code_values: CodeValues | None = None,
    nominal: bool = False,
) -> DataFrame:
    """Build the input columns for MLlib. ``nominal`` marks the category codes as unordered.

    The result is checkpointed so that MLlib's many tasks do not each carry the full lineage.
    """
    cardinalities = {
        idx: p.n_codes for idx, p in enumerate(train.predictors) if p.n_codes
    }
    attributes = {"num_attrs": len(train.predictors)}
    if nominal and cardinalities:
        attributes["attrs"] = {
            "nominal": [{"idx": idx, "num_vals": n} for idx, n in cardinalities.items()]
        }
    # Declare both classes so that a training set with no defaults still yields a binary model.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    vector = array_to_vector(decode_features(code_values or {}))
    examples = unpack_arrays(cases).select(
        vector.alias(VECTOR, metadata={"ml_attr": attributes}),
        col(TARGET).cast("double").alias(_LABEL, metadata=label_metadata),
        *(name for name in (CLASS_WEIGHT, _IS_VALIDATION) if name in cases.columns),
    )
    return materialize(examples)


def _fit(estimator: Estimator, examples: DataFrame) -> Model:
    column_params = {
        "featuresCol": VECTOR,
        "labelCol": _LABEL,
        "predictionCol": PREDICTION,
    }
    if estimator.hasParam("probabilityCol"):
        column_params |= {"probabilityCol": PROBABILITY, "rawPredictionCol": "_margin"}
    if CLASS_WEIGHT in examples.columns:
        column_params["weightCol"] = CLASS_WEIGHT
    param_map = {
        estimator.getParam(name): column for name, column in column_params.items()
    }
    return estimator.fit(examples, param_map)


def _strip_training_summary(spark: SparkSession, model: Model) -> Model:
    """Drop the model's training summary by saving and reloading it.

    The summary references the SparkSession, which cannot be serialized to tasks once it has
    observed a query.
    """
    if not getattr(model, "hasSummary", False):
        return model
    return type(model).load(Workspace(spark).publish("model", model.save))
