"""Jobs that split the labelled cases or measure class balance before training."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import CASE_ID, FOLD, RESERVED_COLUMNS, TARGET, WEEK
from riskloom.operators.cases import drop_single_class_periods, join_features, labelled
from riskloom.operators.folds import (
    BalancedWeekFolds,
    ShuffledFolds,
    class_weights,
    hold_out_latest,
)
from riskloom.plans.settings import FOLD_SEED, N_FOLDS
from riskloom.sources.catalog import BASE, STATIC, Catalog
from riskloom.sources.partitioned import FoldTables
from riskloom.sources.workspace import Workspace

TRAIN_SHARE = Fraction(4, 5)


def shuffled_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the labelled cases to shuffled folds of equal size."""
    cases = _load_labelled_cases(spark, data_dir).select(CASE_ID, TARGET)
    return ShuffledFolds(n_folds, seed).assign(cases)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the labelled cases to shuffled, stratified folds with the same default rate."""
    cases = _load_labelled_cases(spark, data_dir).select(CASE_ID, TARGET)
    return ShuffledFolds(n_folds, seed, stratified=True).assign(cases)


def week_grouped_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign whole weeks to folds, distributing both classes as evenly as possible."""
    cases = BalancedWeekFolds(n_folds).assign(_load_labelled_cases(spark, data_dir))
    return cases.select(CASE_ID, WEEK, FOLD)


def holdout_by_position(
    spark: SparkSession, data_dir: str, train_share: Fraction = TRAIN_SHARE
) -> DataFrame:
    """Number the labelled cases chronologically and hold out the latest for validation."""
    return hold_out_latest(
        _load_labelled_cases(spark, data_dir).select(CASE_ID, WEEK), train_share
    )


def drop_single_class_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep labelled cases from weeks with both classes, the only weeks that can be evaluated."""
    return drop_single_class_periods(
        Catalog(spark, data_dir).raw(BASE).select(*RESERVED_COLUMNS)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class imbalance and the resulting class weights and prior log-odds."""
    return class_weights(Catalog(spark, data_dir).raw(BASE))


def write_fold_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_folds: int = 4,
    seed: int = 2024,
) -> DataFrame:
    """Write the labelled cases and their static columns to ``folds``, partitioned by fold.

    Returns one row per fold with its validation and training set sizes, counted from storage.
    """
    catalog = Catalog(spark, data_dir)
    cases = ShuffledFolds(n_folds, seed, stratified=True).assign(
        labelled(catalog.typed(BASE))
    )
    model_input = join_features(cases, {STATIC: catalog.static(STATIC)})
    return FoldTables.write(Workspace(spark, work_dir), "folds", model_input).sizes(
        n_folds
    )


def _load_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(Catalog(spark, data_dir).raw(BASE))
