"""Jobs that evaluate scores against ground-truth labels.

Unless stated otherwise, each job evaluates every external scorer on its deduplicated, finite
predictions for labelled cases. Ties always get half credit.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, greatest

from riskloom.columns import (
    CASE_ID,
    PREDS,
    RESERVED_COLUMNS,
    SCORER,
    TARGET,
    WEEK,
    numeric_columns,
)
from riskloom.distributed.actions import create_local_dataframe, materialize
from riskloom.functions.scalars import apply_score_penalty, row_mean
from riskloom.functions.sql import number
from riskloom.metrics.estimates import estimate_auc_metrics
from riskloom.metrics.probabilities import (
    N_BINS,
    THRESHOLDS,
    confusion_counts,
    histogram,
    mean_losses,
)
from riskloom.metrics.ranking import (
    compute_average_precision,
    compute_roc_auc,
    compute_roc_curve,
    summarize_folds,
)
from riskloom.metrics.stability import (
    compute_auc_and_stability,
    compute_gini_by_period,
    add_period_index,
    compute_stability,
)
from riskloom.operators.cases import join_features, labelled
from riskloom.operators.folds import RoundRobinWeekFolds
from riskloom.operators.reshape import (
    COLUMN_NAME,
    COLUMN_INDEX,
    melt,
    reindex_by_columns,
    with_expressions,
)
from riskloom.operators.rollup import Aggregate, roll_up
from riskloom.operators.scores import (
    Adjustment,
    attach_labels,
    join_gate_scores,
    pivot_scorers,
    prediction_columns,
)
from riskloom.plans import settings
from riskloom.plans.inputs import load_cases_with_static_columns, load_labelled_scores
from riskloom.sources.catalog import BASE, PAYMENTS, SCORES, Catalog

# Days past due in the payment records of active and closed contracts.
ARREARS_COLUMNS = ("pmts_dpd_1073p", "pmts_dpd_303p")

_SWEEP_SCHEMA = f"{COLUMN_INDEX} int, threshold double, delta double, floor_value double, n_adjusted bigint"


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact ROC AUC and Gini coefficient."""
    return compute_roc_auc(_load_labelled_scores(spark, data_dir), [SCORER])


def fold_auc_summary(
    spark: SparkSession, data_dir: str, n_folds: int = settings.N_FOLDS
) -> DataFrame:
    """Report each scorer's AUC across round-robin week folds, its best fold and its pooled AUC."""
    return summarize_folds(
        RoundRobinWeekFolds(n_folds).assign(_load_labelled_scores(spark, data_dir)),
        [SCORER],
    )


def weekly_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's Gini for every week that contains both classes."""
    ginis = compute_gini_by_period(
        _load_labelled_scores(spark, data_dir), [SCORER]
    ).filter("gini IS NOT NULL")
    indexed = add_period_index(ginis, [SCORER])
    return indexed.select(SCORER, WEEK, "week_index", "n_cases", "n_defaults", "gini")


def gini_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's mean weekly Gini, penalised for a downward trend and variability."""
    return compute_stability(_load_labelled_scores(spark, data_dir), [SCORER])


def confusion_at_thresholds(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Compute each scorer's confusion matrix and derived rates at each threshold."""
    return confusion_counts(
        _load_labelled_scores(spark, data_dir), [SCORER], thresholds=thresholds
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's ROC curve, with one point per distinct score."""
    return compute_roc_curve(_load_labelled_scores(spark, data_dir), [SCORER])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each scorer's precision-recall curve."""
    return compute_average_precision(_load_labelled_scores(spark, data_dir), [SCORER])


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's ROC AUC to within 0.005 and its PR AUC to within 0.02."""
    return estimate_auc_metrics(_load_labelled_scores(spark, data_dir), [SCORER])


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's cross-entropy (log loss) and Brier score."""
    return mean_losses(_load_labelled_scores(spark, data_dir), [SCORER])


def score_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute a histogram of each scorer's scores with equal-width bins."""
    return histogram(_load_labelled_scores(spark, data_dir), [SCORER], n_bins=n_bins)


def arrears_score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gini stability using each case's maximum days past due (0 if none) as its score.

    Returns one row, the baseline that a trained model has to beat.
    """
    catalog = Catalog(spark, data_dir)
    payments = catalog.typed(PAYMENTS).withColumn("arrears", greatest(*ARREARS_COLUMNS))
    max_arrears = roll_up(payments, [Aggregate("max", "arrears")])
    cases = join_features(
        labelled(catalog.raw(BASE)).select(*RESERVED_COLUMNS), {PAYMENTS: max_arrears}
    )
    return _compute_column_stability(
        cases.fillna(0.0, ["max_arrears"]), ["max_arrears"]
    ).drop(COLUMN_NAME)


def feature_stability_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each numeric static column as a score to detect declining predictive power."""
    cases = labelled(load_cases_with_static_columns(Catalog(spark, data_dir)))
    return _compute_column_stability(cases, numeric_columns(cases))


def compare_blends(
    spark: SparkSession,
    data_dir: str,
    scorers: Sequence[str] = settings.BLENDED_SCORERS,
) -> DataFrame:
    """Compute AUC and stability for the mean prediction of every combination of scorers.

    All blends are evaluated on the same cases: those with a finite score from every scorer.
    """
    catalog = Catalog(spark, data_dir)
    scorer_columns = dict(
        zip(sorted(scorers), prediction_columns(len(scorers)), strict=True)
    )
    complete_cases = pivot_scorers(catalog.typed(SCORES), list(scorer_columns)).dropna()
    # Round so that equal means tie regardless of floating-point summation order.
    blend_exprs = {
        "+".join(
            subset
        ): f"round({row_mean([scorer_columns[scorer] for scorer in subset])}, 9)"
        for size in range(1, len(scorer_columns) + 1)
        for subset in combinations(scorer_columns, size)
    }
    cases = with_expressions(
        attach_labels(complete_cases, labelled(catalog.raw(BASE))), blend_exprs
    )
    metrics = compute_auc_and_stability(
        _melt_columns_to_scores(cases, list(blend_exprs)), [COLUMN_INDEX]
    )
    return reindex_by_columns(metrics, list(blend_exprs)).selectExpr(
        f"{COLUMN_NAME} AS blend",
        "coalesce(n_cases, 0) AS n_cases",
        "pooled_auc AS auc",
        "stability",
    )


def sweep_score_adjustments(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = settings.ADJUSTMENT_THRESHOLDS,
    decreases: Sequence[float] = settings.ADJUSTMENT_DECREASES,
    floors: Sequence[float] = settings.ADJUSTMENT_FLOORS,
    scorer: str = settings.MAIN_SCORER,
    gate: str = settings.GATE_SCORER,
) -> DataFrame:
    """Compute a scorer's stability for each combination of gate adjustment parameters."""
    catalog = Catalog(spark, data_dir)
    gated_scores = join_gate_scores(catalog.typed(SCORES), scorer, gate)
    labelled_scores = attach_labels(
        gated_scores.dropna(subset=["old_score"]), labelled(catalog.raw(BASE))
    )
    cases = materialize(labelled_scores.drop(CASE_ID))
    grid = [Adjustment(*params) for params in product(thresholds, decreases, floors)]

    adjusted_exprs = {
        f"setting_{index}": apply_score_penalty(
            "old_score", "gate", *map(number, adjustment)
        )
        for index, adjustment in enumerate(grid)
    }
    adjusted_scores = _melt_columns_to_scores(
        with_expressions(cases, adjusted_exprs), list(adjusted_exprs)
    )
    stability_by_setting = compute_stability(adjusted_scores, [COLUMN_INDEX]).select(
        COLUMN_INDEX, "stability"
    )

    count_exprs = [
        f"count_if(gate < {number(adjustment.threshold)})" for adjustment in grid
    ]
    n_adjusted = cases.selectExpr(*count_exprs).first()
    rows = (
        (index, *adjustment, n_adjusted[index]) for index, adjustment in enumerate(grid)
    )
    grid_df = create_local_dataframe(spark, rows, _SWEEP_SCHEMA)
    return grid_df.join(broadcast(stability_by_setting), COLUMN_INDEX, "left").drop(
        COLUMN_INDEX
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled_scores(Catalog(spark, data_dir))


def _compute_column_stability(cases: DataFrame, columns: Sequence[str]) -> DataFrame:
    metrics = compute_stability(_melt_columns_to_scores(cases, columns), [COLUMN_INDEX])
    return reindex_by_columns(metrics, columns).fillna(0, ["n_weeks"])


def _melt_columns_to_scores(cases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns, treating each as a scorer, so that one job evaluates them all."""
    return melt(cases, [WEEK, TARGET], columns, "DOUBLE", value=PREDS)
