"""Gini stability metrics, which measure how consistent ranking performance is over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    least,
    lit,
    regr_slope,
    when,
)

from riskloom.columns import PREDS, TARGET, WEEK
from riskloom.metrics.ranking import compute_roc_auc, compute_auc_by_segment

# Penalty weights for a negative Gini slope and for the standard deviation of the residuals.
TREND_PENALTY = 88.0
RESIDUAL_STD_PENALTY = 0.5

STABILITY_COLUMNS = ("n_weeks", "mean_gini", "slope", "residual_std", "stability")


def compute_gini_by_period(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = PREDS,
    label: str = TARGET,
    period: str = WEEK,
) -> DataFrame:
    """Return ``n_cases``, ``n_defaults`` and ``gini`` per group and period.

    Gini is null if a class is absent.
    """
    return compute_roc_auc(df, [*by, period], score, label).select(
        *by, period, expr("n_defaults + n_repaid AS n_cases"), "n_defaults", "gini"
    )


def add_period_index(
    gini_df: DataFrame, by: Sequence[str] = (), period: str = WEEK
) -> DataFrame:
    """Add ``week_index``, a dense zero-based index of each group's periods with a non-null Gini."""
    running_count = count("gini").over(Window.partitionBy(*by).orderBy(period))
    return gini_df.withColumn(
        "week_index", when(isnotnull("gini"), running_count - 1).cast("int")
    )


def fit_gini_trend(
    gini_df: DataFrame,
    by: Sequence[str] = (),
    period: str = WEEK,
    trend_penalty: float = TREND_PENALTY,
    residual_std_penalty: float = RESIDUAL_STD_PENALTY,
) -> DataFrame:
    """Fit a least-squares trend to each group's Gini values and return the ``STABILITY_COLUMNS``.

    Stability is the mean Gini minus penalties for a negative slope and for the population standard
    deviation of the residuals. It is null if fewer than two periods have a non-null Gini.
    """
    slope = regr_slope("gini", "week_index").over(Window.partitionBy(*by))
    trend = (
        add_period_index(gini_df, by, period)
        .withColumn("slope", slope)
        .groupBy(*by)
        .agg(
            expr("count(gini) AS n_weeks"),
            expr("avg(gini) AS mean_gini"),
            expr("stddev_pop(gini - slope * week_index) AS residual_std"),
            expr("max(slope) AS slope"),
        )
    )
    stability = (
        col("mean_gini")
        + trend_penalty * least("slope", lit(0.0))
        - residual_std_penalty * col("residual_std")
    )
    return trend.withColumn("stability", stability).select(*by, *STABILITY_COLUMNS)


def compute_stability(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = PREDS,
    label: str = TARGET,
    period: str = WEEK,
) -> DataFrame:
    """Return the ``STABILITY_COLUMNS`` per group of scored cases, using the default penalties."""
    return fit_gini_trend(
        compute_gini_by_period(df, by, score, label, period), by, period
    )


def compute_auc_and_stability(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = PREDS,
    label: str = TARGET,
    period: str = WEEK,
) -> DataFrame:
    """Return the ``compute_stability`` output plus ``n_cases`` and ``pooled_auc``, in one pass."""
    n_cases = F.sum(col("n_defaults") + col("n_repaid")).over(Window.partitionBy(*by))
    gini_df = compute_auc_by_segment(df, period, by, score, label).withColumn(
        "n_cases", n_cases
    )
    return fit_gini_trend(gini_df, [*by, "n_cases", "pooled_auc"], period)
