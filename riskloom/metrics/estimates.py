"""Fast approximate ranking metrics from fixed-width score bins, with guaranteed error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull

from riskloom.columns import PREDS, TARGET
from riskloom.distributed.actions import materialize
from riskloom.distributed.skew import lookup_join
from riskloom.functions.scalars import clip
from riskloom.metrics.ranking import (
    compute_average_precision,
    compute_roc_auc,
    select_scores_and_labels,
)

N_BINS = 16_384
AUC_TOLERANCE = 0.005
PR_TOLERANCE = 0.02


def estimate_auc_metrics(
    df: DataFrame,
    by: Sequence[str],
    score: str = PREDS,
    label: str = TARGET,
    auc_tolerance: float = AUC_TOLERANCE,
    pr_tolerance: float = PR_TOLERANCE,
) -> DataFrame:
    """Return ``n_cases``, ``auc`` and ``pr_area`` per group. Areas are null if a class is absent.

    Probabilities are aggregated into bins, so only ``N_BINS`` rows per task and group are shuffled.
    The bin counts also bound the error from ignoring the order within each bin. Groups whose scores
    fall into so few bins that a tolerance could be exceeded fall back to the exact computation.
    """
    keys = list(by)
    output_cols = [*keys, "n_cases", "auc", "pr_area"]
    predictions = select_scores_and_labels(df, by, score, label)
    estimates = materialize(_compute_binned_auc_metrics(predictions, by))
    within_tolerance = (col("auc_error") <= auc_tolerance) & (
        col("pr_error") <= pr_tolerance
    )
    fallback_groups = estimates.filter(~within_tolerance).select(*keys, "n_cases")
    if fallback_groups.isEmpty():
        return estimates.select(*output_cols)

    fallback_rows = lookup_join(predictions, fallback_groups, keys, "inner")
    pr_areas = compute_average_precision(fallback_rows, keys).withColumnRenamed(
        "average_precision", "pr_area"
    )
    exact_metrics = compute_roc_auc(fallback_rows, [*keys, "n_cases"]).join(
        pr_areas, keys
    )
    return (
        estimates.filter(within_tolerance | isnull("auc"))
        .select(*output_cols)
        .union(exact_metrics.select(*output_cols))
    )


def _compute_binned_auc_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC, PR AUC and their error bounds, treating scores in the same bin as tied."""
    bins = predictions.groupBy(
        *by, expr(f"floor({clip(PREDS, 0, 1)} * {N_BINS}) AS bin")
    ).agg(
        F.sum(TARGET).cast("double").alias("defaults"),
        F.sum(1 - col(TARGET)).cast("double").alias("repaid"),
        (F.min(PREDS) < F.max(PREDS)).cast("int").alias("blurred"),
    )
    desc_window = Window.partitionBy(*by).orderBy(desc("bin"))
    cumulative_counts = {
        "tp": F.sum("defaults").over(desc_window),
        "fp": F.sum("repaid").over(desc_window),
    }
    n_pairs = "sum(defaults) * sum(repaid)"
    n_positives = "IF(sum(repaid) > 0, sum(defaults), 0)"
    # Within a bin, precision at a default is highest when only the other defaults rank above it,
    # and lowest when only the repaid loans do.
    precision_range = "try_divide(tp, tp + fp - repaid) - (tp - defaults + 1) / (tp - defaults + 1 + fp)"
    return (
        bins.withColumns(cumulative_counts)
        .groupBy(*by)
        .agg(
            expr("CAST(sum(defaults + repaid) AS BIGINT) AS n_cases"),
            expr(f"try_divide(sum(repaid * (tp - defaults / 2)), {n_pairs}) AS auc"),
            expr(
                f"try_divide(sum(defaults * tp / (tp + fp)), {n_positives}) AS pr_area"
            ),
            expr(
                f"try_divide(sum(blurred * defaults * repaid / 2), {n_pairs}) AS auc_error"
            ),
            expr(
                f"try_divide(sum(blurred * defaults * ({precision_range})), {n_positives}) AS pr_error"
            ),
        )
    )
