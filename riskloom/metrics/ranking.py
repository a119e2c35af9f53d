"""Exact metrics for how well a score ranks defaults above repaid loans.

All metrics start from the counts of defaults and repaid loans per distinct score, so ties are
aggregated before the shuffle. None requires collecting a whole group into a single partition.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, try_divide, when
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.columns import FOLD, PREDS, TARGET
from riskloom.distributed.ordering import (
    RANGE_ID,
    add_running_totals,
    partition_by_range,
)
from riskloom.functions import kernels
from riskloom.functions.scalars import is_finite, is_labelled
from riskloom.functions.sql import quote


def select_scores_and_labels(
    df: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Select labelled rows with finite scores, aliasing the columns to ``preds`` and ``target``."""
    valid_df = df.filter(f"{is_labelled(quote(label))} AND {is_finite(quote(score))}")
    prediction = col(score).cast("double").alias(PREDS)
    return valid_df.select(*by, prediction, col(label).cast("bigint").alias(TARGET))


def _count_labels_by_score(
    df: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    return (
        select_scores_and_labels(df, by, score, label)
        .groupBy(*by, PREDS)
        .agg(
            F.sum(TARGET).alias("n_defaults"), F.sum(1 - col(TARGET)).alias("n_repaid")
        )
    )


def _count_concordant_pairs_by_range(
    label_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Range-partition the label counts by score and count concordant pairs in each partition."""
    partitioned = partition_by_range(label_counts, [*by, PREDS]).sortWithinPartitions(
        *by, PREDS
    )
    schema = StructType([*partitioned.schema, StructField("below", LongType())])
    prefix_sums = partitioned.mapInArrow(
        partial(kernels.sums_so_far, column="n_repaid", output="below"), schema
    )
    # Subtract the offset from earlier groups in the partition. Decimals keep the arithmetic exact.
    defaults_decimal = "CAST(n_defaults AS DECIMAL(17))"
    concordant_pairs = (
        f"sum({defaults_decimal} * below) - sum({defaults_decimal}) * min(below)"
    )
    return prefix_sums.groupBy(*by, RANGE_ID).agg(
        expr("sum(n_defaults) AS n_defaults"),
        expr("sum(n_repaid) AS n_repaid"),
        expr(f"double({concordant_pairs}) + sum(0.5D * n_defaults * n_repaid) AS wins"),
    )


def _merge_partial_auc(partial_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's partial counts, pairing defaults with all repaid loans in lower ranges."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partial_counts.withColumn(
            "beaten", F.sum("n_repaid").over(running_window) - col("n_repaid")
        )
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(n_defaults), 0) AS n_defaults"),
            expr("coalesce(sum(n_repaid), 0) AS n_repaid"),
            expr("sum(wins + CAST(n_defaults AS DOUBLE) * beaten) AS wins"),
        )
    )


def compute_roc_auc(
    df: DataFrame, by: Sequence[str] = (), score: str = PREDS, label: str = TARGET
) -> DataFrame:
    """Return ``n_defaults``, ``n_repaid``, ``auc`` and ``gini`` per group.

    AUC is the fraction of (default, repaid) pairs in which the default scores higher, with ties
    counting as half. AUC and Gini are null if a class is absent.
    """
    return (
        _merge_partial_auc(
            _count_concordant_pairs_by_range(
                _count_labels_by_score(df, by, score, label), by
            ),
            by,
        )
        .withColumn(
            "auc", expr("try_divide(wins, CAST(n_defaults AS DOUBLE) * n_repaid)")
        )
        .select(*by, "n_defaults", "n_repaid", "auc", expr("2 * auc - 1 AS gini"))
    )


def compute_auc_by_segment(
    df: DataFrame,
    segment: str,
    by: Sequence[str] = (),
    score: str = PREDS,
    label: str = TARGET,
) -> DataFrame:
    """Run ``compute_roc_auc`` per group and segment, adding the whole group's ``pooled_auc``."""
    expanded_df = df.withColumn("_pooled", explode(array(lit(False), lit(True))))
    expanded_df = expanded_df.withColumn(segment, when(~col("_pooled"), col(segment)))
    pooled_auc = F.max(when(col("_pooled"), col("auc"))).over(Window.partitionBy(*by))
    return (
        compute_roc_auc(expanded_df, [*by, "_pooled", segment], score, label)
        .withColumn("pooled_auc", pooled_auc)
        .filter("NOT _pooled")
        .drop("_pooled")
    )


def summarize_folds(
    df: DataFrame, by: Sequence[str] = (), score: str = PREDS, label: str = TARGET
) -> DataFrame:
    """Return ``n_cases``, ``fold_auc``, ``max_fold_auc`` and ``pooled_auc`` per group and fold."""
    return compute_auc_by_segment(df, FOLD, by, score, label).select(
        *by,
        FOLD,
        expr("n_defaults + n_repaid AS n_cases"),
        col("auc").alias("fold_auc"),
        F.max("auc").over(Window.partitionBy(*by)).alias("max_fold_auc"),
        "pooled_auc",
    )


def _compute_cumulative_tp_fp(
    df: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    counts = _count_labels_by_score(df, by, score, label)
    totals = add_running_totals(counts, by, desc(PREDS), ["n_defaults", "n_repaid"])
    return totals.withColumnsRenamed(
        {"running_n_defaults": "tp", "running_n_repaid": "fp"}
    )


def compute_roc_curve(
    df: DataFrame, by: Sequence[str] = (), score: str = PREDS, label: str = TARGET
) -> DataFrame:
    """Return true and false positive counts and rates per group and ``threshold``.

    Each distinct score is a threshold, and cases at or above it are predicted positive.
    """
    return _compute_cumulative_tp_fp(df, by, score, label).select(
        *by,
        col(PREDS).alias("threshold"),
        "tp",
        "fp",
        try_divide("tp", "total_n_defaults").alias("tpr"),
        try_divide("fp", "total_n_repaid").alias("fpr"),
    )


def compute_average_precision(
    df: DataFrame, by: Sequence[str] = (), score: str = PREDS, label: str = TARGET
) -> DataFrame:
    """Return ``default_rate`` and ``average_precision`` (null without defaults) per group.

    Tied scores share one threshold, and precision is not interpolated.
    """
    return (
        _compute_cumulative_tp_fp(df, by, score, label)
        .withColumn("precision", expr("tp / (tp + fp)"))
        .groupBy(*by)
        .agg(
            expr("sum(n_defaults) / sum(n_defaults + n_repaid) AS default_rate"),
            expr(
                "try_divide(sum(n_defaults * precision), sum(n_defaults)) AS average_precision"
            ),
        )
    )
