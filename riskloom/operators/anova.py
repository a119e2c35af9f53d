"""One-way ANOVA F scores, measuring how much a feature's mean differs between the two classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, pmod

from riskloom.columns import CASE_ID, TARGET
from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions.scalars import MISSING_LEVEL
from riskloom.functions.sql import alias, number, quote
from riskloom.operators.cases import labelled
from riskloom.operators.encoding import fill_missing_level
from riskloom.operators.reshape import (
    COLUMN_NAME,
    COLUMN_INDEX,
    melt,
    restore_column_names,
    reindex_by_columns,
)

# Scores below this threshold are floating-point error from equal means and are treated as zero.
F_SCORE_EPSILON = 1e-12

_LABEL_VALUES = (0, 1)
_CHUNK = "_chunk"

# F statistic from each class's count, mean and sum of squared deviations. It is null if a class is
# absent or the feature is constant within both classes.
_RAW_F = (
    "try_divide(try_divide(pow(mean_1 - mean_0, 2) * n_0 * n_1, n_0 + n_1) * (n_0 + n_1 - 2), "
    "squares_0 + squares_1)"
)
_F_SCORE = alias(f"IF({_RAW_F} < {number(F_SCORE_EPSILON)}, 0D, {_RAW_F})", "f_score")


def compute_anova_f(
    df: DataFrame, columns: Sequence[str], label: str = TARGET
) -> DataFrame:
    """Compute ``mean_repaid``, ``mean_default`` and ``f_score`` per column, ignoring nulls."""
    scores = _compute_class_moments(df, columns, [], label).selectExpr(
        COLUMN_INDEX, "mean_0 AS mean_repaid", "mean_1 AS mean_default", _F_SCORE
    )
    return reindex_by_columns(scores, columns)


def compute_chunked_anova(
    df: DataFrame,
    numbers: Sequence[str],
    categories: Sequence[str],
    n_chunks: int,
    key: str = CASE_ID,
    label: str = TARGET,
) -> DataFrame:
    """Compute per-chunk F scores and their sum for each numeric column and one-hot indicator.

    A feature that scores well by chance in one chunk ranks below one that scores well in all.
    Indicator scores are derived from level counts, without building the indicator columns.
    """
    chunked_df = df.withColumn(_CHUNK, pmod(col(key), lit(n_chunks)))
    score_cols = [f"score_{chunk}" for chunk in range(n_chunks)]
    pivot_exprs = [
        expr(f"max(IF({_CHUNK} = {chunk}, f_score, NULL)) AS {name}")
        for chunk, name in enumerate(score_cols)
    ]

    def pivot_scores(moments: DataFrame, *id_cols: str) -> DataFrame:
        return (
            moments.selectExpr(*id_cols, _CHUNK, _F_SCORE)
            .groupBy(*id_cols)
            .agg(*pivot_exprs)
        )

    numeric_scores = pivot_scores(
        _compute_class_moments(chunked_df, numbers, [_CHUNK], label), COLUMN_INDEX
    )
    level_scores = pivot_scores(
        _compute_level_moments(chunked_df, categories, n_chunks, label),
        COLUMN_INDEX,
        "value",
    )
    indicator_name = f"concat({COLUMN_NAME}, '_', value)"
    return (
        reindex_by_columns(numeric_scores, numbers)
        .selectExpr(f"{COLUMN_NAME} AS feature", *score_cols)
        .union(
            restore_column_names(level_scores, categories).selectExpr(
                indicator_name, *score_cols
            )
        )
        .withColumn("total_score", expr(" + ".join(score_cols)))
    )


def _compute_class_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str], label: str
) -> DataFrame:
    """Compute ``n_*``, ``mean_*`` and ``squares_*`` of classes 0 and 1 per group and column."""
    class_moments = (
        melt(labelled(df, label), [*group_cols, label], columns, "DOUBLE")
        .groupBy(*group_cols, COLUMN_INDEX, label)
        .agg(
            expr("count(value) AS n"),
            expr("avg(value) AS mean"),
            expr(
                "IF(min(value) = max(value), 0D, var_pop(value) * count(value)) AS squares"
            ),
        )
    )
    return class_moments.groupBy(*group_cols, COLUMN_INDEX).agg(
        *[
            expr(
                f"max(IF({quote(label)} = {label_value}, {moment}, NULL)) AS {moment}_{label_value}"
            )
            for label_value in _LABEL_VALUES
            for moment in ("n", "mean", "squares")
        ]
    )


def _compute_level_moments(
    df: DataFrame, columns: Sequence[str], n_chunks: int, label: str
) -> DataFrame:
    """Compute class moments for each level's indicator in every chunk, even where it is absent."""
    count_rows = labelled(df, label).groupBy(_CHUNK, label).count().collect()
    class_counts = {(chunk, label_value): n for chunk, label_value, n in count_rows}

    def build_moments_sql(chunk: int, label_value: int) -> str:
        n = number(class_counts.get((chunk, label_value), 0))
        level_count = f"count_if({_CHUNK} = {chunk} AND {quote(label)} = {label_value})"
        return (
            f"{n} AS n_{label_value}, try_divide({level_count}, {n}) AS mean_{label_value}, "
            f"try_divide({level_count} * ({n} - {level_count}), {n}) AS squares_{label_value}"
        )

    chunk_structs = ", ".join(
        f"struct({chunk} AS {_CHUNK}, {build_moments_sql(chunk, 0)}, {build_moments_sql(chunk, 1)})"
        for chunk in range(n_chunks)
    )
    missing_levels_df = create_local_dataframe(
        df.sparkSession,
        ((column_index, MISSING_LEVEL) for column_index in range(len(columns))),
        f"{COLUMN_INDEX} int, value string",
    )
    return (
        melt(fill_missing_level(df, columns), [_CHUNK, label], columns, "STRING")
        .unionByName(missing_levels_df, allowMissingColumns=True)
        .groupBy(COLUMN_INDEX, "value")
        .agg(expr(f"array({chunk_structs}) AS chunks"))
        .select(COLUMN_INDEX, "value", inline("chunks"))
    )
