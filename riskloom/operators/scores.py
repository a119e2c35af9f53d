"""Operators for labelling, comparing, blending and adjusting score tables.

Scores are always joined on ``case_id``, never by row position. Inputs must not contain NaN.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    when,
)

from riskloom.columns import CASE_ID, PREDS, RESERVED_COLUMNS, SCORE, SCORER
from riskloom.distributed.actions import materialize
from riskloom.functions.scalars import apply_score_penalty, row_mean
from riskloom.functions.sql import alias, number, quote, quote_identifiers, text

CLASSIFICATION_THRESHOLD = 0.5


class Adjustment(NamedTuple):
    """Lowers a score by ``decrease``, down to ``floor``, if its gate score is below ``threshold``."""

    threshold: float
    decrease: float
    floor: float


def prediction_columns(n_members: int) -> list[str]:
    """Return the prediction column names for a blend's members: ``preds1`` to ``predsN``."""
    return [f"{PREDS}{member}" for member in range(1, n_members + 1)]


def dedupe_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate by scorer and case. Partial aggregation removes duplicates before the shuffle."""
    return scores.groupBy(SCORER, CASE_ID).agg(F.max(PREDS).alias(PREDS))


def scores_of(scores: DataFrame, scorer: str, name: str = PREDS) -> DataFrame:
    """Return one scorer's predictions, deduplicated by ``case_id``."""
    return (
        scores.filter(col(SCORER) == scorer)
        .groupBy(CASE_ID)
        .agg(F.max(PREDS).alias(name))
    )


def pivot_scorers(scores: DataFrame, scorers: Sequence[str]) -> DataFrame:
    """Pivot batch or streaming scores to one row per case, with ``preds1`` to ``predsN``.

    ``n_scorers`` counts the scorers with a row for the case, even if the prediction is null.
    Duplicate rows do not affect the result. Requires a single shuffle.
    """
    scorer_conditions = [f"{SCORER} = {text(scorer)}" for scorer in scorers]
    prediction_exprs = [
        alias(f"max(IF({condition}, {PREDS}, NULL))", name)
        for condition, name in zip(
            scorer_conditions, prediction_columns(len(scorers)), strict=True
        )
    ]
    count_expr = " + ".join(
        f"max(CAST({condition} AS INT))" for condition in scorer_conditions
    )
    return (
        scores.filter(col(SCORER).isin(*scorers))
        .groupBy(CASE_ID)
        .agg(*map(expr, prediction_exprs), expr(alias(count_expr, "n_scorers")))
    )


def join_gate_scores(scores: DataFrame, scorer: str, gate: str) -> DataFrame:
    """Return ``old_score`` and ``gate`` (null if missing) for each case that ``scorer`` covers."""
    is_main = col(SCORER) == scorer
    is_gate = col(SCORER) == gate
    return (
        scores.filter(col(SCORER).isin(scorer, gate))
        .groupBy(CASE_ID)
        .agg(
            F.max(when(is_main, col(PREDS))).alias("old_score"),
            F.max(when(is_gate, col(PREDS))).alias("gate"),
            bool_or(is_main).alias("covered"),
        )
        .filter("covered")
        .drop("covered")
    )


def attach_labels(scores: DataFrame, cases: DataFrame) -> DataFrame:
    """Join each case's week and label onto its scores, dropping scores with no matching case."""
    label_columns = [name for name in RESERVED_COLUMNS if name != CASE_ID]
    return scores.join(cases.select(*RESERVED_COLUMNS), CASE_ID).select(
        *scores.columns, *label_columns
    )


def join_predictions(outputs: Sequence[DataFrame]) -> DataFrame:
    """Inner-join the outputs on ``case_id``, naming their predictions ``preds1`` to ``predsN``.

    All other columns come from the first output.
    """
    first_name, *other_names = prediction_columns(len(outputs))
    other_dfs = (
        output.select(CASE_ID, col(PREDS).alias(name))
        for output, name in zip(outputs[1:], other_names, strict=True)
    )
    first_df = outputs[0].withColumnRenamed(PREDS, first_name)
    return reduce(lambda left, right: left.join(right, CASE_ID), other_dfs, first_df)


def blend_mean(df: DataFrame, columns: Sequence[str], name: str = SCORE) -> DataFrame:
    """Add the row-wise mean of the non-null predictions, or null if there are none."""
    return df.withColumn(name, expr(row_mean(quote_identifiers(columns))))


def classify(
    df: DataFrame, score_col: str = SCORE, threshold: float = CLASSIFICATION_THRESHOLD
) -> DataFrame:
    """Add ``predicted_class``: 1 if the score is at least ``threshold``, else 0. Nulls propagate."""
    return df.withColumn("predicted_class", (col(score_col) >= threshold).cast("int"))


def fill_template(
    template: DataFrame, scores: DataFrame, score_col: str = SCORE
) -> DataFrame:
    """Left-join scores onto the template's cases. Unmatched cases get a null score."""
    case_scores = scores.select(CASE_ID, col(score_col).alias(SCORE))
    return template.select(CASE_ID).join(case_scores, CASE_ID, "left")


def adjust_scores(
    df: DataFrame,
    adjustment: Adjustment,
    score_col: str = "old_score",
    gate_col: str = "gate",
) -> DataFrame:
    """Add the new ``score`` and an ``adjusted`` flag. A null score stays null."""
    score_col = quote(score_col)
    gate_col = quote(gate_col)
    condition = (
        f"{score_col} IS NOT NULL AND {gate_col} < {number(adjustment.threshold)}"
    )
    return df.withColumns(
        {
            SCORE: expr(
                apply_score_penalty(score_col, gate_col, *map(number, adjustment))
            ),
            "adjusted": expr(f"coalesce({condition}, false)"),
        }
    )


def compare_scorer_keys(scores: DataFrame) -> DataFrame:
    """Count the shared and exclusive cases of each scorer pair, and add a ``same_keys`` flag.

    To avoid a self-join on cases, they are counted by the set of scorers that cover them, and only
    the distinct sets are exploded into pairs.
    """
    scorers_by_case = scores.groupBy(CASE_ID).agg(
        sort_array(collect_set(SCORER)).alias("scorers")
    )
    set_counts = materialize(
        scorers_by_case.groupBy("scorers").agg(count("*").alias("n"))
    )
    totals = (
        set_counts.select(explode("scorers").alias(SCORER), "n")
        .groupBy(SCORER)
        .sum("n")
    )
    # Add a zero-count set of all scorers so that pairs with no shared cases still appear.
    all_scorers = totals.select(sort_array(collect_list(SCORER)), lit(0))
    return (
        set_counts.union(all_scorers)
        .select("*", posexplode("scorers").alias("place", "scorer_a"))
        .withColumn(
            "scorer_b", expr("explode(slice(scorers, place + 2, size(scorers)))")
        )
        .groupBy("scorer_a", "scorer_b")
        .agg(F.sum("n").alias("n_both"))
        .join(totals.toDF("scorer_a", "n_a"), "scorer_a")
        .join(totals.toDF("scorer_b", "n_b"), "scorer_b")
        .selectExpr(
            "scorer_a",
            "scorer_b",
            "n_both",
            "n_a - n_both AS n_only_a",
            "n_b - n_both AS n_only_b",
            "n_a = n_both AND n_b = n_both AS same_keys",
        )
    )
