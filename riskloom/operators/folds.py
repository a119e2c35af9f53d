"""Validation splits for labelled cases. No split depends on row order or file layout."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, when

from riskloom.columns import CASE_ID, FOLD, TARGET, WEEK
from riskloom.distributed.actions import collect_bounded, create_local_dataframe
from riskloom.distributed.ordering import add_row_numbers
from riskloom.functions.scalars import is_labelled, is_in
from riskloom.functions.sql import alias, quote, quote_identifiers
from riskloom.operators.cases import labelled

# Per-period counts are collected to the driver to assign folds; this allows ~2,000 years of weeks.
MAX_PERIODS = 100_000

# Folds whose costs differ by less than this tolerance are treated as tied.
_COST_TOLERANCE = 1e-9


class FoldSplitter(Protocol):
    """Interface for adding a ``fold`` column: 0 to ``n_folds - 1`` if labelled, otherwise null."""

    n_folds: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``fold`` column added."""


@dataclass(frozen=True)
class ShuffledFolds:
    """K-fold split in seeded random order, with fold sizes that differ by at most one.

    Fold sizes match a round-robin assignment. If ``stratified``, repaid loans are assigned before
    defaults, so sizes also differ by at most one within each class.

    Only the hashed keys are sorted, to find the fold boundaries. Each case's fold is then derived
    from its key, which avoids shuffling the rows of a wide table.
    """

    n_folds: int
    seed: int
    stratified: bool = False
    key: str = CASE_ID
    label: str = TARGET

    def assign(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``fold`` column added."""
        stratum = quote(self.label) if self.stratified else "0"
        key_hash = f"xxhash64({self.seed}L, {quote(self.key)})"
        keys_df = labelled(df, self.label).selectExpr(
            alias(stratum, "stratum"), alias(key_hash, "draw")
        )
        when_clauses = " ".join(
            f"WHEN {stratum} = {boundary.stratum} AND {key_hash} >= {boundary.draw}L THEN {fold}"
            for boundary, fold in reversed(self._first_cases(keys_df))
        )
        fold_sql = f"CASE WHEN NOT {is_labelled(quote(self.label))} THEN NULL {when_clauses} END"
        return df.withColumn(FOLD, expr(fold_sql).cast("int"))

    def _first_cases(self, keys_df: DataFrame) -> list[tuple[Row, int]]:
        """Return sorted (first row, fold) pairs marking the fold boundaries in each stratum."""
        numbered_df, n_cases = add_row_numbers(keys_df, ["stratum", "draw"], "place")
        n_first_stratum = (
            numbered_df.filter("stratum = 0").count() if self.stratified else n_cases
        )
        fold_by_offset = {}
        for start, end in ((0, n_first_stratum), (n_first_stratum, n_cases)):
            offset = start
            for index in range(start, min(start + self.n_folds, end)):
                fold_by_offset[offset] = index % self.n_folds
                offset += len(range(index, end, self.n_folds))
        boundaries = numbered_df.filter(is_in("place", fold_by_offset)).collect()
        return [
            (boundary, fold_by_offset[boundary.place])
            for boundary in sorted(boundaries)
        ]


@dataclass(frozen=True)
class RoundRobinWeekFolds:
    """Round-robin split by week. Requires no data scan, but does not balance the folds."""

    n_folds: int
    period: str = WEEK
    label: str = TARGET

    def assign(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``fold`` column added."""
        fold_sql = f"CAST(pmod({quote(self.period)}, {self.n_folds}) AS INT)"
        return df.withColumn(
            FOLD, expr(f"IF({is_labelled(quote(self.label))}, {fold_sql}, NULL)")
        )


@dataclass(frozen=True)
class BalancedWeekFolds:
    """Deterministic stratified group k-fold split that balances each class across folds.

    Cases are grouped by week, so a model is never validated on a week it was partly trained on.
    """

    n_folds: int
    period: str = WEEK
    label: str = TARGET

    def assign(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``fold`` column added."""
        return self.fitted_on(df).assign(df)

    def fitted_on(self, df: DataFrame) -> "FixedWeekFolds":
        """Fit a balanced week-to-fold mapping that can be applied to ``df`` or a subset of it."""
        label = quote(self.label)
        per_period = labelled(df, self.label).groupBy(self.period)
        counts_df = per_period.agg(
            expr(f"count_if({label} = 0)"), expr(f"count_if({label} = 1)")
        )
        fold_by_period = assign_periods_to_folds(
            collect_bounded(counts_df, MAX_PERIODS, "periods"), self.n_folds
        )
        return FixedWeekFolds(self.n_folds, fold_by_period, self.period, self.label)


@dataclass(frozen=True)
class FixedWeekFolds:
    """Split by week using the precomputed week-to-fold mapping in ``placed``."""

    n_folds: int
    placed: Mapping[int, int]
    period: str = WEEK
    label: str = TARGET

    def assign(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``fold`` column added."""
        schema = f"{quote(self.period)} bigint, _fold int"
        folds_df = broadcast(
            create_local_dataframe(df.sparkSession, self.placed.items(), schema)
        )
        return df.join(folds_df, self.period, "left").selectExpr(
            *quote_identifiers(name for name in df.columns if name != FOLD),
            alias(f"IF({is_labelled(quote(self.label))}, _fold, NULL)", FOLD),
        )


def assign_periods_to_folds(
    counts: list[tuple[int, int, int]], n_folds: int
) -> dict[int, int]:
    """Map each period to a fold, given rows of (period, repaid count, default count).

    Periods are assigned greedily, most imbalanced first, to the fold that minimises the variation
    in class shares across folds. Ties are broken by smallest fold size, then lowest fold index.
    """
    sorted_counts = sorted(counts, key=lambda row: (-abs(row[1] - row[2]), row[0]))
    class_counts = np.array([row[1:] for row in sorted_counts], dtype=np.int64).reshape(
        -1, 2
    )
    class_counts = class_counts[:, class_counts.any(axis=0)]
    class_totals = class_counts.sum(axis=0)
    fold_counts = np.zeros((n_folds, len(class_totals)), dtype=np.int64)
    fold_masks = np.eye(n_folds, dtype=np.int64)[:, :, np.newaxis]
    fold_by_period = {}
    for (period, _, _), period_counts in zip(sorted_counts, class_counts, strict=True):
        costs = (
            ((fold_counts + fold_masks * period_counts) / class_totals)
            .std(axis=1)
            .mean(axis=1)
        )
        best_folds = np.flatnonzero(costs <= costs.min() + _COST_TOLERANCE)
        fold = int(best_folds[fold_counts[best_folds].sum(axis=1).argmin()])
        fold_counts[fold] += period_counts
        fold_by_period[period] = fold
    return fold_by_period


def hold_out_latest(
    df: DataFrame, train_fraction: Fraction, order_by: Sequence[str] = (WEEK, CASE_ID)
) -> DataFrame:
    """Add ``row_no`` and ``slice_name``: train for the first ``train_fraction``, then valid."""
    numbered_df, n_rows = add_row_numbers(df, order_by, "row_no")
    is_train = col("row_no") < math.floor(train_fraction * n_rows)
    return numbered_df.withColumn(
        "slice_name", when(is_train, "train").otherwise("valid")
    )


def class_weights(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Return the count, share and balancing weight of each class present, plus prior log-odds."""
    quoted_label = quote(label)
    return (
        df.selectExpr(
            f"count_if({quoted_label} = 0) AS repaid",
            f"count_if({quoted_label} = 1) AS defaults",
        )
        .selectExpr(
            "*", f"stack(2, 0L, repaid, 1L, defaults) AS ({quoted_label}, n_cases)"
        )
        .filter("n_cases > 0")
        .selectExpr(
            quoted_label,
            "n_cases",
            "n_cases / (repaid + defaults) AS share",
            "(repaid + defaults) / (2 * n_cases) AS class_weight",
            "IF(repaid > 0 AND defaults > 0, ln(defaults / repaid), NULL) AS prior_log_odds",
        )
    )
