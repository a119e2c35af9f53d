"""Model input: one feature array per case."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from riskloom.columns import (
    RESERVED_COLUMNS,
    TARGET,
    categorical_columns,
    numeric_or_boolean_columns,
    require_columns,
)
from riskloom.distributed.actions import collect_bounded
from riskloom.functions.scalars import as_double
from riskloom.functions.sql import alias, array, number, quote
from riskloom.operators.cases import labelled
from riskloom.operators.encoding import (
    MAX_INDICATORS,
    fill_missing_level,
    level_position_sql,
)
from riskloom.operators.folds import class_weights
from riskloom.operators.matrix import FEATURES
from riskloom.operators.profile import LEVEL, compute_level_counts
from riskloom.operators.reshape import COLUMN_NAME

# MLlib's trees reject NaN. A sentinel below every real value lets them split off missing values.
MISSING_VALUE_SENTINEL = -1e30

# MLlib gives every numeric feature as many bins as the largest categorical has codes, and training
# cost grows with the bin count. High-cardinality columns are therefore split across several
# predictors, so that each level still has its own code.
LEVELS_PER_PREDICTOR = 31

CLASS_WEIGHT = "class_weight"


class Storable(Protocol):
    """Interface for objects that can be saved to a new directory."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the object under ``path``."""


class Predictor(NamedTuple):
    """One element of the feature array: a numeric value, or a category code if ``levels`` is set.

    The last code is reserved for any level that is not in ``levels``.
    """

    name: str
    levels: tuple[str, ...] | None = None

    @property
    def n_codes(self) -> int:
        """The number of category codes, or 0 for a numeric predictor."""
        return 0 if self.levels is None else len(self.levels) + 1

    def expression(self) -> str:
        """Return the SQL expression that computes this predictor from the feature table."""
        if self.levels is None:
            return f"coalesce({as_double(quote(self.name))}, {number(MISSING_VALUE_SENTINEL)})"
        return as_double(
            f"pmod({level_position_sql(self.name, self.levels)} - 1, {self.n_codes})"
        )


@dataclass(frozen=True)
class ModelInput:
    """Cases with their reserved columns and a ``features`` array: numeric values, then codes.

    The array may be packed; use ``unpack_arrays`` to get its values.
    ``recipe`` reproduces the same preprocessing on other raw tables and is saved with the models.
    ``n_fits`` is the number of models that are fitted concurrently and share the cluster.
    """

    cases: DataFrame
    predictors: tuple[Predictor, ...]
    recipe: Storable | None = None
    n_fits: int = 1

    @property
    def weight(self) -> Column:
        """The sample weight: ``class_weight`` if that column exists, otherwise 1."""
        return col(CLASS_WEIGHT) if CLASS_WEIGHT in self.cases.columns else lit(1.0)

    def with_class_weights(self) -> "ModelInput":
        """Add a ``class_weight`` column that gives defaults and repaid loans equal total weight."""
        weights = dict(class_weights(self.cases).select(TARGET, CLASS_WEIGHT).collect())
        when_clauses = " ".join(
            f"WHEN {label} THEN {number(weights.get(label))}" for label in (0, 1)
        )
        weighted_df = self.cases.withColumn(
            CLASS_WEIGHT, expr(f"CASE {TARGET} {when_clauses} END")
        )
        return replace(self, cases=weighted_df)

    @classmethod
    def from_features(
        cls, features_df: DataFrame, predictors: Sequence[Predictor] | None = None
    ) -> "ModelInput":
        """Encode a feature table for tree models, keeping rows with nulls or unseen levels.

        If ``predictors`` is omitted, all numeric, boolean and string features are used, with levels
        inferred from the labelled cases. Columns are resolved by name; a missing one raises an error.
        """
        predictors = tuple(
            _infer_predictors(features_df) if predictors is None else predictors
        )
        names = [predictor.name for predictor in predictors]
        require_columns(features_df, [*RESERVED_COLUMNS, *names], "the model input")
        array_expr = array(
            (predictor.expression() for predictor in predictors), "DOUBLE"
        )
        return cls(
            features_df.selectExpr(*RESERVED_COLUMNS, alias(array_expr, FEATURES)),
            predictors,
        )

    @classmethod
    def from_matrix(
        cls,
        matrix_df: DataFrame,
        column: str = FEATURES,
        names: Sequence[str] | None = None,
    ) -> "ModelInput":
        """Use an array column of non-null numbers as is. Default names use the 1-based position."""
        cases = matrix_df.select(*RESERVED_COLUMNS, col(column).alias(FEATURES))
        if names is None:
            size_row = cases.select(size(FEATURES)).first()
            names = [
                f"{column}_{idx + 1}" for idx in range(size_row[0] if size_row else 0)
            ]
        return cls(cases, tuple(map(Predictor, names)))


def _infer_predictors(features_df: DataFrame) -> list[Predictor]:
    categorical_cols = sorted(categorical_columns(features_df))
    levels_by_column: dict[str, list[str]] = {name: [] for name in categorical_cols}
    if categorical_cols:
        counts_df = compute_level_counts(
            fill_missing_level(labelled(features_df), categorical_cols),
            categorical_cols,
        )
        rows = collect_bounded(counts_df, MAX_INDICATORS, "category levels")
        for row in sorted(rows, key=lambda row: (-row.n_rows, row[LEVEL])):
            levels_by_column[row[COLUMN_NAME]].append(row[LEVEL])
    categorical_predictors = (
        Predictor(name, tuple(levels[start : start + LEVELS_PER_PREDICTOR]))
        for name, levels in levels_by_column.items()
        for start in range(0, len(levels), LEVELS_PER_PREDICTOR)
    )
    return [
        *map(Predictor, sorted(numeric_or_boolean_columns(features_df))),
        *categorical_predictors,
    ]
