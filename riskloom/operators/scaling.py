"""Null imputation and standardisation for numeric features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.columns import numeric_or_boolean_columns
from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions.scalars import as_double, clip, coalesce_to_zero
from riskloom.functions.sql import number, quote
from riskloom.operators.reshape import COLUMN_NAME, COLUMN_INDEX, melt, with_expressions

# Standardised values are clipped to this many standard deviations from the mean.
CLIP_LIMIT = 5.0


class ColumnScale(NamedTuple):
    """A column's mean and population standard deviation (exactly 0 for a constant column)."""

    mean: float
    std: float

    def z_score(self, value: str) -> str:
        """Return the SQL expression for the unclipped z-score, or 0 for a constant column."""
        return (
            f"({value} - {number(self.mean)}) / {number(self.std)}"
            if self.std
            else number(0)
        )

    def apply(self, value: float) -> float:
        """Return the clipped z-score of a scalar value."""
        z_score = (value - self.mean) / self.std if self.std else 0.0
        return min(max(z_score, -CLIP_LIMIT), CLIP_LIMIT)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnScale]:
    """Compute each column's scale in one pass, ignoring nulls and omitting all-null columns."""
    # Detect constant columns with min = max, since avg() can introduce floating-point error.
    rows = (
        melt(df, [], columns, "DOUBLE")
        .filter("value IS NOT NULL")
        .groupBy(COLUMN_INDEX)
        .agg(
            expr("IF(min(value) = max(value), min(value), avg(value))"),
            expr("IF(min(value) = max(value), 0D, stddev_pop(value))"),
        )
        .collect()
    )
    return {columns[index]: ColumnScale(mean, std) for index, mean, std in sorted(rows)}


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast numeric and boolean features to double and fill nulls with 0, skipping keys and label."""
    columns = numeric_or_boolean_columns(df) if columns is None else columns
    return with_expressions(
        df, {name: coalesce_to_zero(quote(name)) for name in columns}
    )


def fill_mean(
    df: DataFrame, columns: Sequence[str] | None = None, fit_on: DataFrame | None = None
) -> DataFrame:
    """Impute nulls in numeric and boolean features with the column mean.

    Means come from ``fit_on`` if given, otherwise from ``df``. A column with no mean keeps its
    nulls. Keys and the label are unchanged.
    """
    columns = numeric_or_boolean_columns(df) if columns is None else columns
    scales = fit_scales(df if fit_on is None else fit_on, columns)
    means = {name: scales[name].mean if name in scales else None for name in columns}
    fill_exprs = {
        name: f"coalesce({as_double(quote(name))}, {number(mean)})"
        for name, mean in means.items()
    }
    return with_expressions(df, fill_exprs)


@dataclass(frozen=True)
class Standardizer:
    """Fills nulls with 0, then converts each column to z-scores clipped to ``CLIP_LIMIT``."""

    scales: Mapping[str, ColumnScale]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Compute each column's mean and standard deviation after filling nulls with 0."""
        scales = fit_scales(fill_zero(df, columns), columns)
        return cls({name: scales.get(name, ColumnScale(0.0, 0.0)) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values."""
        scaled_exprs = {
            name: clip(
                scale.z_score(coalesce_to_zero(quote(name))), -CLIP_LIMIT, CLIP_LIMIT
            )
            for name, scale in self.scales.items()
        }
        return with_expressions(df, scaled_exprs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the fitted state, one row per column, for reuse on new data."""
        rows = ((name, *scale) for name, scale in self.scales.items())
        return create_local_dataframe(
            spark, rows, f"{COLUMN_NAME} string, mean double, std double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Standardizer":
        """Restore a ``Standardizer`` from the output of ``to_table``."""
        return cls(
            {name: ColumnScale(mean, std) for name, mean, std in table.collect()}
        )
