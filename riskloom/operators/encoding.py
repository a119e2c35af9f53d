"""Categorical encoding: ordinal, one-hot and target encoding.

Levels are compared as exact strings, so case, whitespace and Unicode normalization all matter.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from riskloom.columns import CASE_ID, FOLD, TARGET
from riskloom.distributed.actions import (
    collect_bounded,
    create_local_dataframe,
    materialize,
)
from riskloom.distributed.ordering import add_running_totals
from riskloom.distributed.skew import lookup_join
from riskloom.functions.scalars import MISSING_LEVEL, level, row_mean
from riskloom.functions.sql import alias, array, quote, quote_identifiers, text
from riskloom.operators.profile import LEVEL, compute_level_counts
from riskloom.operators.reshape import (
    COLUMN_NAME,
    COLUMN_INDEX,
    melt,
    restore_column_names,
    with_expressions,
)

# One-hot encoding adds a column per level. Drop or index-encode high-cardinality columns that
# would exceed this limit.
MAX_INDICATORS = 20_000


def fill_missing_level(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to string and replace nulls with the level ``nan``."""
    return with_expressions(df, {name: level(quote(name)) for name in columns})


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each level a zero-based ``code`` in byte order, along with its column's ``n_levels``.

    The vocabulary stays distributed, so there is no limit on column cardinality.
    """
    levels_df = compute_level_counts(fill_missing_level(df, columns), columns)
    ranked_df = add_running_totals(
        levels_df.withColumn("n", lit(1)), [COLUMN_NAME], LEVEL, ["n"]
    )
    return ranked_df.selectExpr(
        COLUMN_NAME,
        LEVEL,
        "CAST(running_n - 1 AS INT) AS code",
        "CAST(total_n AS INT) AS n_levels",
    )


def index_levels(
    df: DataFrame, vocabulary: DataFrame, columns: Sequence[str], key: str = CASE_ID
) -> DataFrame:
    """Return the level and code for each row and column. Unseen levels map to ``n_levels``."""
    levels_df = melt(
        fill_missing_level(df, columns), [key], columns, "STRING", value=LEVEL
    )
    cardinalities_df = broadcast(vocabulary.select(COLUMN_NAME, "n_levels").distinct())
    codes_df = vocabulary.select(COLUMN_NAME, LEVEL, "code")
    return (
        lookup_join(
            restore_column_names(levels_df, columns), codes_df, [COLUMN_NAME, LEVEL]
        )
        .join(cardinalities_df, COLUMN_NAME, "left")
        .select(key, COLUMN_NAME, LEVEL, expr("coalesce(code, n_levels, 0) AS code"))
    )


class Indicator(NamedTuple):
    """A one-hot column for one categorical level, with the level's relative frequency."""

    name: str
    source: str
    level: str
    share: float


def level_position_sql(source: str, levels: Sequence[str]) -> str:
    """Build SQL for the 1-based position of a row's level in ``levels``, or 0 if not found."""
    levels_array = array(map(text, levels), "STRING")
    return f"CAST(array_position({levels_array}, {level(quote(source))}) AS INT)"


@dataclass(frozen=True)
class OneHotEncoding:
    """A one-hot encoder that produces ``<column>_<level>`` indicators in byte order.

    A ``<column>_nan`` indicator for nulls is always included. Levels not seen during fitting are
    encoded as all zeros.
    """

    indicators: tuple[Indicator, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHotEncoding":
        """Collect the levels of all columns in a single pass."""
        levels_df = compute_level_counts(fill_missing_level(df, columns), columns)
        counts = {source: {MISSING_LEVEL: 0} for source in columns}
        for source, value, n_rows in collect_bounded(
            levels_df, MAX_INDICATORS, "levels to encode"
        ):
            counts[source][value] = n_rows
        indicators = []
        for source, level_counts in counts.items():
            total = max(sum(level_counts.values()), 1)
            for value, n_rows in level_counts.items():
                indicators.append(
                    Indicator(f"{source}_{value}", source, value, n_rows / total)
                )
        return cls(tuple(sorted(indicators)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each source column with its indicators, named as in ``column_names``."""
        passthrough_cols = self._other_columns(df)
        indicator_exprs = [
            f"CAST({level(quote(indicator.source))} = {text(indicator.level)} AS TINYINT)"
            for indicator in self.indicators
        ]
        # Names come from the data, so set them with toDF to avoid ${...} substitution in SQL.
        return df.selectExpr(
            *quote_identifiers(passthrough_cols), *indicator_exprs
        ).toDF(*passthrough_cols, *self.column_names(df))

    def column_names(self, df: DataFrame) -> list[str]:
        """Return the output column names of the indicators.

        Spark column names are case-insensitive, so duplicates are suffixed with ``#2``, ``#3``, ...
        """
        used_names = {name.upper().casefold() for name in self._other_columns(df)}
        names = []
        for indicator in self.indicators:
            name, suffix = indicator.name, 1
            while name.upper().casefold() in used_names:
                suffix += 1
                name = f"{indicator.name}#{suffix}"
            used_names.add(name.upper().casefold())
            names.append(name)
        return names

    def hot_positions(self) -> str:
        """Build SQL for a row's sparse representation: the sorted indices of active indicators."""
        lookups = (
            f"get({array(map(str, level_indices.values()), 'INT')}, "
            f"{level_position_sql(source, list(level_indices))} - 1)"
            for source, level_indices in self._places_by_source().items()
        )
        return f"sort_array(array_compact({array(lookups, 'INT')}))"

    def describe(self, df: DataFrame) -> DataFrame:
        """Return one row per indicator with its position, output name, source column and level."""
        named_indicators = zip(self.indicators, self.column_names(df), strict=True)
        rows = (
            (index, name, indicator.source, indicator.level)
            for index, (indicator, name) in enumerate(named_indicators)
        )
        schema = (
            f"position int, {COLUMN_NAME} string, source_column string, {LEVEL} string"
        )
        return create_local_dataframe(df.sparkSession, rows, schema)

    def _places_by_source(self) -> Mapping[str, Mapping[str, int]]:
        indices: dict[str, dict[str, int]] = {}
        for index, indicator in enumerate(self.indicators):
            indices.setdefault(indicator.source, {})[indicator.level] = index
        return indices

    def _other_columns(self, df: DataFrame) -> list[str]:
        sources = self._places_by_source()
        return [name for name in df.columns if name not in sources]


def target_encode_out_of_fold(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int,
    key: str = CASE_ID,
    label: str = TARGET,
) -> DataFrame:
    """Encode each case's levels as their default rates, computed without the case's own fold.

    Null is treated as a separate level. A level absent from the other folds falls back to their
    overall rate. A case without a fold gets the mean of the per-fold rates.
    """
    folds = range(n_folds)
    join_keys = [COLUMN_INDEX, "value"]
    # Prefix values so that null gets a distinct join key and matches without a null-safe join.
    levels_df = melt(df, [key, FOLD, label], columns, "STRING").withColumn(
        "value", expr("coalesce(concat('=', value), '')")
    )
    train_labels = [f"IF({FOLD} != {fold}, {quote(label)}, NULL)" for fold in folds]
    counts_df = materialize(
        levels_df.filter(col(FOLD).isNotNull())
        .groupBy(*join_keys)
        .agg(
            *[expr(f"sum({train_labels[fold]}) AS defaults_{fold}") for fold in folds],
            *[expr(f"count({train_labels[fold]}) AS cases_{fold}") for fold in folds],
        )
    )
    priors_df = counts_df.groupBy(COLUMN_INDEX).agg(
        *[
            expr(f"try_divide(sum(defaults_{k}), sum(cases_{k})) AS prior_{k}")
            for k in folds
        ]
    )
    fold_rates = {
        f"rate_{k}": f"coalesce(try_divide(defaults_{k}, cases_{k}), prior_{k})"
        for k in folds
    }
    rate_expr = f"IF({FOLD} IS NULL, {row_mean(list(fold_rates))}, {array(fold_rates, 'DOUBLE')}[{FOLD}])"
    encoded_df = (
        lookup_join(levels_df, counts_df, join_keys)
        .join(broadcast(priors_df), COLUMN_INDEX, "left")
        .transform(with_expressions, fold_rates)
        .selectExpr(quote(key), COLUMN_INDEX, FOLD, alias(rate_expr, "rate"))
    )
    return restore_column_names(encoded_df, columns)
