"""Assembling the wide feature table (one row per case) and unpivoting it to long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, expr, isnotnull

from riskloom.columns import (
    CASE_ID,
    DECISION_DATE,
    RESERVED_COLUMNS,
    categorical_columns,
    numeric_or_boolean_columns,
)
from riskloom.functions.scalars import finite_or_null
from riskloom.operators.cases import join_features
from riskloom.operators.casting import flags_to_int
from riskloom.operators.derive import (
    Ratio,
    add_calendar_features,
    add_ratio_features,
    dates_to_days,
)
from riskloom.operators.reshape import melt, restore_column_names

FEATURE = "feature"


def assemble_features(
    base: DataFrame, tables: Mapping[str, DataFrame], ratios: Sequence[Ratio] = ()
) -> DataFrame:
    """Build one row per base case with reserved columns and calendar, joined and ratio features.

    ``tables`` maps a tag to each table with at most one row per case, as in ``join_features``.
    Dates become day offsets from the decision date and booleans become 0/1, so every feature is
    numeric or a string.
    """
    cases = add_calendar_features(base.select(*RESERVED_COLUMNS, DECISION_DATE))
    joined_df = dates_to_days(join_features(cases, tables)).drop(DECISION_DATE)
    return add_ratio_features(flags_to_int(joined_df), ratios)


def melt_features(features: DataFrame, key: str = CASE_ID) -> DataFrame:
    """Unpivot to one row per case and non-null feature, held in ``text_value`` or ``num_value``."""

    def melt_non_null(columns: list[str], value_type: str, value_col: str) -> DataFrame:
        melted_df = melt(features, [key], columns, value_type, value_col).filter(
            isnotnull(value_col)
        )
        return restore_column_names(melted_df, columns, FEATURE)

    numeric_df = melt_non_null(
        numeric_or_boolean_columns(features), "DOUBLE", "num_value"
    )
    categorical_df = melt_non_null(
        categorical_columns(features), "STRING", "text_value"
    )
    return numeric_df.unionByName(categorical_df, allowMissingColumns=True)


def get_feature_weights(ranking: DataFrame, by: str) -> DataFrame:
    """Return the maximum finite value of ``by`` for each feature, or null if there is none."""
    return ranking.groupBy(FEATURE).agg(F.max(expr(finite_or_null(by))).alias(by))


def get_top_features(ranking: DataFrame, by: str, k: int) -> list[str]:
    """Return the top ``k`` feature names by ``by``, with nulls last and ties broken by name."""
    top_df = (
        get_feature_weights(ranking, by).orderBy(desc_nulls_last(by), FEATURE).limit(k)
    )
    return [row[FEATURE] for row in top_df.collect()]
