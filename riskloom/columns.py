"""Standard column names and helpers for selecting feature columns by data type."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StringType

CASE_ID = "case_id"
WEEK = "week_num"
MONTH = "month_num"
TARGET = "target"
DECISION_DATE = "date_decision"
FOLD = "fold"
SCORER = "scorer"
PREDS = "preds"
SCORE = "score"

# The index of a history row within its case, outermost level first.
ROW_INDEX_COLUMNS = ("num_group1", "num_group2")

# Present in every model input; never pruned, imputed, scaled or used as predictors.
RESERVED_COLUMNS = (CASE_ID, WEEK, TARGET)

NON_FEATURE_COLUMNS = (
    *RESERVED_COLUMNS,
    *ROW_INDEX_COLUMNS,
    MONTH,
    DECISION_DATE,
    FOLD,
)


def feature_columns(
    df: DataFrame,
    of_type: type | tuple[type, ...] = DataType,
    exclude: Collection[str] = NON_FEATURE_COLUMNS,
) -> list[str]:
    """Return the feature column names in schema order, optionally filtered by data type."""
    return [
        field.name
        for field in df.schema
        if field.name not in exclude and isinstance(field.dataType, of_type)
    ]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric feature columns."""
    return feature_columns(df, NumericType)


def numeric_or_boolean_columns(df: DataFrame) -> list[str]:
    """Return the numeric and boolean feature columns, which a model can read as numbers."""
    return feature_columns(df, (NumericType, BooleanType))


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the string feature columns. Cast raw tables first so that dates are not included."""
    return feature_columns(df, StringType)


def date_columns(df: DataFrame) -> list[str]:
    """Return the date feature columns."""
    return feature_columns(df, DateType)


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any of ``names`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {missing}")
