"""Type casting: apply the column naming convention on input and downcast numerics on output."""

from collections.abc import Collection, Mapping

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from riskloom.columns import (
    CASE_ID,
    DECISION_DATE,
    MONTH,
    ROW_INDEX_COLUMNS,
    TARGET,
    WEEK,
    feature_columns,
)
from riskloom.functions.scalars import finite_or_null, parse_iso_date
from riskloom.functions.sql import alias, array, number, quote, text
from riskloom.operators.reshape import COLUMN_NAME, summarize_columns, with_expressions

# Exact names take precedence over suffixes; otherwise "week_num" would be cast as a masked
# category. None keeps the source type.
_TYPE_BY_NAME = {
    CASE_ID: LongType(),
    WEEK: LongType(),
    **dict.fromkeys(ROW_INDEX_COLUMNS, LongType()),
    DECISION_DATE: DateType(),
    MONTH: None,
    TARGET: None,
}

# Column name suffixes: a = amount, p = days past due, m = masked category, d = date.
_TYPE_BY_SUFFIX = {
    "a": DoubleType(),
    "p": DoubleType(),
    "m": StringType(),
    "d": DateType(),
}

# Downcast candidates for each source type, smallest first, with their value ranges.
_NARROWER_TYPES = {
    "bigint": {
        "tinyint": np.iinfo("int8"),
        "smallint": np.iinfo("int16"),
        "int": np.iinfo("int32"),
    },
    "double": {"float": np.finfo("float32")},
}

_FLOAT_TYPES = (DoubleType, FloatType)


def cast_by_suffix(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Cast columns to the types implied by their names; invalid values become null.

    Use on raw tables only, as derived features do not follow the suffix convention.
    """
    return with_expressions(df, _build_cast_expressions(df, skip))


def cast_and_observe_counts(raw_df: DataFrame, observation: Observation) -> DataFrame:
    """Cast like ``cast_by_suffix`` and record counts in ``observation`` in the same pass.

    ``n_rows`` is the row count. ``before`` and ``after`` hold the non-null counts before and after
    casting, in column order.
    """
    casts = {name: quote(name) for name in raw_df.columns} | _build_cast_expressions(
        raw_df
    )
    raw_exprs = [
        alias(quote(name), f"_stored_{index}")
        for index, name in enumerate(raw_df.columns)
    ]
    combined_df = raw_df.selectExpr(
        *(alias(expr, name) for name, expr in casts.items()), *raw_exprs
    )
    counts = [f"count({quote(name)})" for name in combined_df.columns]
    after, before = (
        array(exprs, "BIGINT") for exprs in (counts[: len(casts)], counts[len(casts) :])
    )
    metrics = "count(*) AS n_rows", alias(before, "before"), alias(after, "after")
    return combined_df.observe(observation, *map(F.expr, metrics)).selectExpr(
        *map(quote, raw_df.columns)
    )


def rejected_values(raw_df: DataFrame, key: str = CASE_ID) -> DataFrame:
    """Return the key, column name and raw string of each value ``cast_by_suffix`` sets to null."""
    reject_conditions = {
        name: f"({quote(name)} IS NOT NULL AND {cast_expr} IS NULL)"
        for name, cast_expr in _build_cast_expressions(raw_df).items()
    }
    entries = (
        f"IF({is_rejected}, struct({alias(text(name), COLUMN_NAME)}, "
        f"CAST({quote(name)} AS STRING) AS raw_value), NULL)"
        for name, is_rejected in reject_conditions.items()
    )
    rejected_array = array(entries, f"STRUCT<{COLUMN_NAME}: STRING, raw_value: STRING>")
    return (
        raw_df.filter(" OR ".join(reject_conditions.values()) or "false")
        .selectExpr(quote(key), f"inline({rejected_array})")
        .filter("raw_value IS NOT NULL")
    )


def _build_cast_expressions(
    raw_df: DataFrame, skip: Collection[str] = ()
) -> dict[str, str]:
    """Map each column that needs conversion to its SQL cast expression."""
    casts = {
        field.name: _build_cast_expression(field)
        for field in raw_df.schema
        if field.name not in skip
    }
    return {name: expr for name, expr in casts.items() if expr != quote(name)}


def _build_cast_expression(field: StructField) -> str:
    name = field.name.lower()
    source_type = field.dataType
    expr = quote(field.name)
    target_type = _TYPE_BY_NAME.get(name, _TYPE_BY_SUFFIX.get(name[-1:])) or source_type
    if target_type != source_type:
        if target_type == DateType() and not isinstance(
            source_type, (TimestampType, TimestampNTZType)
        ):
            return parse_iso_date(f"CAST({expr} AS STRING)")
        expr = f"try_cast({expr} AS {target_type.simpleString()})"
    return finite_or_null(expr) if isinstance(target_type, _FLOAT_TYPES) else expr


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    columns = feature_columns(df, _FLOAT_TYPES, exclude=())
    return with_expressions(df, {name: finite_or_null(quote(name)) for name in columns})


def flags_to_int(df: DataFrame) -> DataFrame:
    """Cast boolean features to 0/1, preserving nulls."""
    boolean_cols = feature_columns(df, BooleanType)
    return cast_columns(df, dict.fromkeys(boolean_cols, "tinyint"))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given SQL types."""
    casts = {
        name: f"CAST({quote(name)} AS {sql_type})" for name, sql_type in types.items()
    }
    return with_expressions(df, casts)


def find_narrowest_types(df: DataFrame) -> DataFrame:
    """Return each bigint or double column's finite range and the narrowest type that fits it.

    The range must lie strictly within the type's bounds. Doubles are checked by range only, so
    downcasting them to float loses precision.
    """
    ranges = summarize_columns(
        nullify_non_finite(df),
        feature_columns(df, (LongType, DoubleType), exclude=()),
        {
            "stored_type": "typeof(min({0}))",
            "min_value": "CAST(min({0}) AS DOUBLE)",
            "max_value": "CAST(max({0}) AS DOUBLE)",
        },
    )
    when_clauses = " ".join(
        f"WHEN stored_type = '{source_type}' AND min_value > {number(limits.min)} "
        f"AND max_value < {number(limits.max)} THEN '{target_type}'"
        for source_type, candidates in _NARROWER_TYPES.items()
        for target_type, limits in candidates.items()
    )
    narrow_type = f"CASE {when_clauses} ELSE stored_type END AS narrow_type"
    return ranges.selectExpr(
        COLUMN_NAME, "stored_type", narrow_type, "min_value", "max_value"
    )


def downcast_numeric(df: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """Downcast to the types from ``find_narrowest_types``; non-finite values become null."""
    types = find_narrowest_types(df) if types is None else types
    target_types = dict(types.select(COLUMN_NAME, "narrow_type").collect())
    return cast_columns(nullify_non_finite(df), target_types)
