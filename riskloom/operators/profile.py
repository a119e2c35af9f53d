"""Data profiling and quality checks. The number of table scans does not grow with column count."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, posexplode, try_divide, when
from pyspark.sql.types import BooleanType, LongType, NumericType, StructField

from riskloom.columns import CASE_ID, TARGET, WEEK, numeric_columns
from riskloom.distributed.actions import create_local_dataframe
from riskloom.distributed.ordering import quantile_from_counts, add_running_totals
from riskloom.functions.scalars import as_double, finite_or_null
from riskloom.functions.sql import alias, array, number, quote, text
from riskloom.operators.reshape import (
    COLUMN_NAME,
    COLUMN_INDEX,
    melt,
    restore_column_names,
    reindex_by_columns,
    summarize_columns,
    with_expressions,
)

log = logging.getLogger(__name__)

LEVEL = "level_value"
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# HyperLogLog sketches use 2**14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14


def null_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``n_null`` for each group and column."""
    statistics = {"n_rows": "count(*)", "n_null": "count(*) - count({0})"}
    return summarize_columns(df, columns, statistics, by)


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's type and null statistics, plus the table's shape and total nulls."""
    non_null_counts = array((f"count({quote(name)})" for name in df.columns), "BIGINT")
    types = [field.dataType.simpleString() for field in df.schema]
    return (
        df.selectExpr("count(*) AS n_rows", alias(non_null_counts, "filled"))
        .withColumn(
            "table_nulls", expr("aggregate(filled, 0L, (acc, n) -> acc + n_rows - n)")
        )
        .select(
            "n_rows", "table_nulls", posexplode("filled").alias("position", "n_filled")
        )
        .selectExpr(
            alias(f"{array(map(text, df.columns), 'STRING')}[position]", COLUMN_NAME),
            alias(f"{array(map(text, types), 'STRING')}[position]", "data_type"),
            "n_rows",
            f"{len(df.columns)}L AS n_columns",
            "n_rows - n_filled AS n_null",
            "try_divide(100D * (n_rows - n_filled), n_rows) AS null_percent",
            "table_nulls",
        )
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, ``n_rows``, ``n_null`` and a control total for reconciliation.

    The total sums finite numeric values, booleans as 0 or 1, and the byte length of other types.
    """

    def build_summary_sql(field: StructField) -> str:
        quoted_col = quote(field.name)
        is_numeric = isinstance(field.dataType, NumericType | BooleanType)
        summand = as_double(
            quoted_col if is_numeric else f"octet_length(CAST({quoted_col} AS STRING))"
        )
        return (
            f"struct({text(field.name)} AS {COLUMN_NAME}, "
            f"{text(field.dataType.simpleString())} AS data_type, count(*) AS n_rows, "
            f"count(*) - count({quoted_col}) AS n_null, "
            f"coalesce(sum({finite_or_null(summand)}), 0D) AS control_total)"
        )

    summaries_df = df.selectExpr(
        f"array({', '.join(map(build_summary_sql, df.schema))}) AS columns"
    )
    return summaries_df.select(inline("columns"))


def number_counts(df: DataFrame) -> DataFrame:
    """Return the count ``n`` of each distinct ``value`` per numeric feature.

    Every feature also gets a null row with a count of 0, so features with no values still appear.
    """
    columns = numeric_columns(df)
    values_df = melt(df, [], columns, "DOUBLE").filter("value IS NOT NULL")
    counts_df = restore_column_names(
        values_df.groupBy(COLUMN_INDEX, "value").agg(expr("count(*) AS n")), columns
    )
    placeholder_rows = ((name, None, 0) for name in columns)
    schema = f"{COLUMN_NAME} string, value double, n bigint"
    return counts_df.union(
        create_local_dataframe(df.sparkSession, placeholder_rows, schema)
    )


def describe_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise ``number_counts`` by group: count, min, max, mean, sample std, exact quartiles."""
    weighted_df = counts_df.withColumn("sum", expr("n * value"))
    totals_df = add_running_totals(weighted_df, by, "value", ["n", "sum"])
    # Special-case constant columns: floating-point error can make the mean differ from the value.
    sum_of_squares = "IF(min(value) = max(value), 0D, sum(n * pow(value - mean, 2)))"
    statistics = {
        "n_values": "sum(n)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": "max(mean)",
        "std_value": f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
        **{
            name: quantile_from_counts("value", probability)
            for name, probability in QUARTILES.items()
        },
    }
    return (
        totals_df.withColumn("mean", try_divide("total_sum", "total_n"))
        .groupBy(*by)
        .agg(*[expr(alias(statistic, name)) for name, statistic in statistics.items()])
    )


def estimate_quartiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Return each numeric feature's exact count and approximate quartiles in one sort-free pass."""
    probabilities = array(map(number, QUARTILES.values()), "DOUBLE")
    percentile_sql = (
        f"percentile_approx(CAST({{0}} AS DOUBLE), {probabilities}, {accuracy})"
    )
    summary_df = summarize_columns(
        df, numeric_columns(df), {"n_values": "count({0})", "q": percentile_sql}
    )
    quartiles = [alias(f"q[{index}]", name) for index, name in enumerate(QUARTILES)]
    return summary_df.selectExpr(COLUMN_NAME, "n_values", *quartiles)


def estimate_distinct(df: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count in one pass."""
    # Hash first so that the HLL sketch supports every data type and counts empty strings.
    hashes = {
        name: f"nvl2({quote(name)}, xxhash64({quote(name)}), NULL)"
        for name in df.columns
    }
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg({{0}}, {sketch_bits}))"
    statistics = {"n_values": "count({0})", "n_distinct": estimate_sql}
    return summarize_columns(with_expressions(df, hashes), df.columns, statistics)


def compute_level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each column and distinct string value, including null."""
    levels_df = melt(df, [], columns, "STRING", value=LEVEL)
    counts_df = levels_df.groupBy(COLUMN_INDEX, LEVEL).agg(expr("count(*) AS n_rows"))
    return restore_column_names(counts_df, columns)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``compute_level_counts`` with each value's ``share`` of the total row count."""
    n_rows = df.selectExpr("count(*)").scalar()
    return compute_level_counts(df, columns).withColumn(
        "share", try_divide("n_rows", n_rows)
    )


def count_distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_levels``, the exact distinct count of each string column, including null."""
    return _count_per_column(
        melt(df, [], columns, "STRING").distinct(), columns, "n_levels"
    )


def count_distinct_numbers(
    df: DataFrame, columns: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Return ``n_distinct``, the exact distinct count of each numeric column, excluding null.

    ``decimals`` rounds first, so that means which differ only by summation order count as one.
    """
    # Count BIGINT columns separately: casting to double loses precision above 2**53.
    bigint_cols = [name for name in columns if df.schema[name].dataType == LongType()]
    other_cols = [name for name in columns if name not in bigint_cols]
    bigints_df = (
        melt(df, [], bigint_cols, "BIGINT").filter("value IS NOT NULL").distinct()
    )
    doubles_df = (
        melt(df, [], other_cols, "DOUBLE").filter("value IS NOT NULL").distinct()
    )
    if decimals is not None:
        doubles_df = doubles_df.withColumn(
            "value", F.round("value", decimals)
        ).distinct()
    return _count_per_column(bigints_df, bigint_cols, "n_distinct").union(
        _count_per_column(doubles_df, other_cols, "n_distinct")
    )


def _count_per_column(
    melted_df: DataFrame, columns: Sequence[str], count_col: str
) -> DataFrame:
    counts_df = melted_df.groupBy(COLUMN_INDEX).agg(count("*").alias(count_col))
    return reindex_by_columns(counts_df, columns).fillna(0, [count_col])


def check_model_input(
    df: DataFrame, key: str = CASE_ID, period: str = WEEK, label: str = TARGET
) -> DataFrame:
    """Return a one-row report on duplicate keys, null keys or periods, and invalid labels.

    Failed checks do not raise. A missing column is logged, treated as null and fails validation.
    """
    missing_cols = [name for name in (key, period, label) if name not in df.columns]
    if missing_cols:
        log.warning("the model input lacks the columns %s", missing_cols)
        df = with_expressions(df, dict.fromkeys(missing_cols, "CAST(NULL AS BIGINT)"))
    quoted_label = quote(label)
    conditions = {
        "n_null_keys": f"{quote(key)} IS NULL OR {quote(period)} IS NULL",
        "n_repaid": f"{quoted_label} = 0",
        "n_defaults": f"{quoted_label} = 1",
        "n_unscored": f"{quoted_label} IS NULL",
        "n_bad_targets": f"{quoted_label} NOT IN (0, 1)",
    }
    per_case_df = df.groupBy(key).agg(
        expr("count(*) AS copies"),
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ],
    )
    is_valid = expr(
        f"n_repeated_cases + n_null_keys + n_bad_targets + {len(missing_cols)} = 0"
    )
    return per_case_df.selectExpr(
        "coalesce(sum(copies), 0) AS n_rows",
        f"count({quote(key)}) AS n_cases",
        f"count_if({quote(key)} IS NOT NULL AND copies > 1) AS n_repeated_cases",
        *[f"coalesce(sum({name}), 0) AS {name}" for name in conditions],
        f"{len(set(df.columns) - {key, period, label})}L AS n_features",
    ).withColumn("is_valid", is_valid)


def audit_names(
    listed_df: DataFrame, available_df: DataFrame, column: str = "feature"
) -> DataFrame:
    """Reconcile listed and available names, returning ``n_listed`` and a ``status`` for each.

    The status is ``missing`` (listed but not available), ``unlisted``, ``ok`` or ``repeated``.
    """
    names_df = listed_df.selectExpr(quote(column), "true AS is_listed").union(
        available_df.selectExpr(quote(column), "false AS is_listed")
    )
    status = (
        when(~col("is_available"), "missing")
        .when(col("n_listed") == 0, "unlisted")
        .when(col("n_listed") == 1, "ok")
        .otherwise("repeated")
    )
    return (
        names_df.groupBy(column)
        .agg(
            expr("count_if(is_listed) n_listed"),
            expr("bool_or(NOT is_listed) is_available"),
        )
        .withColumn("status", status)
    )
