"""Prune features by null rate, cardinality and train/test coverage shift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from riskloom.columns import TARGET, categorical_columns, feature_columns
from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions import kernels
from riskloom.functions.scalars import is_labelled
from riskloom.functions.sql import array, quote, quote_identifiers, text
from riskloom.operators.profile import count_distinct_levels, null_counts
from riskloom.operators.reshape import (
    COLUMN_NAME,
    COLUMN_INDEX,
    reindex_by_columns,
    select_features,
)

LOOSE_NULL_SHARE = 0.95
STRICT_NULL_SHARE = 0.7
MAX_LEVELS = 200

# A column is only flagged as empty in the test set if the test set has more cases than this.
MIN_TEST_CASES = 10
COVERAGE_RULES = ("empty", "count", "rate")


def compute_null_shares(df: DataFrame) -> DataFrame:
    """Return ``n_null`` and ``null_share`` per feature. The share is null for an empty table."""
    counts = null_counts(df, feature_columns(df))
    return counts.selectExpr(
        COLUMN_NAME, "n_null", "try_divide(n_null, n_rows) AS null_share"
    )


def is_within_null_limit(max_null_share: float) -> Column:
    """Return a predicate on ``compute_null_shares`` rows: share is null or at most the limit."""
    return coalesce(col("null_share") <= max_null_share, lit(True))


def compute_cardinalities(df: DataFrame, max_levels: int = MAX_LEVELS) -> DataFrame:
    """Return ``n_levels`` (including null) and a ``kept`` flag for each string feature.

    ``kept`` is false if the feature is constant or has more than ``max_levels`` levels.
    """
    levels_df = count_distinct_levels(df, categorical_columns(df))
    return levels_df.withColumn("kept", _has_valid_cardinality(max_levels))


def count_train_test_nulls(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Return ``null_counts`` per feature, split into labelled (``_train``) and unlabelled cases."""
    flagged_df = df.withColumn("_train", expr(is_labelled(quote(label))))
    return null_counts(flagged_df, feature_columns(df), by=["_train"])


def detect_coverage_shift(
    df: DataFrame, label: str = TARGET, known_nulls: DataFrame | None = None
) -> DataFrame:
    """Return each feature's non-null counts in train (labelled) and test, and three drop flags.

    ``drop_empty``: all test values are null. ``drop_count``: the non-null count in test is under
    half that of train. ``drop_rate``: the non-null rate in test is under half that of train.
    Pass the output of ``count_train_test_nulls`` as ``known_nulls`` to avoid scanning ``df``.
    """
    columns = feature_columns(df)
    if known_nulls is None:
        counts = count_train_test_nulls(df, label)
    else:
        counts = _filter_by_column_names(known_nulls, columns)
    placeholder_rows = ((True, name, 0, 0) for name in columns)
    totals_df = (
        counts.union(
            create_local_dataframe(
                df.sparkSession, placeholder_rows, counts.schema.toDDL()
            )
        )
        .groupBy(COLUMN_NAME)
        .agg(
            expr("sum(IF(_train, n_rows, 0)) AS n_train"),
            expr("sum(IF(_train, 0, n_rows)) AS n_test"),
            expr("sum(IF(_train, n_rows - n_null, 0)) AS n_train_filled"),
            expr("sum(IF(_train, 0, n_rows - n_null)) AS n_test_filled"),
        )
    )
    has_low_test_coverage = (
        "try_divide(n_test_filled, n_test) < try_divide(n_train_filled, n_train) / 2"
    )
    return totals_df.selectExpr(
        COLUMN_NAME,
        "n_train_filled",
        "n_test_filled",
        f"n_test > {MIN_TEST_CASES} AND n_test_filled = 0 AS drop_empty",
        "2 * n_test_filled < n_train_filled AS drop_count",
        f"coalesce({has_low_test_coverage}, false) AS drop_rate",
    )


def check_feature_quality(
    df: DataFrame,
    max_null_share: float,
    max_levels: int = MAX_LEVELS,
    known_nulls: DataFrame | None = None,
) -> DataFrame:
    """Return each feature's type, nulls and cardinality, and ``kept`` if it passes both checks.

    Each column is scanned once, without exploding rows. String values are counted per Arrow batch.
    Other columns only need ``null_counts``, which are taken from ``known_nulls`` if provided.
    """
    string_cols = categorical_columns(df)
    columns = [
        *string_cols,
        *(name for name in feature_columns(df) if name not in string_cols),
    ]
    types = array(
        (text(df.schema[name].dataType.simpleString()) for name in columns), "STRING"
    )
    schema = f"{COLUMN_INDEX} int, value binary, n bigint"
    count_rows = []
    other_cols = columns[len(string_cols) :]
    nulls_df = (
        null_counts(df, other_cols)
        if known_nulls is None
        else _filter_by_column_names(known_nulls, other_cols)
    )
    for name, n_rows, n_null in nulls_df.select(
        COLUMN_NAME, "n_rows", "n_null"
    ).collect():
        count_by_value = {None: n_null, b"": n_rows - n_null}
        count_rows += [
            (columns.index(name), value, n) for value, n in count_by_value.items() if n
        ]
    value_counts_df = create_local_dataframe(df.sparkSession, count_rows, schema)
    if string_cols:
        level_counts_df = df.selectExpr(*quote_identifiers(string_cols)).mapInArrow(
            kernels.value_counts, schema
        )
        value_counts_df = value_counts_df.union(level_counts_df)
    counts = (
        value_counts_df.groupBy(COLUMN_INDEX, "value")
        .agg(expr("sum(n) AS n"))
        .groupBy(COLUMN_INDEX)
        .agg(
            expr(f"{types}[{COLUMN_INDEX}] AS data_type"),
            expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            expr("sum(IF(value IS NULL, n, 0)) / sum(n) AS null_share"),
            expr("count(*) AS n_levels"),
        )
        .withColumn("n_levels", expr("IF(data_type = 'string', n_levels, NULL)"))
    )
    passes_checks = is_within_null_limit(max_null_share) & _has_valid_cardinality(
        max_levels
    )
    return (
        reindex_by_columns(counts, columns)
        .fillna(0, ["n_null"])
        .withColumn("kept", passes_checks)
    )


def check_feature_coverage(
    df: DataFrame, rule: str, known_nulls: DataFrame | None = None
) -> DataFrame:
    """Return each feature's non-null counts and ``kept`` flag under one of ``COVERAGE_RULES``."""
    if rule not in COVERAGE_RULES:
        raise ValueError(
            f"unknown coverage rule {rule!r}; choose from {COVERAGE_RULES}"
        )
    kept_sql = f"NOT drop_{rule} AS kept"
    shift_df = detect_coverage_shift(df, known_nulls=known_nulls)
    return shift_df.selectExpr(COLUMN_NAME, "n_train_filled", "n_test_filled", kept_sql)


def drop_rejected_features(df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Drop the features whose ``kept`` flag is false in ``report_df`` (one row per column)."""
    rejected_rows = report_df.filter("NOT kept").select(COLUMN_NAME).collect()
    return select_features(df, drop=[name for (name,) in rejected_rows])


def _filter_by_column_names(counts: DataFrame, columns: list[str]) -> DataFrame:
    return counts.filter(
        f"array_contains({array(map(text, columns), 'STRING')}, {COLUMN_NAME})"
    )


def _has_valid_cardinality(max_levels: int) -> Column:
    return expr(f"n_levels IS NULL OR (n_levels != 1 AND n_levels <= {max_levels})")
