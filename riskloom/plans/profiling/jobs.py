"""Jobs that profile raw tables and validate inputs. NaN and infinities are treated as missing."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, desc

from riskloom.columns import (
    CASE_ID,
    PREDS,
    categorical_columns,
    feature_columns,
    numeric_columns,
)
from riskloom.distributed.actions import create_local_dataframe, materialize
from riskloom.distributed.skew import skew_safe_one_to_many_join
from riskloom.operators.cases import join_features, labelled
from riskloom.operators.casting import nullify_non_finite
from riskloom.operators.correlation import correlate_with
from riskloom.operators.derive import CALENDAR_FEATURES
from riskloom.operators.feature_table import FEATURE, get_feature_weights
from riskloom.operators.profile import (
    audit_names,
    check_model_input,
    describe_counts,
    estimate_distinct,
    estimate_quartiles,
    null_profile,
    number_counts,
    value_counts,
)
from riskloom.operators.reshape import COLUMN_NAME
from riskloom.operators.scores import scores_of
from riskloom.operators.unions import TABLE_NAME, build_report_per_table
from riskloom.plans.inputs import load_cases_with_static_columns
from riskloom.plans.settings import MAIN_SCORER
from riskloom.sources.catalog import (
    BASE,
    CORE_TABLES,
    FEATURE_LIST,
    FEATURE_SPEC,
    SCORES,
    STATIC,
    Catalog,
)
from riskloom.sources.workspace import Workspace

log = logging.getLogger(__name__)


def profile_nulls(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Report the shape, stored types and missing values of every raw table."""
    catalog = Catalog(spark, data_dir, tables)
    return _profile_tables(catalog, [BASE, *catalog.source_names], null_profile)


def profile_numeric_ranges(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Compute summary statistics and exact quartiles of every numeric static and history column."""
    catalog = Catalog(spark, data_dir, tables)
    counts_df = _profile_tables(catalog, catalog.source_names, number_counts)
    return describe_counts(counts_df, [TABLE_NAME, COLUMN_NAME])


def approx_numeric_quartiles(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Estimate the quartiles of every numeric history column in one pass, for quick exploration."""
    catalog = Catalog(spark, data_dir, tables)
    return _profile_tables(catalog, catalog.history_names, estimate_quartiles)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Estimate the number of distinct raw values in every history column in one pass."""
    catalog = Catalog(spark, data_dir, tables)
    return _profile_tables(catalog, catalog.history_names, estimate_distinct)


def category_value_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = CORE_TABLES
) -> DataFrame:
    """Count the occurrences of each exact value in every categorical column, including null."""
    catalog = Catalog(spark, data_dir, tables)

    def count_categories(name: str) -> DataFrame:
        df = catalog.typed(name)
        return value_counts(df, categorical_columns(df))

    return build_report_per_table(spark, catalog.source_names, count_categories)


def validate_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the base table, joined to the raw static table, as training input.

    Returns one row of counts and ``is_valid``. A failed check logs a warning but does not raise.
    """
    catalog = Catalog(spark, data_dir)
    # Bypass the catalog, which would reject a base table that is missing a reserved column.
    cases_df = spark.read.parquet(catalog.path(BASE))
    if CASE_ID in cases_df.columns:
        cases_df = skew_safe_one_to_many_join(cases_df, catalog.raw(STATIC), [CASE_ID])
    report_df = materialize(check_model_input(cases_df))
    checks = report_df.first()
    if not checks.is_valid:
        log.warning("the model input is not fit for training: %s", checks.asDict())
    return report_df


def audit_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feature list against available features for duplicate, unknown and omitted names."""
    catalog = Catalog(spark, data_dir)
    static_dfs = catalog.all_raw(catalog.static_names).values()
    columns = [
        *CALENDAR_FEATURES,
        *(name for df in static_dfs for name in feature_columns(df)),
    ]
    spec_features_df = catalog.raw(FEATURE_SPEC).select(FEATURE)
    available_df = spec_features_df.union(
        create_local_dataframe(spark, zip(columns), f"{FEATURE} string")
    )
    return audit_names(catalog.raw(FEATURE_LIST), available_df)


def feature_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scorer: str = MAIN_SCORER,
) -> DataFrame:
    """Report each numeric static column's weight, correlation with a score and non-null rate.

    Uses the labelled cases. Only the saved ``feature_report`` is rounded, for readability.
    """
    catalog = Catalog(spark, data_dir)
    cases_df = labelled(load_cases_with_static_columns(catalog))
    scored_df = join_features(
        cases_df, {scorer: scores_of(catalog.typed(SCORES), scorer)}
    )
    report_df = materialize(
        correlate_with(scored_df, numeric_columns(cases_df), PREDS)
        .withColumnRenamed(COLUMN_NAME, FEATURE)
        .join(get_feature_weights(catalog.raw(FEATURE_LIST), "weight"), FEATURE, "left")
        .select(FEATURE, "weight", "correlation", "filled_share")
    )
    decimal_places = {"weight": 0, "correlation": 3, "filled_share": 3}
    rounded_df = report_df.withColumns(
        {name: bround(name, digits) for name, digits in decimal_places.items()}
    )
    Workspace(spark, work_dir).save_report(
        "feature_report", rounded_df, [desc("weight"), FEATURE]
    )
    return report_df


def _profile_tables(
    catalog: Catalog,
    table_names: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return build_report_per_table(
        catalog.spark,
        table_names,
        lambda name: profile_fn(nullify_non_finite(catalog.raw(name))),
    )
