"""Jobs that derive features for every base case."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import CASE_ID, date_columns
from riskloom.distributed.actions import run_concurrently
from riskloom.operators.cases import join_features, labelled, filter_unlabelled
from riskloom.operators.derive import (
    CALENDAR_FEATURES,
    Ratio,
    add_calendar_features,
    add_ratio_features,
    dates_to_days,
)
from riskloom.operators.feature_table import FEATURE, melt_features
from riskloom.operators.reshape import COLUMN_NAME
from riskloom.operators.rollup import Aggregate, roll_up
from riskloom.operators.unions import align_to_train
from riskloom.plans.features.store import (
    STANDARD_FEATURE_SETTINGS,
    SUBMISSION_FEATURE_SETTINGS,
    FeatureSettings,
    FeatureStore,
)
from riskloom.plans.inputs import load_cases_with_static_columns
from riskloom.sources.catalog import APPLICATIONS, PERSONS, Catalog
from riskloom.sources.workspace import Workspace

_INCOME = Aggregate("max", "mainoccupationinc_437a")
_CHILDREN = Aggregate("max", "childnum_21l")
_EMPLOYED_FROM = Aggregate("max", "empl_employedfrom_271d")

RECENT_QUERIES_RATIO = Ratio("ratio_queries_30", "days30_165l", "days360_512l")
CREDIT_TERM_RATIO = Ratio("credit_term", "annuity_780a", "credamount_770a")

# Recent credit bureau queries as a share of the past year's, followed by affordability ratios.
STANDARD_RATIOS = (
    RECENT_QUERIES_RATIO,
    Ratio("ratio_queries_90", "days90_310l", "days360_512l"),
    Ratio("ratio_queries_120", "days120_123l", "days360_512l"),
    Ratio("ratio_queries_180", "days180_256l", "days360_512l"),
    Ratio("credit_income_percent", "credamount_770a", _INCOME.name),
    Ratio("annuity_income_percent", "annuity_780a", _INCOME.name),
    Ratio("credit_annuity_percent", "credamount_770a", "annuity_780a"),
    CREDIT_TERM_RATIO,
    Ratio("children_cnt_income_percent", _INCOME.name, _CHILDREN.name),
    Ratio(
        "annuity_length_employed_percent", CREDIT_TERM_RATIO.name, _EMPLOYED_FROM.name
    ),
)


def days_from_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert static dates to days since the decision date, and add its month and weekday."""
    cases = load_cases_with_static_columns(Catalog(spark, data_dir))
    features = add_calendar_features(dates_to_days(cases))
    return features.select(CASE_ID, *CALENDAR_FEATURES, *date_columns(cases))


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's query, credit and income ratios. Non-finite ratios become null."""
    catalog = Catalog(spark, data_dir)
    operand_tables = {
        APPLICATIONS: roll_up(catalog.typed(APPLICATIONS), [_INCOME, _CHILDREN]),
        PERSONS: roll_up(catalog.typed(PERSONS), [_EMPLOYED_FROM]),
    }
    cases = dates_to_days(
        join_features(load_cases_with_static_columns(catalog), operand_tables)
    )
    ratio_names = [ratio.name for ratio in STANDARD_RATIOS]
    return add_ratio_features(cases, STANDARD_RATIOS).select(CASE_ID, *ratio_names)


def build_features_by_spec(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: FeatureSettings = STANDARD_FEATURE_SETTINGS,
) -> DataFrame:
    """Build the wide table ``spec_features`` from the feature spec's aggregates and ratios.

    Reruns load the saved features. ``feature_profile`` reports each feature's type and null rate.
    Returns one row per case and non-null feature.
    """
    store = FeatureStore(spark, data_dir, work_dir, settings)
    features, _ = run_concurrently(
        spark,
        partial(store.workspace.save, "spec_features", store.spec_features),
        partial(
            store.workspace.save_report,
            "feature_profile",
            store.spec_profile,
            [COLUMN_NAME],
        ),
    )
    return melt_features(features)


def build_features_by_suffix(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: FeatureSettings = STANDARD_FEATURE_SETTINGS,
) -> DataFrame:
    """Build the wide tables ``suffix_train`` and ``suffix_test`` from column name suffixes.

    Returns one row per case, labelled or not, and non-null feature.
    """
    store = FeatureStore(spark, data_dir, work_dir, settings)
    _save_train_and_test(store.workspace, "suffix", store.suffix_features)
    return melt_features(store.suffix_features)


def build_submission_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: FeatureSettings = SUBMISSION_FEATURE_SETTINGS,
) -> DataFrame:
    """Build ``submission_train`` and ``submission_test`` from the suffix features of all raw tables.

    Features that are null for every test case are dropped so that models cannot depend on them;
    ``feature_coverage`` reports which. Returns one row per case and non-null feature.
    """
    store = FeatureStore(spark, data_dir, work_dir, settings)
    _save_train_and_test(store.workspace, "submission", store.suffix_features)
    return melt_features(store.suffix_features)


def prune_suffix_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: FeatureSettings = STANDARD_FEATURE_SETTINGS,
) -> DataFrame:
    """Write ``pruned_train`` and ``pruned_test``, keeping one suffix feature per correlated group.

    Returns one row per numeric feature with its group's leader and whether it was kept.
    """
    store = FeatureStore(spark, data_dir, work_dir, settings)
    _save_train_and_test(store.workspace, "pruned", store.pruned_suffix_features)
    return store.suffix_redundancy.withColumnRenamed(COLUMN_NAME, FEATURE).drop(
        "n_distinct"
    )


def _save_train_and_test(
    workspace: Workspace, prefix: str, features: DataFrame
) -> None:
    train = labelled(features)
    run_concurrently(
        workspace.spark,
        partial(workspace.save, f"{prefix}_train", train),
        partial(
            workspace.save,
            f"{prefix}_test",
            align_to_train(filter_unlabelled(features), train),
        ),
    )
