"""Jobs that select features by null rate, cardinality, correlation and predictive power."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskloom.columns import (
    CASE_ID,
    WEEK,
    categorical_columns,
    numeric_or_boolean_columns,
    numeric_columns,
)
from riskloom.distributed.actions import create_local_dataframe, materialize
from riskloom.operators.anova import compute_anova_f, compute_chunked_anova
from riskloom.operators.cases import labelled
from riskloom.operators.correlation import (
    REDUNDANCY_SCHEMA,
    STRONG_CORRELATION,
    correlate_pairs,
    find_redundant,
    group_correlated,
)
from riskloom.operators.feature_table import (
    FEATURE,
    assemble_features,
    melt_features,
    get_top_features,
)
from riskloom.operators.pruning import (
    LOOSE_NULL_SHARE,
    MAX_LEVELS,
    STRICT_NULL_SHARE,
    compute_cardinalities,
    detect_coverage_shift,
    drop_rejected_features,
    is_within_null_limit,
    compute_null_shares,
)
from riskloom.operators.reshape import COLUMN_NAME, select_features
from riskloom.operators.scaling import fill_mean, fill_zero
from riskloom.operators.unions import build_report_per_table
from riskloom.plans.features.store import FeatureStore
from riskloom.plans.inputs import load_cases_with_static_columns
from riskloom.plans.settings import N_TOP_FEATURES
from riskloom.sources.catalog import BASE, FEATURE_LIST, STATIC, Catalog
from riskloom.sources.workspace import Workspace

N_CHUNKS = 5


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check each static column's null rate over all base cases against loose and strict thresholds.

    Drops the columns that exceed the loose threshold and saves the result as ``dense_columns``.
    """
    cases_df = load_cases_with_static_columns(Catalog(spark, data_dir))
    thresholds = {"kept_at_95": LOOSE_NULL_SHARE, "kept_at_70": STRICT_NULL_SHARE}
    checks = {
        name: is_within_null_limit(threshold) for name, threshold in thresholds.items()
    }
    report_df = materialize(compute_null_shares(cases_df).withColumns(checks))
    dense_df = drop_rejected_features(
        cases_df, report_df.withColumnRenamed("kept_at_95", "kept")
    )
    Workspace(spark, work_dir).save("dense_columns", dense_df)
    return report_df


def drop_by_cardinality(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Find constant and high-cardinality categorical columns, counting null as a distinct value.

    Saves each static table without those columns as ``usable_categories/<table>``.
    """
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, work_dir)

    def prune_table(name: str) -> DataFrame:
        report_df = materialize(compute_cardinalities(catalog.typed(name), max_levels))
        if name in catalog.static_names:
            workspace.save(
                f"usable_categories/{name}",
                drop_rejected_features(catalog.raw(name), report_df),
            )
        return report_df

    return build_report_per_table(spark, catalog.source_names, prune_table)


def drop_coverage_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find static columns that are populated in the training set but sparse in the scoring set."""
    return detect_coverage_shift(
        load_cases_with_static_columns(Catalog(spark, data_dir))
    )


def select_top_static_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_names: int = N_TOP_FEATURES,
) -> DataFrame:
    """Select the static columns among the top-weighted listed features and save ``top_columns``.

    Dates become days since the decision. Returns one row per base case and non-null selected feature.
    """
    catalog = Catalog(spark, data_dir)
    static_dfs = {name: catalog.static(name) for name in catalog.static_names}
    top_features = get_top_features(catalog.raw(FEATURE_LIST), "weight", n_names)
    features_df = select_features(
        assemble_features(catalog.typed(BASE), static_dfs), top_features
    )
    return melt_features(Workspace(spark, work_dir).save("top_columns", features_df))


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of numeric static columns over the base cases where both are non-null."""
    cases_df = load_cases_with_static_columns(Catalog(spark, data_dir))
    return correlate_pairs(cases_df, [numeric_columns(cases_df)])


def correlation_groups(
    spark: SparkSession, data_dir: str, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Group correlated numeric static columns, with one leader column per group."""
    cases_df = load_cases_with_static_columns(Catalog(spark, data_dir))
    groups = group_correlated(cases_df, [numeric_columns(cases_df)], threshold)
    rows = (
        (name, group[0], group_no)
        for group_no, group in enumerate(groups)
        for name in group
    )
    return create_local_dataframe(
        spark, rows, f"{COLUMN_NAME} string, leader string, group_no int"
    )


def prune_correlated_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Keep one static column per group of correlated columns with equal null counts in training.

    Saves the static table without the redundant columns as ``uncorrelated_static``.
    """
    catalog = Catalog(spark, data_dir)
    static_df = materialize(catalog.static(STATIC))
    train_df = static_df.join(labelled(catalog.raw(BASE)), CASE_ID, "left_semi")
    results = find_redundant(train_df, numeric_columns(static_df), threshold)
    redundant_columns = [result.column_name for result in results if not result.kept]
    Workspace(spark, work_dir).save(
        "uncorrelated_static", select_features(static_df, drop=redundant_columns)
    )
    return create_local_dataframe(spark, results, REDUNDANCY_SCHEMA)


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ANOVA F-score of each zero-imputed numeric static column against the label."""
    cases_df = load_cases_with_static_columns(Catalog(spark, data_dir))
    columns = numeric_columns(cases_df)
    return compute_anova_f(fill_zero(cases_df, columns), columns)


def rank_features_by_chunked_anova(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    n_chunks: int = N_CHUNKS,
) -> DataFrame:
    """Rank the mean-imputed, one-hot encoded spec features by their F-scores across chunks.

    The week is also scored, as a baseline for drift. Saves the sorted report as ``anova_ranking``.
    """
    store = FeatureStore(spark, data_dir, work_dir)
    features_df = fill_mean(store.spec_features)
    numeric_features = [WEEK, *numeric_or_boolean_columns(features_df)]
    ranking_df = materialize(
        compute_chunked_anova(
            features_df, numeric_features, categorical_columns(features_df), n_chunks
        )
    )
    store.workspace.save_report(
        "anova_ranking", ranking_df, [desc("total_score"), FEATURE]
    )
    return ranking_df
