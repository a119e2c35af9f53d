"""Expensive feature tables shared across jobs, each built at most once per workspace."""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from riskloom.columns import CASE_ID, date_columns, numeric_or_boolean_columns
from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions.sql import alias, quote
from riskloom.operators.cases import labelled
from riskloom.operators.correlation import (
    REDUNDANCY_SCHEMA,
    STRONG_CORRELATION,
    find_redundant,
)
from riskloom.operators.matrix import MatrixLayout
from riskloom.operators.pca import PrincipalAxes
from riskloom.operators.pruning import (
    LOOSE_NULL_SHARE,
    MAX_LEVELS,
    STRICT_NULL_SHARE,
    drop_rejected_features,
    check_feature_coverage,
    check_feature_quality,
    count_train_test_nulls,
)
from riskloom.operators.reshape import COLUMN_NAME, select_features
from riskloom.operators.unions import build_report_per_table
from riskloom.plans.features import definitions
from riskloom.plans.features.definitions import (
    FILLED,
    FeatureDefinition,
    build_features,
)
from riskloom.sources.catalog import (
    ALL_TABLES,
    BASE,
    CORE_TABLES,
    FEATURE_LIST,
    FEATURE_SPEC,
    Catalog,
)
from riskloom.sources.definitions import read_listed_features
from riskloom.sources.workspace import Workspace

COMPONENTS_TABLE = "components"

_LAYOUT_TABLE = "encoded_feature_names"
_AXES_TABLE = "component_axes"

# Derived features are rounded to this many decimals when counting distinct values.
DISTINCT_DECIMALS = 6


class FeatureSettings(NamedTuple):
    """Source tables and thresholds for feature filtering and pruning.

    ``coverage_rule`` names one of the ``COVERAGE_RULES``, used to drop features that are no longer
    populated for test cases. ``prefix`` namespaces the tables saved under different settings.
    """

    spec_null_share: float = LOOSE_NULL_SHARE
    suffix_null_share: float = STRICT_NULL_SHARE
    max_levels: int = MAX_LEVELS
    correlation: float = STRONG_CORRELATION
    n_components: int = 300
    tables: Sequence[str] = CORE_TABLES
    coverage_rule: str | None = None
    prefix: str = ""


STANDARD_FEATURE_SETTINGS = FeatureSettings()
SUBMISSION_FEATURE_SETTINGS = FeatureSettings(
    tables=ALL_TABLES, coverage_rule="empty", prefix="full_"
)


class FeatureStore:
    """Builds feature tables from a data directory, or reloads them if the inputs are unchanged.

    A feature table has one row per base case, with ``case_id``, ``week_num`` and ``target`` first.
    Dropping columns never rewrites a table: they are just pruned from the Parquet scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        settings: FeatureSettings = STANDARD_FEATURE_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.catalog = Catalog(spark, data_dir, settings.tables)
        self.workspace = Workspace(spark, work_dir)

    @cached_property
    def spec_features(self) -> DataFrame:
        """Static, calendar and spec-defined features that pass quality and coverage checks."""
        valid_features = drop_rejected_features(self.spec_candidates, self.spec_profile)
        return self._covered("spec", valid_features, FEATURE_SPEC)

    @cached_property
    def spec_profile(self) -> DataFrame:
        """Type, nulls, cardinality and ``kept`` flag of each spec feature, over all cases.

        Features with too many nulls, and constant or high-cardinality strings, are rejected. Static
        columns must also pass these checks on the labelled cases of their source table.
        """

        def build() -> DataFrame:
            static_profiles = build_report_per_table(
                self.spark, self.catalog.static_names, self._judge_static
            )
            static_kept_flags = static_profiles.selectExpr(
                COLUMN_NAME, "kept AS kept_in_training"
            )
            return (
                self._judge(self.spec_candidates, self.settings.spec_null_share)
                .join(broadcast(static_kept_flags), COLUMN_NAME, "left")
                .withColumn("kept", F.expr("kept AND kept_in_training IS NOT FALSE"))
                .drop("kept_in_training")
            )

        return self._load_or_build("spec/profile", build, FEATURE_SPEC)

    @cached_property
    def listed_features(self) -> DataFrame:
        """The spec features named in the analysts' feature list."""
        feature_names = read_listed_features(self.catalog.raw(FEATURE_LIST))
        return select_features(self.spec_features, feature_names)

    @cached_property
    def components(self) -> DataFrame:
        """The top principal components of the scaled, one-hot encoded listed features."""

        def build() -> DataFrame:
            layout = MatrixLayout.fit(self.listed_features, scale_numbers=True)
            encoded = layout.transform(self.listed_features, packed=True)
            matrix = self.workspace.save("encoded_features", encoded)
            axes = PrincipalAxes.fit(matrix, self.settings.n_components)
            self.workspace.save_fitted(
                self._name(_LAYOUT_TABLE), layout.to_table(self.spark)
            )
            self.workspace.save_fitted(
                self._name(_AXES_TABLE), axes.to_table(self.spark)
            )
            return axes.transform(matrix, COMPONENTS_TABLE)

        return self._load_or_build(COMPONENTS_TABLE, build, FEATURE_SPEC, FEATURE_LIST)

    @cached_property
    def component_encoding(self) -> tuple[MatrixLayout, PrincipalAxes]:
        """The matrix layout and PCA axes fitted by the latest build of ``components``."""
        layout, axes = (
            self.workspace.load(self._name(name))
            for name in (_LAYOUT_TABLE, _AXES_TABLE)
        )
        return MatrixLayout.from_table(layout), PrincipalAxes.from_table(axes)

    @cached_property
    def suffix_features(self) -> DataFrame:
        """Static, calendar and suffix-inferred features that pass quality and coverage checks."""
        return self._covered(
            "suffix",
            drop_rejected_features(self.suffix_candidates, self.suffix_profile),
        )

    @cached_property
    def suffix_profile(self) -> DataFrame:
        """Type, nulls, cardinality and ``kept`` flag of each suffix feature, over the training set.

        Features with too many nulls, and constant or high-cardinality strings, are rejected.
        """

        def build() -> DataFrame:
            train = labelled(self.suffix_candidates)
            max_null_share = self.settings.suffix_null_share
            null_counts = (
                self._suffix_nulls.filter("_train")
                if self.settings.coverage_rule
                else None
            )
            return check_feature_quality(
                train, max_null_share, self.settings.max_levels, null_counts
            )

        return self._load_or_build("suffix/profile", build)

    @cached_property
    def pruned_suffix_features(self) -> DataFrame:
        """The suffix features pruned to one per correlated group, plus all string columns."""
        return drop_rejected_features(self.suffix_features, self.suffix_redundancy)

    @cached_property
    def suffix_redundancy(self) -> DataFrame:
        """The correlated group and ``kept`` flag of each numeric suffix feature."""

        def build() -> DataFrame:
            train = labelled(self.suffix_features)
            redundancy_rows = find_redundant(
                train,
                numeric_or_boolean_columns(train),
                self.settings.correlation,
                decimals=DISTINCT_DECIMALS,
                known_nulls=self.suffix_profile,
            )
            return create_local_dataframe(
                self.spark, redundancy_rows, REDUNDANCY_SCHEMA
            )

        return self._load_or_build("suffix/redundancy", build)

    @cached_property
    def spec_candidates(self) -> DataFrame:
        """All spec features before filtering, so that the schema does not depend on the data."""
        return self._spec_table.drop(
            *(marker.feature for marker in self._static_markers)
        )

    @cached_property
    def suffix_candidates(self) -> DataFrame:
        """All suffix features before filtering, so that the schema does not depend on the data."""
        return self._load_or_build(
            "suffix/candidates",
            lambda: build_features(self.catalog, self.suffix_definitions),
        )

    @cached_property
    def spec_definitions(self) -> list[FeatureDefinition]:
        """The definition of each spec feature."""
        return definitions.spec_definitions(self.catalog)

    @cached_property
    def suffix_definitions(self) -> list[FeatureDefinition]:
        """The definition of each suffix feature."""
        return definitions.suffix_definitions(self.catalog)

    @cached_property
    def _spec_table(self) -> DataFrame:
        def build() -> DataFrame:
            return build_features(
                self.catalog, [*self.spec_definitions, *self._static_markers]
            )

        return self._load_or_build("spec/candidates", build, FEATURE_SPEC)

    @cached_property
    def _suffix_nulls(self) -> DataFrame:
        """Null counts, computed once and shared by the profile and the coverage check."""
        return self._load_or_build(
            "suffix/nulls", lambda: count_train_test_nulls(self.suffix_candidates)
        )

    @cached_property
    def _static_markers(self) -> list[FeatureDefinition]:
        """Presence indicators for static rows and dates, which the features alone do not capture."""
        return [
            FeatureDefinition(f"_{table}_{column}", FILLED, table, column)
            for table in self.catalog.static_names
            for column in (CASE_ID, *date_columns(self.catalog.typed(table)))
        ]

    def _name(self, name: str) -> str:
        return self.settings.prefix + name

    def _load_or_build(
        self, name: str, build: Callable[[], DataFrame], *extra_inputs: str
    ) -> DataFrame:
        """Load or build a table, fingerprinted on the raw tables, ``extra_inputs`` and settings."""
        inputs = [BASE, *self.catalog.source_names, *extra_inputs]
        fingerprint = self.catalog.fingerprint(inputs, self.settings)
        return self.workspace.load_or_build(self._name(name), fingerprint, build)

    def _covered(
        self, feature_set: str, features: DataFrame, *extra_inputs: str
    ) -> DataFrame:
        """Apply the coverage rule, if configured, and save the ``feature_coverage`` report."""
        rule = self.settings.coverage_rule
        if rule is None:
            return features

        def build() -> DataFrame:
            null_counts = self._suffix_nulls if feature_set == "suffix" else None
            return check_feature_coverage(features, rule, null_counts)

        coverage_report = self._load_or_build(
            f"{feature_set}/coverage", build, *extra_inputs
        )
        self.workspace.save_report("feature_coverage", coverage_report, [COLUMN_NAME])
        return drop_rejected_features(features, coverage_report)

    def _judge_static(self, table: str) -> DataFrame:
        """Run quality checks on a static table's labelled rows, read from the saved features."""
        table_defs = [
            d
            for d in (*self.spec_definitions, *self._static_markers)
            if d.source_table == table
        ]
        feature_exprs = {d.source_column: quote(d.feature) for d in table_defs}
        matched_df = labelled(self._spec_table).filter(
            f"{feature_exprs.pop(CASE_ID)} IS NOT NULL"
        )
        train = matched_df.selectExpr(
            *(alias(expr, column) for column, expr in feature_exprs.items())
        )
        return self._judge(train, self.settings.spec_null_share)

    def _judge(self, features: DataFrame, max_null_share: float) -> DataFrame:
        return check_feature_quality(features, max_null_share, self.settings.max_levels)
