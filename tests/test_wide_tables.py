"""Tests that wide tables are processed column-wise, without unpivoting to one row per value."""

import re

from riskloom.operators import pruning
from riskloom.operators.cases import join_features, labelled
from riskloom.operators.pruning import check_feature_coverage, check_feature_quality
from riskloom.operators.rollup import Aggregate, roll_up
from riskloom.plans.features.store import SUBMISSION_FEATURE_SETTINGS, FeatureStore
from tests.support import collect_by_key, physical_plan


def test_feature_quality_check_aggregates_across_batches_without_unpivoting(spark):
    cases_df = spark.range(0, 30_000, 1, 2).selectExpr(
        "id AS case_id",
        "IF(id < 3000, id, NULL) AS rare",
        "IF(id % 3 = 0, NULL, string(id DIV 10000)) AS kind",
        "string(id) AS name",
    )
    profile_df = check_feature_quality(cases_df, max_null_share=0.7)
    actual = collect_by_key(
        profile_df.select("column_name", "n_null", "n_levels", "kept"), "column_name"
    )
    assert {name: row[1:] for name, row in actual.items()} == {
        "rare": (27_000, None, False),
        "kind": (10_000, 4, True),
        "name": (0, 30_000, False),
    }
    assert "Generate" not in physical_plan(profile_df)


def test_feature_quality_check_avoids_python_workers_for_numeric_columns(spark):
    cases_df = spark.range(10).selectExpr("IF(id < 2, id, NULL) AS rare", "id AS full")
    profile_df = check_feature_quality(cases_df, max_null_share=0.7)
    actual = sorted(
        profile_df.select("column_name", "data_type", "n_null", "kept").collect()
    )
    assert actual == [("full", "bigint", 0, True), ("rare", "bigint", 8, False)]
    assert "MapInArrow" not in physical_plan(profile_df)


def test_null_counts_are_computed_once_for_profile_and_coverage(
    spark, tmp_path, monkeypatch
):
    cases_df = spark.range(60).withColumnRenamed("id", "case_id")
    cases_df.selectExpr(
        "case_id",
        "0L AS week_num",
        "IF(case_id < 40, case_id % 2, NULL) AS target",
        "'2020-01-06' AS date_decision",
    ).write.parquet(f"{tmp_path}/data/case_base.parquet")
    cases_df.selectExpr(
        "case_id",
        "IF(case_id < 30, case_id, NULL) AS dried_1a",
        "IF(case_id > 35, case_id, NULL) AS new_2a",
        "IF(case_id % 4 = 0, NULL, case_id) AS steady_3a",
    ).write.parquet(f"{tmp_path}/data/static_0.parquet")
    original_null_counts = pruning.null_counts
    calls = []
    monkeypatch.setattr(
        pruning,
        "null_counts",
        lambda *a, **k: calls.append(a) or original_null_counts(*a, **k),
    )
    store = FeatureStore(
        spark, f"{tmp_path}/data", f"{tmp_path}/work", SUBMISSION_FEATURE_SETTINGS
    )
    assert [name for name in store.suffix_features.columns if name.endswith("a")] == [
        "steady_3a"
    ]
    assert len(calls) == 1

    profile_df = check_feature_quality(
        labelled(store.suffix_candidates), store.settings.suffix_null_share
    )
    assert sorted(store.suffix_profile.collect()) == sorted(profile_df.collect())
    coverage_df = check_feature_coverage(
        store.suffix_candidates.drop("new_2a"), "empty"
    )
    saved_coverage_df = store.workspace.load("full_suffix/coverage")
    assert sorted(saved_coverage_df.collect()) == sorted(coverage_df.collect())


def test_wide_join_finalizes_rollups_before_joining_without_extra_shuffle(
    spark, as_if_large
):
    history_df = spark.range(0, 8, 1, 2).selectExpr(
        "id % 4 AS case_id", "string(id) AS kind"
    )
    rollup_df = roll_up(
        history_df, [Aggregate("max", "kind", f"x{i}") for i in range(101)]
    )
    joined_df = join_features(
        spark.range(2, 6, 1, 2).toDF("case_id"), {"history": rollup_df}
    )
    plan = physical_plan(joined_df)
    assert plan.count("Exchange") == 2
    assert re.search(r"Sort \[.*\n(.*Project.*\n)?.*Generate", plan)
    assert {
        case_id: set(row[1:]) for case_id, row in collect_by_key(joined_df).items()
    } == {
        2: {"6"},
        3: {"7"},
        4: {None},
        5: {None},
    }
