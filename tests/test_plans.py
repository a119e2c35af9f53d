"""Tests for column pruning, predicate pushdown and shuffles in the most expensive jobs' plans."""

import re

import pytest

from riskloom.plans.evaluation.jobs import (
    arrears_score_stability,
    gini_stability,
    roc_curve,
)
from riskloom.plans.features.jobs import ratio_features
from riskloom.plans.folds.jobs import holdout_by_position
from riskloom.plans.history.jobs import join_history_counts, rollup_bureau_payments
from riskloom.plans.scoring.jobs import blend_scores
from riskloom.sources import catalog
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_scanned_columns(plan: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return set(re.findall(r"(\w+)#", ",".join(scans)))


def test_rollup_shuffles_only_partial_aggregates(spark, tiny_dir):
    plan = physical_plan(rollup_bureau_payments(spark, tiny_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan.split("Exchange")[1]


def test_scan_partition_size_stays_bounded_for_large_history(spark, tmp_path):
    n_files = 8 * spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.files.maxPartitionBytes"
    ids_df = spark.range(0, 10 * n_files, 1, n_files)
    payments_df = ids_df.selectExpr(
        "id AS case_id", "0L AS num_group1", "0L AS num_group2"
    )
    payments_df.write.parquet(f"{tmp_path}/{catalog.PAYMENTS}.parquet")
    original_value = spark.conf.get(conf_key)
    history_df = catalog.Catalog(spark, str(tmp_path)).typed(catalog.PAYMENTS)
    partition_sizes = (
        history_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toPandas()
    )
    assert (
        partition_sizes["count"].sum() == 10 * n_files
        and partition_sizes["count"].max() <= 20
    )
    assert (
        history_df.sparkSession is spark and spark.conf.get(conf_key) == original_value
    )


def test_joins_reuse_rollup_partitioning(spark, tiny_dir):
    plan = physical_plan(join_history_counts(spark, tiny_dir))
    assert plan.count("Exchange") == plan.count("FileScan") == 6


def test_columns_are_pruned_through_joins_and_deduplication(spark, tiny_dir):
    assert get_scanned_columns(
        physical_plan(arrears_score_stability(spark, tiny_dir))
    ) == {*("case_id", "week_num", "target", "pmts_dpd_1073p", "pmts_dpd_303p")}
    assert (
        len(get_scanned_columns(physical_plan(ratio_features(spark, tiny_dir)))) == 12
    )


def test_filters_are_pushed_down_to_file_scans(spark, tiny_dir):
    assert "In(scorer, [alpha,beta,gamma])" in physical_plan(
        blend_scores(spark, tiny_dir)
    )
    assert "In(target, [0,1])" in physical_plan(gini_stability(spark, tiny_dir))


@pytest.mark.parametrize(
    "job", [arrears_score_stability, gini_stability, roc_curve, holdout_by_position]
)
def test_ordered_operations_avoid_single_partition_shuffle(job, spark, tiny_dir):
    assert "SinglePartition" not in physical_plan(job(spark, tiny_dir))
