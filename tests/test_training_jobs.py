"""End-to-end tests for the training jobs, from raw tables to output files."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from riskloom.models.learners import BoostedTrees
from riskloom.plans.features.store import FeatureStore
from riskloom.plans.folds.jobs import week_grouped_folds
from riskloom.plans.scoring.jobs import blend_scores
from riskloom.sources.catalog import CORE_TABLES
from riskloom.sources.workspace import Workspace
from tests.support import pairwise_auc, read_report


@pytest.fixture(scope="module")
def base(awkward_dir) -> pd.DataFrame:
    cases = (
        pd.read_parquet(f"{awkward_dir}/case_base.parquet")
        .set_index("case_id")
        .sort_index()
    )
    return cases.assign(labelled=cases.target.isin([0, 1]))


@pytest.fixture(scope="module")
def later_dir(awkward_dir, base, tmp_path_factory) -> str:
    """Build an inference dataset from every second unlabelled case.

    Column order is reversed and the analyst-maintained tables are omitted.
    """
    data_dir = tmp_path_factory.mktemp("later")
    case_ids = base.index[~base.labelled][::2].tolist()
    for table_name in ("case_base", "score_template", *CORE_TABLES):
        subset = pq.read_table(
            f"{awkward_dir}/{table_name}.parquet", filters=[("case_id", "in", case_ids)]
        )
        pq.write_table(
            subset.select(subset.column_names[::-1]), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def assert_scored_alike_later(spark, later_dir, awkward_work_dir, base, workspace):
    """Return a helper asserting that saved models reproduce training-run scores on ``later_dir``."""

    def assert_scores_match(job, scores: pd.DataFrame) -> pd.DataFrame:
        predictions = job(spark, later_dir, awkward_work_dir, workspace.root).toPandas()
        predictions = predictions.set_index("case_id").sort_index()
        pd.testing.assert_series_equal(
            predictions.score, scores.score[~base.labelled][::2], rtol=1e-9
        )
        saved_scores = read_report(workspace, "score_file").set_index("case_id").score
        pd.testing.assert_series_equal(
            saved_scores, predictions.score[saved_scores.index]
        )
        return predictions

    return assert_scores_match


@pytest.fixture
def outputs(spark, awkward_work_dir) -> Workspace:
    return Workspace(spark, awkward_work_dir)


@pytest.fixture
def run(spark, awkward_dir, awkward_work_dir):
    def run_job(job, **options) -> pd.DataFrame:
        return (
            job(spark, awkward_dir, awkward_work_dir, **options).toArrow().to_pandas()
        )

    return run_job


@pytest.fixture
def scores_of(run, base, outputs, awkward_dir):
    """Return a helper that runs a job and applies the checks shared by jobs that score all cases."""

    def run_and_validate(job, **options) -> pd.DataFrame:
        scores = run(job, **options).set_index("case_id").sort_index()
        pd.testing.assert_frame_equal(
            scores[["week_num", "target"]], base[["week_num", "target"]]
        )
        assert scores.score.between(0, 1).all() and 0.7 < auc(scores) < 0.97

        template_ids = pd.read_parquet(
            f"{awkward_dir}/score_template.parquet"
        ).case_id.sort_values()
        expected = scores.score[~base.labelled].reindex(template_ids).reset_index()
        pd.testing.assert_frame_equal(read_report(outputs, "score_file"), expected)
        return scores

    return run_and_validate


def limit_boosting_rounds(learner):
    """Limit a boosted learner to five rounds. ``test_boosted_trees`` covers a full training run."""
    return (
        replace(learner, max_rounds=5) if isinstance(learner, BoostedTrees) else learner
    )


def auc(scores: pd.DataFrame, column: str = "score") -> float:
    return pairwise_auc(scores.target, scores[column])


def assert_fold_average(scores: pd.DataFrame, base: pd.DataFrame, n_folds: int) -> None:
    labelled = scores[base.labelled]
    unlabelled = scores[~base.labelled]
    assert (
        set(labelled.fold) == set(range(n_folds)) and labelled.fold_scores.isna().all()
    )
    fold_scores = np.stack(unlabelled.fold_scores)
    assert unlabelled.fold.isna().all() and fold_scores.shape[1] == n_folds
    np.testing.assert_allclose(fold_scores.mean(axis=1), unlabelled.score)


def assert_stratified(scores: pd.DataFrame) -> None:
    class_counts = pd.crosstab(scores.fold, scores.target)
    assert (class_counts.max() - class_counts.min()).max() <= 1


def test_restarted_jobs_reuse_saved_feature_tables(spark, awkward_dir, outputs):
    for _ in range(2):
        store = FeatureStore(spark, awkward_dir, outputs.root)
        assert store.components.count() == store.pruned_suffix_features.count()
    for table_name in (
        "spec/candidates",
        "suffix/candidates",
        "suffix/redundancy",
        "components",
    ):
        assert outputs.names_in(table_name) == ["v000001"]
