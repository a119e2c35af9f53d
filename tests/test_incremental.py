"""Deliveries and streams reach the batch result, however they are cut and wherever they stop."""

import re
import shutil
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from riskloom.equivalent_sql import render_equivalent_sql
from riskloom.operators.rollup import build_aggregates_from_spec
from riskloom.plans.history.deliveries import IncrementalRollup
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.workspace import Workspace
from riskloom.streaming import jobs
from tests.awkward_data import write_in_parts
from tests.support import assert_same_table, executed_plans, n_scans, run_sql

HISTORY_SCHEMA = "case_id bigint, num_group1 bigint, pay_1a double"

STREAMED_TABLES = {
    jobs.stream_payment_rollup: "credit_bureau_a_2",
    jobs.stream_case_features: "case_base",
    jobs.stream_blend_scores: "scorecard_scores",
    jobs.stream_weekly_gini: "scorecard_scores",
    jobs.stream_weekly_coverage: "static_cb_0",
}


@contextmanager
def stopping(
    monkeypatch, after_writing: bool, owner: type = KeyedTable, name: str = "upsert"
):
    """Makes the next upsert, or another write, fail either before it writes or just after."""
    write = getattr(owner, name)

    def failing(*arguments):
        if after_writing:
            write(*arguments)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, failing)
        yield


def test_deliveries_merge_once_even_after_a_stop(table, workspace, monkeypatch):
    aggregates = build_aggregates_from_spec({"pay_1a": ["count", "median", "last"]})
    rollup = IncrementalRollup(workspace, "r", aggregates)
    first = table(HISTORY_SCHEMA, [(1, 0, 1.0), (2, 5, 2.0), (2, 5, 2.0)])
    second = table(HISTORY_SCHEMA, [(2, 1, 9.0), (3, 0, None)])
    rollup.merge(first, 1)
    with stopping(monkeypatch, after_writing=False):
        rollup.merge(second, 5)
    for rows, delivery_no in ((second, 5), (second, 5), (first, 1)):
        rollup.merge(rows, delivery_no)
    assert sorted(rollup.read().collect()) == [
        (1, 1, 1.0, 1.0, "unchanged"),
        (2, 3, 2.0, 2.0, "updated"),
        (3, 0, None, None, "inserted"),
    ]
    assert workspace.load("r/rollup/0000000005-changes").count() == 2
    with pytest.raises(ValueError, match="cannot follow"):
        rollup.merge(first, 3)


def test_a_merge_reads_few_runs_and_only_the_ranges_of_its_cases(
    spark, table, workspace
):
    rollup = IncrementalRollup(
        workspace, "r", build_aggregates_from_spec({"pay_1a": ["sum"]})
    )
    for number in range(14):
        with executed_plans(spark) as plans:
            rollup.merge(
                table(HISTORY_SCHEMA, [(number % 3, number, float(number))]), number
            )
        assert max(map(n_scans, plans)) <= 2
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(case_id,1\)", plans[-1])
    sizes = [workspace.load(f"r/runs/{run:010d}").count() for run in (8, 12, 14)]
    assert sizes == [8, 4, 2]
    totals = {row.case_id: row.sum_pay_1a for row in rollup.read().collect()}
    assert totals == {case: sum(range(case, 14, 3)) for case in range(3)}


def test_static_tables_are_prepared_once_for_all_micro_batches(spark, awkward_dir):
    with executed_plans(spark) as plans:
        features = jobs.stream_case_features(spark, awkward_dir, files_per_batch=1)
    assert len({path.split("/")[-3] for path in features.inputFiles()}) == 2
    assert sum("static_0.parquet" in plan for plan in plans) == 1


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_a_restarted_stream_loses_and_recounts_nothing(
    job, spark, awkward_dir, tmp_path, workspace, monkeypatch
):
    streamed = f"{STREAMED_TABLES[job]}.parquet"
    data_dir = tmp_path / "data"
    shutil.copytree(awkward_dir, data_dir, ignore=shutil.ignore_patterns(streamed))
    rows = pq.read_table(f"{awkward_dir}/{streamed}")
    # Neighbouring rows go to different runs, so copies of a row arrive far apart.
    early, late = (rows.take(list(range(start, len(rows), 2))) for start in (0, 1))

    def run():
        return job(spark, str(data_dir), workspace.root, files_per_batch=1)

    (data_dir / streamed).mkdir()
    assert run().isEmpty()
    write_in_parts(early, data_dir / streamed, 1, "early")
    run()
    write_in_parts(late, data_dir / streamed, 2, "late")
    sink = (Workspace, "save") if job is jobs.stream_case_features else ()
    with stopping(monkeypatch, True, *sink):
        run()
    assert_same_table(
        run().toArrow(), run_sql(render_equivalent_sql(job.__name__), awkward_dir)
    )
