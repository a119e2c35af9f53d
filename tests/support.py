"""Helpers for comparing results against SQL and brute-force reference implementations."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.workspace import Workspace

TOLERANCE = {"rtol": 1e-7, "atol": 1e-9}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sorted(actual)
    expected = _sorted(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, **TOLERANCE, err_msg=name)
        else:
            assert left.equals(right), name


def _sorted(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_by_key(df: DataFrame, key: str = "case_id") -> dict:
    """Collect a small DataFrame into a dict of rows indexed by ``key``, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute AUC by brute force over all positive (defaulted) and negative (repaid) pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, np.newaxis] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def read_report(workspace: Workspace, name: str) -> pd.DataFrame:
    """Read the current version of a CSV output, preserving file and row order."""
    files = sorted(Path(workspace.current(name)).glob("*.csv"))
    return pd.concat(map(pd.read_csv, files), ignore_index=True)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries, writes and checkpoints run in the block.

    The yielded list is only populated once the block exits.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_id = get_last_execution_id() + 1
    yield plans
    entries = (store.execution(i) for i in range(first_id, get_last_execution_id() + 1))
    plans += [
        entry.get().physicalPlanDescription() for entry in entries if entry.isDefined()
    ]


def n_scans(executed_plan: str) -> int:
    """Count the Parquet scans in the final plan of a query captured by ``executed_plans``."""
    return (
        executed_plan.split("\n\n")[0]
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
    )


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
