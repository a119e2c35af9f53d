"""Validate each job's stored outputs against the raw tables and the job's verified result.

Jobs with no check here return their stored output directly.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from riskloom.equivalent_sql import render_equivalent_sql
from riskloom.plans.history.jobs import rollup_tax_records
from riskloom.sources.catalog import CORE_TABLES
from riskloom.sources.workspace import Workspace
from tests.support import assert_same_table, read_report, run_sql

RESERVED = ["case_id", "week_num", "target"]


class Run(NamedTuple):
    """The result, input directory and output workspace of a job run."""

    result: pd.DataFrame
    data_dir: str
    workspace: Workspace

    def raw(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.data_dir}/{name}.parquet")

    def stored(self, name: str) -> pa.Table:
        return pq.read_table(self.workspace.current(name))


CHECKS: dict[str, Callable[[Run], None]] = {}


def check(function: Callable[[Run], None]) -> Callable[[Run], None]:
    """Register a check under the name of its job."""
    CHECKS[function.__name__] = function
    return function


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.types == expected.schema.types
    assert_same_table(actual, expected)


def exclude_names(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name not in set(excluded)]


@check
def ingest_raw_tables(run: Run) -> None:
    for name, stats in run.result.groupby("table_name"):
        typed = run.stored(f"typed/{name}")
        assert typed.column_names == run.raw(name).column_names and len(typed) == len(
            run.raw(name)
        )
        assert [typed[column].null_count for column in stats.column_name] == list(
            stats.n_null
        )
    rejected = (
        run.stored("rejected_values").to_pandas().groupby(["table_name", "column_name"])
    )
    counts = run.result.set_index(["table_name", "column_name"]).n_rejected
    assert rejected.size().to_dict() == counts[counts > 0].to_dict()
    tax_rollup = rollup_tax_records(
        run.workspace.spark, run.workspace.path("typed")
    ).toArrow()
    assert_same_table(
        tax_rollup, run_sql(render_equivalent_sql("rollup_tax_records"), run.data_dir)
    )


@check
def restrict_history_to_base(run: Run) -> None:
    for name in CORE_TABLES:
        expected = run.raw(name).join(
            run.raw("case_base"), "case_id", join_type="left semi"
        )
        assert_same_rows(run.stored(f"restricted/{name}"), expected)


@check
def narrow_numeric_types(run: Run) -> None:
    arrow_types = {
        "tinyint": "int8",
        "smallint": "int16",
        "int": "int32",
        "bigint": "int64",
    }
    for name, columns in run.result.groupby("table_name"):
        raw, narrow_types = run.raw(name), dict(
            zip(columns.column_name, columns.narrow_type, strict=True)
        )
        dtypes = (
            arrow_types.get(narrow_types.get(f.name), narrow_types.get(f.name, f.type))
            for f in raw.schema
        )
        schema = pa.schema(zip(raw.column_names, dtypes, strict=True))
        finite = [
            pc.if_else(pc.is_finite(c), c, None) if c.type == "double" else c
            for c in raw
        ]
        expected = pa.table(finite, raw.column_names).cast(schema)
        assert_same_rows(run.stored(f"narrow/{name}"), expected)


@check
def drop_sparse_columns(run: Run) -> None:
    dense = run.stored("dense_columns")
    base = run.raw("case_base")
    assert_same_rows(dense.select(RESERVED), base.select(RESERVED))
    null_counts = {
        name: dense[name].null_count
        for name in exclude_names(dense.column_names, base.column_names)
    }
    assert (
        null_counts
        == run.result.query("kept_at_95").set_index("column_name").n_null.to_dict()
    )


@check
def drop_by_cardinality(run: Run) -> None:
    for name in ("static_0", "static_cb_0"):
        dropped = run.result.query(
            "table_name == @name and not kept"
        ).column_name.tolist()
        assert_same_rows(
            run.stored(f"usable_categories/{name}"), run.raw(name).drop(dropped)
        )


@check
def prune_correlated_columns(run: Run) -> None:
    stored = run.stored("uncorrelated_static")
    raw = run.raw("static_0")
    assert stored.column_names == exclude_names(
        raw.column_names, run.result.query("not kept").column_name
    )
    exact_columns = [
        f.name for f in stored.schema if f.type in (pa.int64(), pa.string(), pa.bool_())
    ]
    assert_same_rows(
        stored.select(exact_columns), raw.group_by(exact_columns).aggregate([])
    )


def assert_wide_matches_long(wide: pa.Table, long_df: pd.DataFrame) -> None:
    """Assert that non-null feature values in ``wide`` match the rows of ``long_df`` one-to-one."""
    wide_df = wide.to_pandas().set_index("case_id").sort_index()
    assert set(exclude_names(wide.column_names, RESERVED)) == set(long_df.feature)
    for name, group in (
        long_df.sort_values("case_id").set_index("case_id").groupby("feature")
    ):
        expected = (
            group.text_value if wide[name].type == pa.string() else group.num_value
        )
        assert wide_df[name].dropna().to_dict() == expected.to_dict(), name


def union_train_and_test(run: Run, name: str) -> pa.Table:
    """Assert that train and test hold the labeled and unlabeled base cases, then union them."""
    train = run.stored(f"{name}_train")
    test = run.stored(f"{name}_test")
    assert (
        test.schema.remove_metadata() == train.drop(["target"]).schema.remove_metadata()
    )
    query = "SELECT case_id, week_num{} FROM case_base WHERE {} coalesce(target IN (0, 1), false)"
    assert_same_rows(
        train.select(range(3)), run_sql(query.format(", target", ""), run.data_dir)
    )
    assert_same_rows(
        test.select(range(2)), run_sql(query.format("", "NOT"), run.data_dir)
    )
    return pa.concat_tables([train, test], promote_options="default")


@check
def build_features_by_spec(run: Run) -> None:
    wide = run.stored("spec_features")
    profile = read_report(run.workspace, "feature_profile")
    assert_same_rows(wide.select(range(3)), run.raw("case_base").select(RESERVED))
    assert_wide_matches_long(wide, run.result)
    selected = profile[profile.kept]
    assert selected.column_name.tolist() == sorted(wide.column_names[3:])
    np.testing.assert_allclose(
        selected.null_share * len(wide),
        [wide[n].null_count for n in selected.column_name],
    )
    assert list(selected.data_type == "string") == [
        wide[n].type == pa.string() for n in selected.column_name
    ]


@check
def build_features_by_suffix(run: Run) -> None:
    assert_wide_matches_long(union_train_and_test(run, "suffix"), run.result)


@check
def build_submission_features(run: Run) -> None:
    assert_wide_matches_long(union_train_and_test(run, "submission"), run.result)
    coverage = read_report(run.workspace, "feature_coverage").set_index("column_name")
    assert coverage.kept.equals(coverage.n_test_filled > 0)
    non_null_counts = (coverage.n_train_filled + coverage.n_test_filled)[coverage.kept]
    assert non_null_counts.to_dict() == run.result.feature.value_counts().to_dict()


@check
def prune_suffix_features(run: Run) -> None:
    wide = union_train_and_test(run, "pruned")
    profile = run.stored("suffix/profile").to_pandas()
    string_columns = profile.query("kept and data_type == 'string'").column_name
    assert set(wide.column_names) == {
        *RESERVED,
        *string_columns,
        *run.result.query("kept").feature,
    }
    columns = exclude_names(wide.column_names, ["target"])
    assert_same_rows(
        wide.select(columns), run.stored("suffix/candidates").select(columns)
    )


@check
def rank_features_by_chunked_anova(run: Run) -> None:
    report = read_report(run.workspace, "anova_ranking")
    expected = run.result.sort_values(
        ["total_score", "feature"], ascending=[False, True]
    )
    assert (
        list(report) == list(expected)
        and report.feature[:50].tolist() == expected.feature[:50].tolist()
    )
    np.testing.assert_allclose(report.total_score, expected.total_score)


@check
def feature_report(run: Run) -> None:
    rounded = run.result.round({"weight": 0, "correlation": 3, "filled_share": 3})
    expected = rounded.sort_values(
        ["weight", "feature"], ascending=[False, True], ignore_index=True
    )
    pd.testing.assert_frame_equal(
        read_report(run.workspace, "feature_report"), expected
    )


@check
def index_categories(run: Run) -> None:
    codes = run.result.merge(
        run.stored("vocabulary").to_pandas(), on=["column_name", "level_value"]
    )
    assert len(codes) > 0.9 * len(run.result) and codes.code_x.equals(codes.code_y)


@check
def one_hot_categories(run: Run) -> None:
    sort_keys = [("case_id", "ascending"), ("num_group1", "ascending")]
    raw = run_sql("SELECT DISTINCT * FROM person_1", run.data_dir).sort_by(sort_keys)
    encoded = run.stored("encoded_persons").sort_by(sort_keys)
    indicators = run.stored("indicators").to_pandas()
    passthrough_columns = exclude_names(raw.column_names, indicators.source_column)
    assert sorted(encoded.column_names) == sorted(
        [*passthrough_columns, *indicators.column_name]
    )
    for row in indicators.itertuples():
        levels = raw[row.source_column].fill_null("nan").to_numpy()
        assert np.array_equal(encoded[row.column_name], levels == row.level_value), row


@check
def standardize_and_clip(run: Run) -> None:
    columns = sorted(exclude_names(run.result.columns, RESERVED))
    values = (
        run.raw("static_0")
        .to_pandas()
        .drop_duplicates("case_id")[columns]
        .to_numpy(float)
    )
    imputed = np.where(np.isfinite(values), values, 0)
    scales = run.stored("scales")
    expected = {
        "column_name": columns,
        "mean": imputed.mean(axis=0),
        "std": imputed.std(axis=0),
    }
    assert_same_table(scales, pa.table(expected))


def assert_valid_layout(run: Run, column: str) -> None:
    layout = run.stored("layout").sort_by("position")
    assert layout["position"].to_pylist() == list(range(len(run.result[column][0])))
    assert layout["column_name"].to_pylist() == sorted(
        layout["column_name"].to_pylist()
    )


@check
def assemble_predictor_matrix(run: Run) -> None:
    assert_valid_layout(run, "predictors")


@check
def prepare_dense_matrix(run: Run) -> None:
    assert_valid_layout(run, "features")
