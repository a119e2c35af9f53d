"""Tests for reading shards and deliveries and for writing outputs safely."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.operators.rollup import Aggregate, build_aggregates_from_spec, roll_up
from riskloom.plans.history.deliveries import roll_up_shards
from riskloom.plans.ingest.jobs import (
    import_deliveries,
    ingest_raw_tables,
    slice_data_folder,
)
from riskloom.sources.catalog import ALL_TABLES, Catalog
from riskloom.sources.csv_files import read_csv, read_score_file
from riskloom.sources.definitions import read_feature_spec
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.partitioned import (
    FoldTables,
    read_scorer_files,
    write_scorer_files,
)
from riskloom.sources.shards import scan_shards, scan_table
from tests.support import executed_plans, n_scans, physical_plan


def write(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_scan_shards_unions_shards_with_different_schemas(spark, tmp_path):
    write(tmp_path / "t_0.parquet", case_id=[1], pay_1a=[5], n_2l=[True])
    write(tmp_path / "t_1.parquet", n_2l=[2.5], pay_1a=["6.5"], case_id=[1])
    write(tmp_path / "t_2.parquet", case_id=[2], pay_1a=[7], n_2l=[False])
    write(tmp_path / "t_3.parquet", case_id=[3], pay_1a=[None], n_2l=[None])
    write(tmp_path / "other.parquet", case_id=[9])
    shards_df = scan_shards(spark, f"{tmp_path}/t_*.parquet")
    assert sorted(shards_df.collect()) == [
        (1, 5, 1),
        (1, 6.5, 2.5),
        (2, 7, 0),
        (3, None, None),
    ]
    assert physical_plan(shards_df).count("FileScan") == 3
    with pytest.raises(FileNotFoundError):
        scan_shards(spark, f"{tmp_path}/missing_*")


def test_roll_up_shards_returns_one_row_per_case_across_shards(spark, tmp_path):
    shard_dir = tmp_path / "with space"
    write(
        shard_dir / "t_0" / "a.parquet",
        case_id=[1, 2],
        num_group1=[2, 0],
        pay_1a=[None, 4.0],
    )
    write(shard_dir / "t_0" / "b.parquet", case_id=[2], num_group1=[1], pay_1a=[6.0])
    write(shard_dir / "t_1", case_id=[1, 1], num_group1=[0, 1], pay_1a=[1, 2])
    aggregates = build_aggregates_from_spec({"pay_1a": ["mean", "last"]})
    rollup_df = roll_up_shards(spark, f"{shard_dir}/t_*", aggregates)
    assert sorted(rollup_df.collect()) == [(1, 2, 1.5, None), (2, 1, 5.0, 6.0)]


def test_shards_with_same_schema_use_single_scan(spark, tmp_path):
    for shard in range(200):
        write(
            tmp_path / f"t_{shard}.parquet",
            case_id=[1, 1, shard + 2],
            pay_1a=[1.0, 1.0, 5.0],
        )
    with executed_plans(spark) as plans:
        rollup_df = roll_up_shards(
            spark, f"{tmp_path}/t_*", build_aggregates_from_spec({"pay_1a": ["sum"]})
        )
    [plan] = plans
    assert n_scans(plan) == 1 and "Join" not in plan
    assert rollup_df.count() == 201 and rollup_df.where("case_id = 1").first() == (
        1,
        200,
        400.0,
    )


def test_roll_up_can_order_by_file_position(spark, tmp_path):
    write(tmp_path / "t" / "a.parquet", case_id=[1, 2, 2], pay_1a=[9, 8, 7])
    write(tmp_path / "t" / "b.parquet", case_id=[1, 1], pay_1a=[5, 4])
    history_df = scan_table(spark, f"{tmp_path}/t", position_column="stored")
    rollup_df = roll_up(
        history_df, build_aggregates_from_spec({"pay_1a": ["last"]}), order=["stored"]
    )
    assert sorted(rollup_df.collect()) == [(1, 4.0), (2, 7.0)]


def test_import_deliveries_merges_train_and_test_splits(spark, tmp_path):
    date_columns = {"date_decision": ["2020-01-06"], "MONTH": [202001], "WEEK_NUM": [0]}
    write(
        tmp_path / "train" / "train_base.parquet",
        case_id=[1],
        **date_columns,
        target=[1],
    )
    write(tmp_path / "test" / "test_base.parquet", case_id=[2], **date_columns)
    for split, case_id in (("train", 1), ("test", 2)):
        for shard in (0, 1):
            path = tmp_path / split / f"{split}_deposit_1_{shard}.parquet"
            write(path, case_id=[case_id], num_group1=[shard], amount_416A=[10])
    for _ in range(2):
        import_deliveries(spark, str(tmp_path), f"{tmp_path}/data")
    catalog = Catalog(spark, f"{tmp_path}/data", ALL_TABLES)
    assert catalog.history_names == ["deposit_1"]
    assert catalog.typed("deposit_1").where("amount_416a = 10").count() == 4
    base_df = catalog.typed("case_base")
    assert base_df.columns == [
        "case_id",
        "date_decision",
        "month_num",
        "week_num",
        "target",
    ]
    assert sorted(base_df.select("case_id", "target").collect()) == [(1, 1), (2, None)]

    slice_data_folder(spark, f"{tmp_path}/data", f"{tmp_path}/last", start=-1)
    sliced_df = Catalog(spark, f"{tmp_path}/last").raw("deposit_1")
    assert sorted(sliced_df.collect()) == [(2, 0, 10), (2, 1, 10)]

    write(
        tmp_path / "test" / "test_base.parquet",
        case_id=[2],
        WEEK_NUM=[0],
        MONTH=[202001],
    )
    with pytest.raises(ValueError, match="date_decision"):
        import_deliveries(spark, str(tmp_path), f"{tmp_path}/data")


def test_manually_maintained_tables_can_be_read_from_csv(spark, table, tmp_path):
    (tmp_path / "feature_spec.csv").write_text(
        "feature,entry_no,func,source_table,source_column,divisor\n"
        "share,2,ratio,,top,limit_2a\n"
        "top,1,max,deposit_1,pay_1a,\n"
        "typo,3,maximum,deposit_1,pay_1a,\n"
    )
    definitions_df = Catalog(spark, str(tmp_path)).raw("feature_spec")
    spec = read_feature_spec(definitions_df, {"deposit_1": table("pay_1a double", [])})
    assert spec.aggregates == {"deposit_1": [Aggregate("max", "pay_1a", "top")]}
    assert (spec.ratios, spec.names) == (
        [("share", "top", "limit_2a")],
        ["top", "share", "typo"],
    )
    with pytest.raises(ValueError, match=r"\['top'\] are already in use"):
        spec.require_new_names(["case_id", "TOP"])


def test_catalog_rejects_history_table_without_row_index(spark, tmp_path):
    write(tmp_path / "person_2.parquet", case_id=[1], num_group1=[0])
    with pytest.raises(
        ValueError, match=r"person_2 lacks the columns \['num_group2'\]"
    ):
        Catalog(spark, str(tmp_path)).raw("person_2")


def test_ingest_rerun_overwrites_typed_tables(spark, tiny_dir, workspace):
    for _ in range(2):
        report_df = ingest_raw_tables(spark, tiny_dir, workspace.root)
    raw_df = Catalog(spark, tiny_dir).raw("static_0")
    assert workspace.load("typed/static_0").count() == raw_df.count()
    assert (
        workspace.load("rejected_values").count()
        == report_df.toPandas().n_rejected.sum()
    )


def test_interrupted_write_preserves_previous_version(spark, workspace):
    workspace.save("numbers", spark.range(3))

    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        workspace.publish("numbers", write_then_fail)
    assert workspace.load("numbers").count() == 3
    workspace.save("numbers", spark.range(5))
    assert workspace.load("numbers").count() == 5


def test_table_is_rebuilt_only_when_input_changes(spark, workspace, tmp_path):
    def get_row_count_and_version():
        catalog = Catalog(spark, str(tmp_path))
        copy_df = workspace.load_or_build(
            "copy", catalog.fingerprint(["t"]), lambda: catalog.raw("t")
        )
        return copy_df.count(), Path(workspace.current("copy")).name

    write(tmp_path / "t.parquet" / "a.parquet", x=[1])
    assert get_row_count_and_version() == get_row_count_and_version() == (1, "v000001")
    write(tmp_path / "t.parquet" / "b.parquet", x=[2])
    assert get_row_count_and_version() == (2, "v000002")


def test_report_csv_round_trip_preserves_text(spark, table, workspace):
    rows = [
        (" padded ", 1.0),
        ('say "a,b"', None),
        ("two\nlines", 0.1 + 0.2),
        ("", 1e-7),
    ]
    schema = "feature string, weight double"
    path = workspace.save_report("list", table(schema, rows), ["feature"])
    assert read_csv(spark, path, schema, multiline=True).fillna("").collect() == sorted(
        rows
    )
    with pytest.raises(Exception, match="header"):
        read_score_file(spark, path).collect()


def test_score_files_are_sorted_and_have_only_two_columns(spark, tmp_path, as_if_large):
    scores_df = spark.range(200).selectExpr(
        "IF(id % 2 = 0, 'a', 'b') AS scorer",
        "id * 37 % 200 AS case_id",
        "nullif(id, 0) / 7 AS score",
    )
    write_scorer_files(scores_df, f"{tmp_path}/files")
    paths = sorted(tmp_path.glob("files/scorer=a/*.csv"))
    lines_per_file = [path.read_text().splitlines() for path in paths]
    assert len(lines_per_file) > 1 and {lines[0] for lines in lines_per_file} == {
        "case_id,score"
    }
    rows = [line.split(",") for lines in lines_per_file for line in lines[1:]]
    assert [int(case_id) for case_id, _ in rows] == list(range(0, 200, 2)) and rows[
        0
    ] == ["0", ""]
    assert set(read_scorer_files(spark, f"{tmp_path}/files").collect()) == set(
        scores_df.collect()
    )


def test_training_set_prunes_held_out_fold_partition(spark, workspace):
    cases_df = spark.range(40).selectExpr(
        "id", "CAST(nullif(id % 4, 3) AS INT) AS fold"
    )
    train_df = FoldTables.write(workspace, "folds", cases_df).training(1)
    assert "NOT (fold" in physical_plan(train_df).split("PartitionFilters")[1]
    assert {row.fold for row in train_df.collect()} == {0, 2}


def test_upserts_are_idempotent_across_replays_and_snapshots(table, workspace):
    keyed_table = KeyedTable(workspace, "t", ["k"], snapshot_every=2)
    assert keyed_table.last_batch_no() is None
    for batch_no in (0, 1, 1, 2, 2, 3):
        keyed_table.upsert(
            table("v string, k int", [(f"v{batch_no}", -1), (None, batch_no)]), batch_no
        )
    assert set(keyed_table.read().collect()) == {
        ("v3", -1),
        *((None, k) for k in range(4)),
    }
    assert physical_plan(keyed_table.read()).count("FileScan") == 2
