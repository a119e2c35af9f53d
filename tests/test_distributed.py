"""Tests for ordered operations and joins with hot keys and groups that span range partitions."""

import random
from collections import Counter
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from riskloom.distributed.actions import (
    CHECKPOINT_DIR_KEY,
    collect_bounded,
    map_concurrently,
    materialize,
    get_checkpoint_dir,
)
from riskloom.distributed.ordering import (
    RANGE_ID,
    exact_quantiles,
    add_row_numbers,
    add_running_totals,
    partition_by_range,
)
from riskloom.distributed.skew import (
    find_hot_keys,
    skew_safe_one_to_many_join,
    lookup_join,
    skew_safe_join,
)
from riskloom.operators.cases import slice_rows
from riskloom.sources.workspace import Workspace
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 has half of the rows and key 1 a quarter."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN 1 ELSE id % 400 END"
    return spark.range(0, 4_000, 1, 8).selectExpr(f"{key_expr} AS k", "id AS x")


def max_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_is_split_across_range_partitions(skewed):
    partitioned_df = materialize(partition_by_range(skewed, ["k", "x"]))
    assert partitioned_df.filter("k = 0").select(RANGE_ID).distinct().count() >= 3
    assert max_partition_share(partitioned_df) < 0.25


def test_rows_are_numbered_without_gaps(skewed):
    numbered_df, n_rows = add_row_numbers(skewed, [desc("k"), "x"], "place")
    rows = sorted(numbered_df.collect(), key=lambda row: (-row.k, row.x))
    assert [row.place for row in rows] == list(range(n_rows)) and n_rows == 4_000
    assert add_row_numbers(skewed.limit(0), ["x"], "place")[1] == 0


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 10), (3_990, None), (-700, -100), (5, 5)]
)
def test_slice_rows_matches_python_slicing(skewed, start, stop):
    actual = sorted(row.x for row in slice_rows(skewed, ["x"], start, stop).collect())
    assert actual == list(range(4_000))[start:stop]


def test_running_totals_accumulate_across_partitions(table):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None]), x, rng.randrange(5))
        for x in range(900)
    ]
    result = add_running_totals(
        table("g string, x int, w int", rows), ["g"], desc("x"), ["w"]
    )
    totals = sorted(result.collect(), key=lambda row: -row.x)
    assert len(totals) == len(rows)
    for group in ("hot", "cold", None):
        group_rows = [row for row in totals if row.g == group]
        assert [row.running_w for row in group_rows] == list(
            accumulate(row.w for row in group_rows)
        )
        assert {row.total_w for row in group_rows} == {group_rows[-1].running_w}


def test_quantiles_match_numpy(table):
    rng = random.Random(3)
    groups = {
        1: [rng.choice([0.0, rng.gauss()]) for _ in range(1_000)],
        2: [4.0],
        3: [1.0, 2.0],
    }
    rows = [(group, x) for group, values in groups.items() for x in [*values, None]] + [
        (4, None)
    ]
    probabilities = {"low": 0.0, "some": 0.1, "middle": 0.5, "most": 0.99, "high": 1.0}
    result = exact_quantiles(
        table("g int, x double", rows), ["g"], "x", probabilities
    ).collect()
    assert sorted(row.g for row in result) == [1, 2, 3]
    for group, *quantiles in result:
        assert quantiles == pytest.approx(
            np.quantile(groups[group], list(probabilities.values()))
        )


def test_finds_hot_keys(skewed):
    assert sorted(find_hot_keys(skewed, ["k"], hot_rows=500).collect()) == [(0,), (1,)]
    assert find_hot_keys(skewed, ["k"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_safe_join_matches_regular_join_with_balanced_partitions(
    spark, skewed, how
):
    right_df = spark.range(0, 500, 3).selectExpr("id AS k", "-id AS y")
    joined_df = skew_safe_join(skewed, right_df, ["k"], how, hot_rows=500)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(right_df, "k", how).collect()
    )
    assert max_partition_share(joined_df) < 0.2


def test_one_to_many_join_distributes_hot_keys_across_partitions(spark, skewed):
    parent_df = spark.range(0, 500, 3).selectExpr("id AS k", "-id AS y")
    joined_df = skew_safe_one_to_many_join(parent_df, skewed, ["k"], hot_rows=500)
    assert Counter(joined_df.collect()) == Counter(
        parent_df.join(skewed, "k", "left").collect()
    )
    assert max_partition_share(joined_df) < 0.2


def test_lookup_join_broadcasts_only_small_tables(spark, skewed):
    lookup_df = spark.range(100).selectExpr("id AS k", "repeat('x', 1000) AS name")
    broadcast_df, shuffled_df = (
        lookup_join(skewed, lookup_df, ["k"], max_bytes=n) for n in (200_000, 50_000)
    )
    assert "Broadcast" in physical_plan(
        broadcast_df
    ) and "Broadcast" not in physical_plan(shuffled_df)
    assert Counter(broadcast_df.collect()) == Counter(shuffled_df.collect())


def test_narrow_lookup_with_many_rows_is_not_broadcast(spark, skewed):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    matched_df = lookup_join(
        skewed, spark.range(1, 1_000_000).toDF("k"), ["k"], "left_semi"
    )
    assert len(matched_df.collect()) == 2_000
    assert "Broadcast" not in physical_plan(matched_df)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="at most 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert Workspace(spark).root.startswith(checkpoint_dir)
    materialize(spark.range(3))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
