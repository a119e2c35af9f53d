"""Pairwise-complete Pearson correlation and detection of redundant features."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, try_divide

from riskloom.distributed.actions import run_concurrently
from riskloom.functions import kernels
from riskloom.functions.scalars import as_double, finite_or_null
from riskloom.functions.sql import alias, array, quote, text
from riskloom.operators.profile import count_distinct_numbers, null_counts
from riskloom.operators.reshape import (
    COLUMN_NAME,
    COLUMN_INDEX,
    melt,
    reindex_by_columns,
)

STRONG_CORRELATION = 0.8


class RedundancyResult(NamedTuple):
    """A column's correlation group and whether it was kept by the redundancy check."""

    column_name: str
    null_count: int
    n_distinct: int
    leader: str
    kept: bool


REDUNDANCY_SCHEMA = "column_name string, null_count bigint, n_distinct bigint, leader string, kept boolean"


def correlate_pairs(df: DataFrame, blocks: Sequence[Sequence[str]]) -> DataFrame:
    """Compute the correlation of every column pair within each block in one pass over ``df``.

    Each pair uses the rows where both columns are non-null (``n_pairs``). ``correlation`` is null
    if there are fewer than two such rows or either column is constant across them. ``column_a`` is
    the column that comes first in the block.
    """
    blocks = [block for block in blocks if len(block) > 1]
    columns = list(dict.fromkeys(chain.from_iterable(blocks)))
    indices = {name: index for index, name in enumerate(columns)}
    value_exprs = [
        alias(as_double(quote(name)), f"c{index}") for name, index in indices.items()
    ]
    partial_moments = (
        df.selectExpr(*value_exprs) if value_exprs else df.limit(0)
    ).mapInArrow(
        partial(
            kernels.pair_moments,
            blocks=[[indices[name] for name in block] for block in blocks],
        ),
        "a int, b int, "
        + ", ".join(f"{name} double" for name in kernels.PairwiseMoments._fields),
    )

    pair_window = Window.partitionBy("a", "b")
    global_means = {
        f"overall_{side}": try_divide(
            F.sum(col("n") * col(f"mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    co_moment = "sum(products + n * (mean_a - overall_a) * (mean_b - overall_b))"
    correlation = finite_or_null(
        f"try_divide({co_moment}, {_root_sum_squares_sql('a')} * {_root_sum_squares_sql('b')})"
    )
    names = array(map(text, columns), "STRING")
    return (
        partial_moments.withColumns(global_means)
        .groupBy("a", "b")
        .agg(
            expr("CAST(sum(n) AS BIGINT) AS n_pairs"),
            expr(alias(correlation, "correlation")),
        )
        .selectExpr(
            f"{names}[a] AS column_a",
            f"{names}[b] AS column_b",
            "n_pairs",
            "correlation",
        )
    )


def _root_sum_squares_sql(side: str) -> str:
    """Build SQL for one side's root sum of squared deviations across tasks; null if constant."""
    mean = f"IF(n > 0, mean_{side}, NULL)"
    has_variance = f"max(squares_{side}) > 0 OR min({mean}) < max({mean})"
    return f"IF({has_variance}, sqrt(sum(squares_{side} + n * pow({mean} - overall_{side}, 2))), NULL)"


def correlate_with(df: DataFrame, columns: Sequence[str], other: str) -> DataFrame:
    """Compute each column's ``correlation`` with ``other`` and non-null rate (``filled_share``)."""
    y = quote(other)
    x_paired = f"IF({y} IS NULL, NULL, value)"
    y_paired = f"IF(value IS NULL, NULL, {y})"
    has_variance = (
        f"min({x_paired}) < max({x_paired}) AND min({y_paired}) < max({y_paired})"
    )
    stddev_product = f"stddev_pop({x_paired}) * stddev_pop({y_paired})"
    correlation = finite_or_null(f"try_divide(covar_pop(value, {y}), {stddev_product})")
    statistics = (
        melt(df, [other], columns, "DOUBLE")
        .groupBy(COLUMN_INDEX)
        .agg(
            expr(f"IF({has_variance}, {correlation}, NULL) AS correlation"),
            expr("count(value) / count(*) AS filled_share"),
        )
    )
    return reindex_by_columns(statistics, columns)


def group_correlated(
    df: DataFrame,
    blocks: Sequence[Sequence[str]],
    threshold: float = STRONG_CORRELATION,
) -> list[list[str]]:
    """Greedily cluster each block's columns by correlation, listing each group's leader first.

    The first ungrouped column becomes a leader and is grouped with every ungrouped column whose
    signed correlation with it is at least ``threshold``. Correlation with other members is ignored.
    """
    strong_pairs = correlate_pairs(df, blocks).filter(col("correlation") >= threshold)
    neighbors = dict(
        strong_pairs.groupBy("column_a").agg(collect_list("column_b")).collect()
    )
    return [group for block in blocks for group in _group_by_leader(block, neighbors)]


def _group_by_leader(
    columns: Sequence[str], neighbors: Mapping[str, list[str]]
) -> list[list[str]]:
    leader_by_column: dict[str, str] = {}
    groups = defaultdict(list)
    for column in columns:
        if column not in leader_by_column:
            for member in (column, *neighbors.get(column, ())):
                leader_by_column.setdefault(member, column)
        groups[leader_by_column[column]].append(column)
    return list(groups.values())


def find_redundant(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = STRONG_CORRELATION,
    decimals: int | None = None,
    known_nulls: DataFrame | None = None,
) -> list[RedundancyResult]:
    """Group strongly correlated columns and select one to keep from each group.

    Only columns with the same null count are compared. Each group keeps the column with the most
    distinct values after rounding to ``decimals``; ties go to the first column. ``df`` is scanned
    several times, so pass a materialized table. Supplying each column's ``n_null`` in
    ``known_nulls`` saves one scan.
    """

    def count_nulls_and_group() -> tuple[dict[str, int], list[list[str]]]:
        counts_df = null_counts(df, columns) if known_nulls is None else known_nulls
        nulls_by_column = dict(counts_df.select(COLUMN_NAME, "n_null").collect())
        buckets = defaultdict(list)
        for name in columns:
            buckets[nulls_by_column[name]].append(name)
        return nulls_by_column, group_correlated(df, list(buckets.values()), threshold)

    (nulls_by_column, groups), distinct_counts = run_concurrently(
        df.sparkSession,
        count_nulls_and_group,
        lambda: dict(count_distinct_numbers(df, columns, decimals).collect()),
    )
    selected_cols = {max(group, key=distinct_counts.get) for group in groups}
    return [
        RedundancyResult(
            name,
            nulls_by_column[name],
            distinct_counts[name],
            group[0],
            name in selected_cols,
        )
        for group in groups
        for name in group
    ]
