"""Row numbers, running totals and quantiles over groups of any size.

A regular window function processes each group in a single task. These helpers instead split the
sorted rows into range partitions of roughly equal size, so a large group spans many partitions
while small groups share one. Each partition is processed independently, and only one subtotal per
partition and group is exchanged between them.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from riskloom.distributed.actions import materialize
from riskloom.functions.sql import alias, array, number, quote

RANGE_ID = "_range"

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def partition_by_range(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition ``df`` and add ``RANGE_ID``, which is non-decreasing along ``order``.

    Partition boundaries are sampled, so materialize the result before using it more than once.
    """
    return df.repartitionByRange(*order).withColumn(RANGE_ID, spark_partition_id())


def build_range_predicate(df: DataFrame, key: str, n_ranges: int = 32) -> str:
    """Build a SQL predicate of a few ranges that cover every value of the integer column ``key``.

    Unlike a join, it is pushed down to Parquet scans, which can skip the rest of a sorted table.
    """
    partitions = (
        df.select(key).repartitionByRange(n_ranges, key).groupBy(spark_partition_id())
    )
    ranges = partitions.agg(F.min(key), F.max(key)).dropna().collect()
    conditions = (
        f"{quote(key)} BETWEEN {low}L AND {high}L" for _, low, high in sorted(ranges)
    )
    return " OR ".join(conditions) or "false"


def add_row_numbers(
    df: DataFrame, order: Sequence[str | Column], name: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers along ``order``. Also return the row count."""
    row_offset = monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
    partitioned_df = materialize(
        partition_by_range(df, order)
        .sortWithinPartitions(*order)
        .withColumn(name, row_offset)
    )
    row_counts = dict(partitioned_df.groupBy(RANGE_ID).count().collect())
    n_ranges = max(row_counts, default=0) + 1
    offsets = list(
        accumulate((row_counts.get(index, 0) for index in range(n_ranges)), initial=0)
    )
    range_offset = expr(array((f"{offset}L" for offset in offsets), "BIGINT"))[
        col(RANGE_ID)
    ]
    return (
        partitioned_df.withColumn(name, range_offset + col(name)).drop(RANGE_ID),
        offsets[-1],
    )


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: str | Column, weights: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_W`` and group sum ``total_W`` for each weight W.

    ``order`` must be unique within each group, so aggregate equal values into counts first.
    """
    partitioned_df = materialize(partition_by_range(df, [*by, order]))
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Prepend one row per group and range with the sums of the preceding ranges to avoid a join.
    offsets_df = (
        partitioned_df.groupBy(*by, RANGE_ID)
        .agg(*[F.sum(weight).alias(weight) for weight in weights])
        .select(
            *by,
            RANGE_ID,
            lit(True).alias("_opening"),
            *[
                F.sum(weight).over(group_window).alias(f"total_{weight}")
                for weight in weights
            ],
            *[F.sum(weight).over(preceding_window).alias(weight) for weight in weights],
        )
    )
    running_window = (
        Window.partitionBy(*by, RANGE_ID)
        .orderBy(asc_nulls_last("_opening"), order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"running_{weight}": F.sum(weight).over(running_window) for weight in weights
    }
    totals = {
        f"total_{weight}": F.max(f"total_{weight}").over(running_window)
        for weight in weights
    }
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_sums | totals)
        .filter("_opening IS NULL")
        .drop(RANGE_ID, "_opening")
    )


def quantile_from_counts(value_col: str, probability: float) -> str:
    """Return a SQL quantile aggregate over distinct values and their counts ``n``.

    The input needs the columns that ``add_running_totals`` adds for ``n``. The quantile is linearly
    interpolated at zero-based position ``probability * (total - 1)`` of the sorted values.
    """
    position = f"({number(probability)} * (total_n - 1))"
    lower = f"min(IF(running_n > floor({position}), {quote(value_col)}, NULL))"
    upper = f"min(IF(running_n > ceil({position}), {quote(value_col)}, NULL))"
    weight = f"max({position} - floor({position}))"
    return (
        f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, one column per named probability; omit all-null groups."""
    counts = (
        df.filter(f"{quote(value_col)} IS NOT NULL")
        .groupBy(*by, value_col)
        .agg(expr("count(*) n"))
    )
    quantiles = (
        alias(quantile_from_counts(value_col, p), name)
        for name, p in probabilities.items()
    )
    return (
        add_running_totals(counts, by, value_col, ["n"])
        .groupBy(*by)
        .agg(*map(expr, quantiles))
    )
