"""Filtering and deduplicating cases, and joining feature tables onto them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskloom.columns import CASE_ID, TARGET, WEEK
from riskloom.distributed.actions import materialize
from riskloom.distributed.ordering import add_row_numbers
from riskloom.distributed.skew import lookup_join
from riskloom.functions.scalars import is_labelled
from riskloom.functions.sql import alias, quote, quote_identifiers

# Above this total column count, each table is packed into one struct for the joins, so each join
# copies a few byte blocks instead of every accumulated column. Spark does not prune unused columns
# from these structs, so write out a wide result before selecting from it.
_MAX_FLAT_JOIN_WIDTH = 100


def labelled(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Return the cases with a known label."""
    return df.filter(is_labelled(quote(label)))


def filter_unlabelled(df: DataFrame, label: str = TARGET) -> DataFrame:
    """Return the cases to be scored: those whose label is not 0 or 1."""
    return df.filter(f"NOT {is_labelled(quote(label))}")


def restrict_to_base(
    child: DataFrame, base: DataFrame, key: str = CASE_ID
) -> DataFrame:
    """Semi-join ``child`` to ``base`` on ``key``, preserving its columns and duplicate rows."""
    matched_df = lookup_join(child, base.select(key), [key], "left_semi")
    return matched_df.selectExpr(*quote_identifiers(child.columns))


def dedupe_by_key(
    df: DataFrame,
    key: str = CASE_ID,
    order: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the first by ``order``, or an arbitrary one if no order is given.

    Omit ``order`` only for exact duplicates. Uses an aggregation rather than a window, so
    duplicates are combined before the shuffle. ``count_as`` names an optional column holding the
    number of input rows per key.
    """
    value_cols = [name for name in df.columns if name != key]
    row_struct = f"struct({', '.join(quote_identifiers(value_cols))})"
    first_row_expr = (
        f"min_by({row_struct}, struct({', '.join(quote_identifiers(order))}))"
        if order
        else f"first({row_struct})"
    )
    grouped_df = df.groupBy(key).agg(
        expr(alias(first_row_expr, "_row")), expr("count(*) AS _copies")
    )
    columns = [
        quote(name) if name == key else f"_row.{quote(name)}" for name in df.columns
    ]
    return grouped_df.selectExpr(
        *columns, *([alias("_copies", count_as)] if count_as else [])
    )


def join_features(
    base: DataFrame, tables: Mapping[str, DataFrame], key: str = CASE_ID
) -> DataFrame:
    """Left-join tables with at most one row per case onto ``base``, in order.

    ``tables`` maps a tag to each table. A column is suffixed with ``_<tag>`` only on a name
    collision. A case missing from a table gets null in all of its columns, including counts.

    Every table grows with the number of cases, so none is broadcast. The aggregates are already
    partitioned by case, so all the sort-merge joins run in the final aggregation stage.
    """
    is_wide = (
        sum(len(table.columns) for table in tables.values()) > _MAX_FLAT_JOIN_WIDTH
    )
    used_names = {name.lower() for name in base.columns}
    joined_df = base
    output_cols = quote_identifiers(base.columns)
    for index, (tag, table) in enumerate(tables.items()):
        renames = {
            name: reserve_unique_name(name, tag, used_names)
            for name in table.columns
            if name != key
        }
        columns = [alias(quote(old), new) for old, new in renames.items()]
        if is_wide:
            # Exploding forces a re-sort, so each task completes one aggregation at a time.
            # Otherwise it runs the code of every aggregation per case, overflowing the CPU cache.
            columns = [
                f"explode_outer(array(struct({', '.join(columns)}))) AS _table_{index}"
            ]
        output_cols += (
            [f"_table_{index}.*"] if is_wide else quote_identifiers(renames.values())
        )
        joined_df = joined_df.join(
            table.selectExpr(quote(key), *columns).hint("merge"), key, "left"
        )
    return joined_df.selectExpr(*output_cols)


def reserve_unique_name(name: str, tag: str, used_names: set[str]) -> str:
    """Suffix ``name`` with ``tag`` until unique, and add it to the lowercase set ``used_names``."""
    while name.lower() in used_names:
        name = f"{name}_{tag}"
    used_names.add(name.lower())
    return name


def drop_single_class_periods(
    df: DataFrame, period: str = WEEK, label: str = TARGET
) -> DataFrame:
    """Return the labelled rows from periods that contain both defaulted and repaid loans."""
    labelled_df = labelled(df, label)
    periods_df = labelled_df.groupBy(period).agg(
        (F.min(label) < F.max(label)).alias("mixed")
    )
    filtered_df = lookup_join(
        labelled_df, materialize(periods_df.filter("mixed")), [period], "left_semi"
    )
    return filtered_df.selectExpr(*quote_identifiers(df.columns))


def slice_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Return rows ``[start:stop]`` when sorted by ``order``; negative indices count from the end.

    Unlike ``limit``, this never moves the result to a single partition, so it scales to any size.
    """
    numbered_df, n_rows = add_row_numbers(df, order, "_position")
    start_index, stop_index, _ = slice(start, stop).indices(n_rows)
    return numbered_df.filter(
        col("_position").between(start_index, stop_index - 1)
    ).drop("_position")
