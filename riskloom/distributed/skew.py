"""Skew-safe joins for data in which one key accounts for a large fraction of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc
from pyspark.sql.types import StringType

from riskloom.functions.sql import quote

# A key with more rows than this is too large for a single task.
HOT_KEY_ROW_THRESHOLD = 100_000

# Only the most frequent keys are handled separately, to bound the broadcast size. Any other key has
# less than 1/MAX_HOT_KEYS of the rows and goes through the regular join, with the same result.
MAX_HOT_KEYS = 100_000

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 8
# Per-row memory overhead of collecting and hashing a table for a broadcast.
_BYTES_PER_ROW = 64


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` keys with over ``hot_rows`` rows, or None if there are none."""
    return _hot_keys_from_counts(df.groupBy(*keys).count(), keys, hot_rows)


def _hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], hot_rows: int
) -> DataFrame | None:
    hot_counts = counts.filter(col("count") > hot_rows)
    hot_keys = (
        hot_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).select(*keys).toArrow()
    )
    return counts.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or semi join ``df`` to a lookup table of any size with at most one row per key.

    Rows with hot keys use a broadcast join against their matching lookup rows; only the remaining
    rows are shuffled. Pass ``counts``, the ``count`` of each key in ``df``, to avoid an extra scan.
    """
    on = list(keys)
    hot_keys = (
        find_hot_keys(df, on, hot_rows)
        if counts is None
        else _hot_keys_from_counts(counts, on, hot_rows)
    )
    if hot_keys is None:
        return df.join(lookup_df, on, how)
    hot_keys = broadcast(hot_keys)
    hot_lookup_df = broadcast(lookup_df.join(hot_keys, on, "left_semi"))
    non_hot_df = df.join(hot_keys, on, "left_anti").join(lookup_df, on, how)
    return non_hot_df.unionByName(
        df.join(hot_keys, on, "left_semi").join(hot_lookup_df, on, how)
    )


def skew_safe_one_to_many_join(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Left join ``parents`` (one row per key) to ``children`` (any number of rows per key).

    As in ``skew_safe_join``, child rows with hot keys are not shuffled.
    """
    on = list(keys)
    hot_keys = find_hot_keys(children, on, hot_rows)
    if hot_keys is None:
        return parents.join(children, on, "left")
    hot_keys = broadcast(hot_keys)
    non_hot_children = children.join(hot_keys, on, "left_anti")
    non_hot_df = parents.join(hot_keys, on, "left_anti").join(
        non_hot_children, on, "left"
    )
    return non_hot_df.unionByName(
        broadcast(parents.join(hot_keys, on, "left_semi")).join(children, on)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join to a materialized lookup table of any size, with scalar columns and one row per key.

    The lookup table is broadcast if its estimated size fits in ``max_bytes``; otherwise this falls
    back to ``skew_safe_join``.
    """
    return prepare_lookup_join(lookup_df, keys, how, max_bytes)(df)


def prepare_lookup_join(
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``lookup_join`` function, estimating the lookup table's size only once."""
    if _estimate_size_bytes(lookup_df) <= max_bytes:
        return lambda df: df.join(broadcast(lookup_df), list(keys), how)
    # Spark estimates from file sizes, so without the hint it could broadcast well-compressed keys.
    return lambda df: skew_safe_join(df, lookup_df.hint("shuffle_hash"), keys, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    string_sizes = [f"coalesce(octet_length({quote(name)}), 0)" for name in string_cols]
    row_size = " + ".join(
        [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L", *string_sizes]
    )
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
