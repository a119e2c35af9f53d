"""DataFrame helpers shared by the text operators."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskloom.distributed.skew import MAX_BROADCAST_BYTES, skew_safe_join
from riskloom.llm.kernels import steps
from riskloom.sources.workspace import Workspace

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_ROW = 32

_cleanup_lock = threading.RLock()


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish documents with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("text_hash")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately, so an operator's peak disk usage is that of
    its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        path = Workspace(spark).publish(
            "step", df.write.option("compression", "zstd").parquet
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _cleanup_lock:
        previous = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous)


def map_batches(
    df: DataFrame, func: Callable, schema: str | StructType, *args
) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition; it must yield columns matching ``schema``.

    Broadcast variables in ``args`` are unwrapped before being passed to ``func``.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.mapInArrow(
        steps.to_arrow_udf(func, _get_arrow_schema(df, struct), args), struct
    )


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[str | Column],
    func: Callable,
    schema: str,
    *args
) -> DataFrame:
    """Return each row's ``passthrough_cols`` followed by the columns from ``func(texts, *args)``."""
    input_df = docs.select(*passthrough_cols, text_or_empty())
    fields = [*input_df.schema.fields[:-1], *StructType.fromDDL(schema).fields]
    return map_batches(input_df, steps.per_text, StructType(fields), func, *args)


def _get_arrow_schema(df: DataFrame, struct: StructType) -> pa.Schema:
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(struct, prefers_large_types=use_large_types)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``spark.sql.shuffle.partitions`` partitions and sort each one.

    The explicit count stops Spark from coalescing partitions by byte size, which is a poor proxy
    for their processing cost.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def join_to_documents(
    docs: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow, materialized table with about one row per document.

    The table is broadcast if its estimated size allows, which avoids shuffling the text. Otherwise
    a shuffle hash join is used, which avoids sorting it.
    """
    return docs.join(_with_join_hint(table), list(keys), how)


def anti_join_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents that match ``excluded`` on ``doc_id`` and ``text_hash``, keeping all columns."""
    excluded_keys = _with_join_hint(
        store(excluded.select("doc_id", "text_hash").distinct())
    )
    doc_hash = xxhash64(coalesce(docs["text"].cast("string"), lit("")))
    condition = docs["doc_id"].eqNullSafe(excluded_keys["doc_id"]) & (
        doc_hash == excluded_keys["text_hash"]
    )
    return docs.join(excluded_keys, condition, "left_anti")


def _with_join_hint(table: DataFrame) -> DataFrame:
    return table.hint("broadcast" if is_broadcastable(table) else "shuffle_hash")


def join_lookup_table(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with one row per key, handling key skew in ``df``."""
    if is_broadcastable(table):
        return df.join(broadcast(table), list(keys), how)
    return skew_safe_join(df, table, keys, how)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's size, estimated from a full scan, is within the broadcast limit."""
    column_sizes = (
        _estimate_value_bytes(table[field.name], field.dataType)
        for field in table.schema
    )
    total_bytes = table.agg(
        F.sum(sum(column_sizes, lit(_BYTES_PER_ROW).cast("long")))
    ).first()[0]
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(16),
        )
    if isinstance(kind, ArrayType):
        overhead_bytes = lit(16).cast("long")
        array_bytes = aggregate(
            value,
            overhead_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(array_bytes, overhead_bytes)
    return lit(8)
