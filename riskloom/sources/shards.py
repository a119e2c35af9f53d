"""Readers for sharded Parquet tables whose column types may differ between shards."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, substring_index, xxhash64

from riskloom.distributed.actions import map_concurrently
from riskloom.operators.casting import cast_by_suffix
from riskloom.operators.unions import union_relaxed
from riskloom.sources.filesystem import FileSystem


def scan_table(
    spark: SparkSession, path: str, position_column: str | None = None
) -> DataFrame:
    """Read a Parquet table and cast its columns by name suffix.

    ``position_column`` adds each row's file path and row index within the file. This provides an
    ordering for ``last`` aggregates on history tables that have no row index column.
    """
    df = spark.read.parquet(path)
    if position_column is None:
        return cast_by_suffix(df)
    position = struct("_metadata.file_path", "_metadata.row_index")
    return cast_by_suffix(
        df.withColumn(position_column, position), skip=[position_column]
    )


def scan_shards(
    spark: SparkSession,
    pattern: str,
    shard_column: str | None = None,
    typed: bool = True,
) -> DataFrame:
    """Read and union all files or directories that match ``pattern``.

    Each shard is read with its own schema and, if ``typed``, cast by column name suffix. Remaining
    type conflicts resolve to the widest type. ``shard_column`` adds a hash of the row's shard path.
    """
    paths = FileSystem(spark).glob(pattern)
    if not paths:
        raise FileNotFoundError(f"no shard matches {pattern}")
    scans = _scans_by_schema(spark, paths)
    if shard_column:
        scans = [df.withColumn(shard_column, _shard_of(paths)) for df in scans]
    return union_relaxed(
        [cast_by_suffix(df, [shard_column]) for df in scans] if typed else scans
    )


def _shard_of(paths: Sequence[str]) -> Column:
    """Hash the file path prefix that identifies a shard. All glob matches have the same depth."""
    depth = paths[0].count("/") + 1
    return xxhash64(substring_index("_metadata.file_path", "/", depth))


def _scans_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Build one scan per distinct schema, so the query plan does not grow with the shard count."""
    if len(paths) == 1:
        return [spark.read.parquet(paths[0])]
    schemas = map_concurrently(
        spark, lambda path: spark.read.parquet(path).schema, paths
    )
    path_groups = defaultdict(list)
    for path, schema in zip(paths, schemas, strict=True):
        path_groups[schema].append(path)
    return [
        spark.read.schema(schema).parquet(*group)
        for schema, group in path_groups.items()
    ]
