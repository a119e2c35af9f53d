"""Helpers for the Spark actions that this library runs eagerly."""

import math
import tempfile
import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.filesystem import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

# Above this many partitions, results are merged on the executors before reaching the driver.
_MAX_DIRECT_RESULTS = 32

Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_lock = threading.RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; a cluster must name one.
    """
    with _checkpoint_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        return spark.sparkContext.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Configure reliable checkpoints, including MLlib's, to use the shared directory."""
    with _checkpoint_lock:
        checkpoint_dir = FileSystem(spark).qualified(get_checkpoint_dir(spark))
        if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(
            f"{checkpoint_dir}/"
        ):
            spark.sparkContext.setCheckpointDir(checkpoint_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising an error instead of truncating above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} {description}, but there are more"
        )
    return rows


def reduce_partial_results(
    results: RDD, merge: Callable[[Result, Result], Result]
) -> Result:
    """Tree-reduce bounded-size partial results, using the minimum depth for the partition count."""
    depth = math.ceil(math.log(max(results.getNumPartitions(), 2), _MAX_DIRECT_RESULTS))
    return results.treeReduce(merge, depth)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted values or settings via Arrow, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to the items concurrently and return the results in input order.

    Processing independent tables and folds in parallel improves cluster utilization. The jobs
    inherit the caller's job group and scheduler pool, and the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
