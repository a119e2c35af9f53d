"""Read tables as file streams and write the results with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.casting import cast_by_suffix
from riskloom.sources.catalog import Catalog
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.workspace import Workspace


class StreamRun:
    """A streaming job run that processes all files added since the previous run, then stops.

    Checkpoints and state are stored in the workspace, so a run with the same ``work_dir`` resumes
    where the previous one stopped. ``files_per_batch`` limits the number of files per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.catalog = Catalog(spark, data_dir)
        self.workspace = Workspace(spark, work_dir)
        self._options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def read(self, table_name: str, schema: str) -> DataFrame:
        """Stream a table, casting columns by name suffix. Files are read regardless of age."""
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge="36500d", **self._options
        )
        parent_dir, _, basename = self.catalog.path(table_name).rpartition("/")
        # Use a glob pattern so that the path can be either a single file or a directory.
        return cast_by_suffix(reader.parquet(f"{parent_dir}/{{{basename}}}"))

    def append(
        self,
        stream: DataFrame,
        name: str,
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``transform_fn`` to each micro-batch, append to ``name`` and return that table.

        Each batch has its own directory, which is replaced on replay, so writes are exactly-once.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.workspace.save(f"{name}/{batch_id:010d}", transform_fn(batch_df))

        self.for_each_batch(stream, name, write_batch)
        batches = (
            self.workspace.find(f"{name}/{part}")
            for part in self.workspace.names_in(name)
        )
        if committed_paths := [path for path in batches if path]:
            return self.spark.read.parquet(*committed_paths)
        return transform_fn(self.spark.createDataFrame([], stream.schema))

    def upsert(self, stream: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Upsert an aggregation's updated rows into the keyed table ``name`` and return it."""
        table = KeyedTable(self.workspace, name, keys)
        self.for_each_batch(stream, name, table.upsert)
        return self.contents(table, stream.schema)

    def for_each_batch(
        self, stream: DataFrame, name: str, write_fn: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its batch ID to ``write_fn``, which must be idempotent."""
        writer = stream.writeStream.outputMode("update").foreachBatch(write_fn)
        checkpoint_dir = self.workspace.path(f"stream_progress/{name}")
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def contents(self, table: KeyedTable, schema: StructType | str) -> DataFrame:
        """Read a keyed table, or return an empty DataFrame if no batch has been committed yet."""
        if table.last_batch_no() is None:
            return self.spark.createDataFrame([], schema)
        return table.read()
