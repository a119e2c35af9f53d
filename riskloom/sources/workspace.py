"""Versioned storage for a job's tables, reports and models."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from riskloom.distributed.actions import get_checkpoint_dir
from riskloom.sources.csv_files import write_csv, write_score_file
from riskloom.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

_VERSION = re.compile(r"v[0-9]{6}")
_COMPLETE = "_COMPLETE"
_LINEAGE_MARKER_PREFIX = "_BUILT_FROM_"

# Above this column count, Parquet dictionaries no longer fit in the CPU cache, so numeric columns
# skip dictionary encoding and rely on a fast compression codec.
_MAX_DICTIONARY_WIDTH = 100


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that skips statistics that add per-value cost but no scan uses."""
    options = {"parquet.size.statistics.enabled": False}
    is_wide = len(df.columns) > _MAX_DICTIONARY_WIDTH
    for name, data_type in df.dtypes:
        if data_type.startswith("array"):
            options[f"parquet.column.statistics.enabled#{name}.list.element"] = False
        elif data_type == "binary":
            # Parquet cannot encode the values inside packed arrays, so rely on compression.
            options["compression"] = "zstd"
        elif is_wide and data_type in ("double", "bigint"):
            options[f"parquet.enable.dictionary#{name}"] = False
            options |= {
                "compression": "zstd",
                "parquet.compression.codec.zstd.level": 1,
            }
    return df.write.options(**options)


class Workspace:
    """Named, versioned outputs stored as ``<root>/<name>/v000001``, ``v000002`` and so on.

    A rerun replaces an output by writing the next version and then committing it with a marker
    file. Readers use the latest committed version, so partial writes are never visible. Nothing is
    ever deleted. Concurrent writes to the same name are not supported.

    Reuse the same ``root`` to restart a job. If omitted, the workspace is a new directory under
    ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._files = FileSystem(spark)

    def path(self, name: str) -> str:
        """Return the base directory for everything stored under ``name``."""
        return f"{self.root}/{name}"

    def names_in(self, directory: str) -> list[str]:
        """List the outputs directly under ``directory``, including uncommitted ones."""
        return self._files.names_in(self.path(directory))

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version with ``write_fn``, commit it and return its path."""
        next_version = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        path = f"{self.path(name)}/v{next_version:06d}"
        write_fn(path)
        self._files.touch(f"{path}/{_COMPLETE}")
        log.info("published %s", path)
        return path

    def find(self, name: str) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        paths = (
            f"{self.path(name)}/{version}" for version in reversed(self._versions(name))
        )
        return next(
            (path for path in paths if self._files.exists(f"{path}/{_COMPLETE}")), None
        )

    def history(self, name: str) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        paths = (f"{self.path(name)}/{version}" for version in self._versions(name))
        return [path for path in paths if self._files.exists(f"{path}/{_COMPLETE}")]

    def current(self, name: str) -> str:
        """Return the path of the latest committed version, raising if there is none."""
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(f"nothing has been stored as {name} in {self.root}")
        return path

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save a table as Parquet and return a DataFrame backed by the written files."""
        path = self.publish(name, table_writer(df).parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_fitted(self, name: str, state_df: DataFrame) -> DataFrame:
        """Save a transform's fitted state, one row per column or axis, as a single file."""
        return self.save(name, state_df.coalesce(1))

    def load(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.spark.read.parquet(self.current(name))

    def load_or_build(
        self, name: str, fingerprint: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Load the saved table if its input fingerprint matches; otherwise build and save it."""
        path = self.find(name)
        if path and self._files.exists(f"{path}/{_LINEAGE_MARKER_PREFIX}{fingerprint}"):
            log.info("reusing %s", path)
            return self.spark.read.parquet(path)
        df = self.save(name, build_fn())
        self._files.touch(f"{self.current(name)}/{_LINEAGE_MARKER_PREFIX}{fingerprint}")
        return df

    def save_report(
        self, name: str, df: DataFrame, order_by: Sequence[str | Column] = ()
    ) -> str:
        """Save a report with one row per feature, fold or model as a single CSV file."""
        return self.publish(
            name, lambda path: write_csv(df, path, order_by, single_file=True)
        )

    def save_scores(self, name: str, scores: DataFrame) -> str:
        """Save ``case_id`` and ``score`` as CSV files sorted by ``case_id``."""
        return self.publish(name, lambda path: write_score_file(scores, path))

    def _versions(self, name: str) -> list[str]:
        return [entry for entry in self.names_in(name) if _VERSION.fullmatch(entry)]
