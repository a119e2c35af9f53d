"""SparkSession factory for running jobs from the command line or from tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # HotSpot won't JIT-compile larger methods, which whole-stage codegen can emit for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single wide feature table generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries keep per-case state, so use RocksDB to let it grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "riskloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the Spark UI disabled. ``master`` defaults to ``spark-submit``'s.

    Jobs produce the same results in any other session; they only require ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
