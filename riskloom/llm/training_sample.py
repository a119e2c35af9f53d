"""Utilities for fitting a small model on a bounded sample of labelled texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, xxhash64

from riskloom.distributed.actions import create_local_dataframe
from riskloom.llm.frames import doc_id, map_batches, text_or_empty
from riskloom.llm.kernels import fitting

Parameters = dict[str, np.ndarray]

_PARAMETERS_SCHEMA = "name string, value binary"


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample's document count and total bytes. Texts are never truncated."""

    max_documents: int = 20_000
    max_bytes: int = 24 * 1024 * 1024
    seed: int = 0


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, based on the CRC-32 of its ID."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0


def dedupe_labels(labels: DataFrame) -> DataFrame:
    """Drop nulls and return the highest ``label`` for each ``doc_id``."""
    valid_labels = labels.select(doc_id(), col("label").cast("int")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, fit_fn: Callable, *args
) -> Parameters:
    """Run ``fit_fn(texts, labels, *args)`` on an executor and collect the arrays it returns.

    The sample and its order are determined by the IDs and the seed, so training is reproducible.
    """
    hashed_labels = dedupe_labels(labels).withColumn(
        "draw", xxhash64(lit(limits.seed), "doc_id")
    )
    sampled_labels = broadcast(
        hashed_labels.orderBy("draw").limit(limits.max_documents)
    )
    sample = docs.select(doc_id(), text_or_empty()).join(sampled_labels, "doc_id")
    sorted_sample = (
        sample.repartition(1)
        .sortWithinPartitions("draw", "text")
        .select("label", "text")
    )
    parameters_df = map_batches(
        sorted_sample,
        fitting.fit_within,
        _PARAMETERS_SCHEMA,
        limits.max_bytes,
        fit_fn,
        *args,
    )
    # Spark starts no Python task for an empty sample, so fall back to fitting on the driver.
    return _collect_parameters(parameters_df) or fit_fn(
        pa.array([], pa.string()), np.zeros(0, np.int64), *args
    )


def save_parameters(spark: SparkSession, parameters: Parameters, path: str) -> None:
    """Write model parameters as Parquet to a new directory."""
    rows = [
        (name, fitting.serialize_array(array)) for name, array in parameters.items()
    ]
    create_local_dataframe(spark, rows, _PARAMETERS_SCHEMA).write.parquet(path)


def load_parameters(spark: SparkSession, path: str) -> Parameters:
    """Load model parameters written by ``save_parameters``."""
    return _collect_parameters(spark.read.schema(_PARAMETERS_SCHEMA).parquet(path))


def _collect_parameters(parameters_df: DataFrame) -> Parameters:
    return {
        name: fitting.deserialize_array(value)
        for name, value in parameters_df.collect()
    }
