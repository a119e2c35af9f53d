"""Exact PCA on an array column, using one pass to fit and one to project."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions import kernels
from riskloom.functions.kernels import PACKED_DTYPE
from riskloom.operators.matrix import FEATURES

# The covariance matrix is decomposed on the driver; at this width it takes 512 MB.
MAX_WIDTH = 8_000

# Each task emits a width-by-width matrix, so large inputs are coalesced into fewer partitions.
MAX_FITTING_TASKS = 10_000

_MEAN_ROW = 0


@dataclass(frozen=True, eq=False)
class PrincipalAxes:
    """Fitted PCA model: the mean vector and orthonormal axes in descending order of variance.

    Each axis is oriented so that its largest-magnitude loading is positive.
    """

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, n_components: int, column: str = FEATURES
    ) -> "PrincipalAxes":
        """Fit the top ``n_components`` axes, capped at the array length. Nulls are not allowed."""
        features_df = df.select(column)
        first_row = features_df.first()
        values = first_row[0] if first_row else []
        # Shift by the first row for numerical stability: sums stay small even if means are large.
        origin = (np.array if isinstance(values, list) else np.frombuffer)(
            values, PACKED_DTYPE
        )
        if len(origin) > MAX_WIDTH:
            raise ValueError(
                f"cannot compress {len(origin)} columns; the limit is {MAX_WIDTH}"
            )
        if len(origin) == 0:
            return cls(origin, np.empty((0, 0)))

        gram = _compute_gram_matrix(features_df, origin)
        moments = gram / gram[0, 0]
        mean_offset = moments[0, 1:]
        _, eigenvectors = np.linalg.eigh(
            moments[1:, 1:] - np.outer(mean_offset, mean_offset)
        )
        axes = eigenvectors.T[::-1][:n_components]
        top_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        return cls(origin + mean_offset, axes * np.sign(top_loadings))

    def transform(
        self, df: DataFrame, output: str, column: str = FEATURES
    ) -> DataFrame:
        """Replace ``column`` with its centred projection onto the axes, without whitening."""
        passthrough_fields = [field for field in df.schema if field.name != column]
        schema = StructType(
            [*passthrough_fields, StructField(output, ArrayType(DoubleType()))]
        )
        project = partial(
            kernels.project, mean=self.mean, axes=self.axes, output=output
        )
        return df.select(
            *[field.name for field in passthrough_fields], column
        ).mapInArrow(project, schema)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model for reuse, with the mean as component 0 and the axes from 1."""
        rows = enumerate([self.mean, *self.axes], start=_MEAN_ROW)
        return create_local_dataframe(
            spark, rows, "component int, loadings array<double>"
        )

    @classmethod
    def from_table(cls, components_df: DataFrame) -> "PrincipalAxes":
        """Restore a model from the output of ``to_table``."""
        rows = _collect_sorted_matrix(components_df, "component", "loadings")
        return cls(rows[_MEAN_ROW], rows[_MEAN_ROW + 1 :])


def _compute_gram_matrix(features_df: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Compute a partial Gram matrix per partition, then sum them row by row on the executors."""
    schema = "row_no int, sums array<double>"
    gram_df = (
        features_df.coalesce(MAX_FITTING_TASKS)
        .mapInArrow(partial(kernels.gram_rows, origin=origin), schema)
        .repartition("row_no")
        .mapInArrow(partial(kernels.add_rows, width=len(origin) + 1), schema)
    )
    return _collect_sorted_matrix(gram_df, "row_no", "sums")


def _collect_sorted_matrix(df: DataFrame, order_by: str, column: str) -> np.ndarray:
    return np.stack(df.toArrow().sort_by(order_by)[column].to_numpy())
