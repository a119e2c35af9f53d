"""Assemble features into one fixed-order array of doubles per case.

Encoded tables can have thousands of values per case. A single array column is cheaper to plan,
shuffle and store, and can be passed directly to NumPy and MLlib.

Spark still writes, reads and converts arrays element by element. Between steps, each array is
therefore packed into a single binary value that can be copied in one operation.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructField, StructType

from riskloom.columns import (
    RESERVED_COLUMNS,
    categorical_columns,
    numeric_or_boolean_columns,
    require_columns,
)
from riskloom.distributed.actions import create_local_dataframe, run_concurrently
from riskloom.functions import kernels
from riskloom.functions.scalars import level, coalesce_to_zero
from riskloom.functions.sql import alias, quote, quote_identifiers
from riskloom.operators.encoding import OneHotEncoding
from riskloom.operators.scaling import CLIP_LIMIT, ColumnScale, Standardizer

FEATURES = "features"

_LAYOUT_SCHEMA = (
    "position int, column_name string, source_column string, level_value string, "
    "mean double, std double"
)


class FeatureSlot(NamedTuple):
    """An optionally scaled array element: numeric, or a one-hot indicator if ``level`` is set."""

    name: str
    source: str
    level: str | None
    scale: ColumnScale | None


@dataclass(frozen=True)
class MatrixLayout:
    """Layout of zero-imputed numeric features and one-hot indicators, sorted bytewise by name."""

    slots: tuple[FeatureSlot, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scale_numbers: bool = False,
        scale_indicators: bool = False,
        category_stride: int = 1,
    ) -> "MatrixLayout":
        """Fit a layout covering the numeric, boolean and string features of ``df``.

        Scaling standardises and clips the values. ``category_stride=n`` uses only every n-th
        categorical column, which limits the input width for small models.
        """
        numeric_cols = numeric_or_boolean_columns(df)
        categorical_cols = categorical_columns(df)[::category_stride]
        scales, indicators = run_concurrently(
            df.sparkSession,
            lambda: Standardizer.fit(df, numeric_cols).scales if scale_numbers else {},
            lambda: (
                OneHotEncoding.fit(df, categorical_cols).indicators
                if categorical_cols
                else ()
            ),
        )
        slots = [
            FeatureSlot(name, name, None, scales.get(name)) for name in numeric_cols
        ]
        for name, source, value, share in indicators:
            scale = (
                ColumnScale(share, math.sqrt(share * (1 - share)))
                if scale_indicators
                else None
            )
            slots.append(FeatureSlot(name, source, value, scale))
        return cls(tuple(sorted(slots, key=lambda slot: (slot.name, slot.source))))

    @property
    def names(self) -> list[str]:
        """Feature names in array order."""
        return [slot.name for slot in self.slots]

    def transform(
        self, df: DataFrame, output: str = FEATURES, packed: bool = False
    ) -> DataFrame:
        """Return the reserved columns and the feature array. Input column order does not matter.

        The array is built even if only the reserved columns are selected, so persist it for reuse.
        """
        require_columns(
            df, sorted({slot.source for slot in self.slots}), "the feature table"
        )
        numeric_exprs = {}
        level_positions = {}
        scales = np.empty((3, len(self.slots)))
        for position, slot in enumerate(self.slots):
            scales[:, position] = (
                (*slot.scale, CLIP_LIMIT) if slot.scale else (0, 1, np.inf)
            )
            if slot.level is None:
                numeric_exprs[position] = coalesce_to_zero(quote(slot.source))
            else:
                level_positions.setdefault(level(quote(slot.source)), {})[
                    slot.level
                ] = position
        assemble_features = partial(
            kernels.lay_out,
            numbers=np.array(list(numeric_exprs), np.intp),
            categories=list(level_positions.values()),
            scales=scales,
            output=output,
            packed=packed,
        )
        reserved = [name for name in RESERVED_COLUMNS if name in df.columns]
        source_exprs = (
            alias(sql, f"_{index}")
            for index, sql in enumerate([*numeric_exprs.values(), *level_positions])
        )
        fields = [*(df.schema[name] for name in reserved), _array_field(output, packed)]
        return df.selectExpr(*quote_identifiers(reserved), *source_exprs).mapInArrow(
            assemble_features, StructType(fields)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the ordered feature names and fitted scales for storage with the matrix."""
        rows = (
            (position, name, source, value, *(scale or (None, None)))
            for position, (name, source, value, scale) in enumerate(self.slots)
        )
        return create_local_dataframe(spark, rows, _LAYOUT_SCHEMA)

    @classmethod
    def from_table(cls, layout_df: DataFrame) -> "MatrixLayout":
        """Restore a layout from the output of ``to_table``."""
        slots = (
            FeatureSlot(
                name, source, value, None if mean is None else ColumnScale(mean, std)
            )
            for _, name, source, value, mean, std in sorted(layout_df.collect())
        )
        return cls(tuple(slots))


def pack_arrays(df: DataFrame, column: str = FEATURES) -> DataFrame:
    """Pack a column of equal-length, null-free arrays into binary. No-op if already packed."""
    return _convert_array_column(df, column, packed=True)


def unpack_arrays(df: DataFrame, column: str = FEATURES) -> DataFrame:
    """Unpack a binary column into arrays of doubles. No-op if already unpacked."""
    return _convert_array_column(df, column, packed=False)


def _convert_array_column(df: DataFrame, column: str, packed: bool) -> DataFrame:
    if (df.schema[column].dataType == BinaryType()) == packed:
        return df
    fields = [
        _array_field(column, packed) if field.name == column else field
        for field in df.schema
    ]
    return df.mapInArrow(
        partial(kernels.repack, column=column, packed=packed), StructType(fields)
    )


def _array_field(name: str, packed: bool) -> StructField:
    return StructField(name, BinaryType() if packed else ArrayType(DoubleType()))
