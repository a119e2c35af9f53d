"""Unions of DataFrames with mismatched column types, column order or missing columns."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
)

from riskloom.columns import TARGET, require_columns
from riskloom.distributed.actions import map_concurrently
from riskloom.functions.sql import alias, quote, quote_identifiers

TABLE_NAME = "table_name"


def union_relaxed(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening each column to a common type.

    The widening order is boolean, bigint, double, string. Spark's built-in union would reject a mix
    of booleans and numbers, and cast strings to numbers rather than the reverse. Missing columns
    are filled with null.
    """
    types_by_column: dict[str, set[DataType]] = {}
    for df in dfs:
        for field in df.schema:
            types_by_column.setdefault(field.name, set()).add(field.dataType)
    target_types = {
        name: _find_widest_type(types).simpleString()
        for name, types in types_by_column.items()
    }

    def align_schema(df: DataFrame) -> DataFrame:
        exprs = dict.fromkeys(target_types, "NULL") | {
            name: quote(name) for name in df.columns
        }
        return df.selectExpr(
            *[
                alias(f"CAST({expr} AS {target_types[name]})", name)
                for name, expr in exprs.items()
            ]
        )

    return reduce(DataFrame.union, map(align_schema, dfs))


def _find_widest_type(types: set[DataType]) -> DataType:
    types = types - {NullType()}
    if len(types) == 1:
        return types.pop()
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if types and all(
            isinstance(dtype, (BooleanType, base_type)) for dtype in types
        ):
            return widest_type
    return StringType()


def align_to_train(test: DataFrame, train: DataFrame, label: str = TARGET) -> DataFrame:
    """Select the non-label columns of ``train`` from ``test``, raising if any are missing."""
    columns = [name for name in train.columns if name != label]
    require_columns(test, columns, "the test table")
    return test.selectExpr(*quote_identifiers(columns))


def union_train_test(
    train: DataFrame, test: DataFrame, label: str = TARGET
) -> DataFrame:
    """Union train and test rows on the train columns. Test rows get a null label."""
    return union_relaxed([train, align_to_train(test, train, label)])


def build_report_per_table(
    spark: SparkSession, names: Sequence[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    """Build a report for each table concurrently and union them with a ``table_name`` column."""
    reports = map_concurrently(spark, build_report, names)
    return union_with_source_column(dict(zip(names, reports, strict=True)), TABLE_NAME)


def union_with_source_column(
    dfs: Mapping[str | int, DataFrame], column: str
) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that names each row's source."""
    tagged_dfs = (df.select(lit(name).alias(column), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, tagged_dfs)
