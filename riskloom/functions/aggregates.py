"""Aggregate expressions that depend on the data type of the input column."""

from pyspark.sql.types import BooleanType, DataType, DateType, NumericType

from riskloom.functions.scalars import as_double
from riskloom.functions.sql import number


def to_numeric(value: str, data_type: DataType) -> str:
    """Convert to a double for means and medians: epoch days for dates, null for strings."""
    if isinstance(data_type, DateType):
        return as_double(f"unix_date({value})")
    if isinstance(data_type, (NumericType, BooleanType)):
        return as_double(value)
    return number(None)


def from_numeric(statistic: str, data_type: DataType) -> str:
    """Convert a mean or median of dates back to a date, rounding down; leave others unchanged."""
    if isinstance(data_type, DateType):
        return f"date_from_unix_date(CAST(floor({statistic}) AS INT))"
    return statistic


def mean_of(value: str, data_type: DataType) -> str:
    """Return the mean of numbers or dates, or the fraction of true booleans; null for strings."""
    return from_numeric(f"avg({to_numeric(value, data_type)})", data_type)


def sum_of(value: str, data_type: DataType) -> str:
    """Sum numbers or count true booleans, defaulting to 0; return null for strings and dates.

    Integers are summed as doubles to avoid overflow on very large cases.
    """
    if isinstance(data_type, BooleanType):
        return f"count_if({value})"
    if isinstance(data_type, NumericType):
        return f"coalesce(sum({as_double(value)}), 0D)"
    return number(None)
