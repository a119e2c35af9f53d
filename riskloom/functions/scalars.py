"""Row-level expressions that take and return SQL strings.

Null is the only representation of a missing value in this library. None of these expressions
raises on invalid data, whether or not the session runs in ANSI mode.
"""

from collections.abc import Iterable, Sequence

from riskloom.columns import TARGET
from riskloom.functions.sql import number, text

# The categorical level that represents a missing value.
MISSING_LEVEL = "nan"

# Match exactly yyyy-MM-dd. A plain cast would also accept "2021", "2021-1-5" or trailing text.
_ISO_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def as_double(value: str) -> str:
    """Cast a number or boolean to a double; true becomes 1."""
    return f"CAST({value} AS DOUBLE)"


def is_finite(value: str) -> str:
    """Check that a number is finite. Spark orders NaN above infinity, so one test covers both."""
    return f"abs({value}) < CAST('inf' AS DOUBLE)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def coalesce_to_zero(value: str) -> str:
    """Cast a number or boolean to a double, replacing null with 0."""
    return f"coalesce({as_double(value)}, 0D)"


def level(value: str) -> str:
    """Cast a categorical value to a string, replacing null with ``MISSING_LEVEL``."""
    return f"coalesce(CAST({value} AS STRING), {text(MISSING_LEVEL)})"


def parse_iso_date(value: str) -> str:
    """Parse a yyyy-MM-dd string as a date, returning null if it is invalid."""
    return (
        f"IF({value} RLIKE {text(_ISO_DATE_PATTERN)}, try_cast({value} AS DATE), NULL)"
    )


def days_since(date: str, reference_date: str) -> str:
    """Return the days from ``reference_date`` to ``date``; negative if ``date`` is earlier."""
    return f"CAST(datediff({date}, {reference_date}) AS BIGINT)"


def ratio(dividend: str, divisor: str) -> str:
    """Return the quotient, or null if an operand is null or the result is not finite."""
    return finite_or_null(f"try_divide({as_double(dividend)}, {as_double(divisor)})")


def clip(value: str, low: float, high: float) -> str:
    """Clip a non-null number to ``[low, high]``."""
    return f"least(greatest({value}, {number(low)}), {number(high)})"


def row_mean(values: Sequence[str]) -> str:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    count = " + ".join(f"CAST({value} IS NOT NULL AS INT)" for value in values)
    mean = f"try_divide({total}, {count})"
    if len(values) == 1:
        return mean
    # Clip to the input range, since rounding error can push the mean of equal values outside it.
    values_sql = ", ".join(values)
    return f"least(greatest({mean}, least({values_sql})), greatest({values_sql}))"


def array_mean(values: str) -> str:
    """Return the mean of an array of non-null doubles, or null if it is empty."""
    return (
        f"try_divide(aggregate({values}, 0D, (total, x) -> total + x), size({values}))"
    )


def scale_odds(probability: str, factor: float) -> str:
    """Return the probability after multiplying its odds by a positive ``factor``."""
    if factor == 1:
        return probability
    odds_against = f"(try_divide(1D, {probability}) - 1) / {number(factor)}"
    return f"coalesce(1 / (1 + {odds_against}), 0D)"


def apply_score_penalty(
    score: str, gate_value: str, threshold: str, decrease: str, floor: str
) -> str:
    """Return ``max(score - decrease, floor)`` if ``gate_value < threshold``, else ``score``."""
    return (
        f"IF({score} IS NOT NULL AND {gate_value} < {threshold}, "
        f"greatest({score} - {decrease}, {floor}), {score})"
    )


def is_labelled(label: str = TARGET) -> str:
    """Check whether the outcome is known (0 repaid, 1 default). The result is never null."""
    return f"({label} IS NOT NULL AND {label} IN (0, 1))"


def is_in(value: str, integers: Iterable[int]) -> str:
    """Build an ``IN`` predicate over integers that can be pushed down to Parquet scans."""
    literals_sql = ", ".join(f"{integer}L" for integer in integers)
    return f"{value} IN ({literals_sql})" if literals_sql else "false"
