"""Row-level derived features: day offsets, calendar fields and ratios."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.columns import DECISION_DATE, date_columns, numeric_or_boolean_columns
from riskloom.functions.scalars import days_since, ratio
from riskloom.functions.sql import number, quote
from riskloom.operators.reshape import with_expressions

log = logging.getLogger(__name__)

MONTH_DECISION = "month_decision"
WEEKDAY_DECISION = "weekday_decision"
CALENDAR_FEATURES = (MONTH_DECISION, WEEKDAY_DECISION)


class Ratio(NamedTuple):
    """A feature defined as one column divided by another."""

    name: str
    dividend: str
    divisor: str


def add_calendar_features(df: DataFrame, anchor: str = DECISION_DATE) -> DataFrame:
    """Add the month (1 to 12) and weekday (Monday is 1) of the decision date."""
    date_col = quote(anchor)
    calendar_exprs = {
        MONTH_DECISION: f"month({date_col})",
        WEEKDAY_DECISION: f"weekday({date_col}) + 1",
    }
    return with_expressions(df, calendar_exprs)


def dates_to_days(df: DataFrame, anchor: str = DECISION_DATE) -> DataFrame:
    """Convert date features to day offsets from the decision date; earlier dates are negative."""
    date_cols = [name for name in date_columns(df) if name != anchor]
    return with_expressions(
        df, {name: days_since(quote(name), quote(anchor)) for name in date_cols}
    )


def add_ratio_features(df: DataFrame, ratios: Sequence[Ratio]) -> DataFrame:
    """Add ratio features in order, so later ratios can reference earlier ones.

    A ratio is null where an operand is null, the divisor is 0 or the result is not finite. The
    whole column is null if an operand is not a numeric feature.
    """
    numeric_cols = set(numeric_or_boolean_columns(df))
    pending_exprs: dict[str, str] = {}
    for name, dividend, divisor in ratios:
        if dividend in pending_exprs or divisor in pending_exprs:
            df = with_expressions(df, pending_exprs)
            pending_exprs = {}
        if dividend in numeric_cols and divisor in numeric_cols:
            pending_exprs[name] = ratio(quote(dividend), quote(divisor))
        else:
            log.warning(
                "ratio %s is null: %s or %s is not a number", name, dividend, divisor
            )
            pending_exprs[name] = number(None)
        numeric_cols.add(name)
    return with_expressions(df, pending_exprs)
