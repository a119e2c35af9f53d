"""Aggregate history tables to one row per case."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit
from pyspark.sql.types import DataType

from riskloom.columns import CASE_ID, ROW_INDEX_COLUMNS, require_columns
from riskloom.distributed.ordering import exact_quantiles
from riskloom.distributed.skew import HOT_KEY_ROW_THRESHOLD, find_hot_keys
from riskloom.functions.aggregates import to_numeric, from_numeric, mean_of, sum_of
from riskloom.functions.sql import alias, array, quote

AGG_FUNCTIONS = ("min", "max", "mean", "sum", "count", "median", "last")

# Default aggregate functions by column name suffix, in output order:
# amounts and arrears, dates, masked categoricals, other columns.
_FUNCTIONS_BY_SUFFIX = {
    ("a", "p"): ("max", "last", "mean"),
    ("d",): ("max", "last", "mean"),
    ("m",): ("max", "last"),
    ("l", "t"): ("max", "last"),
}
_ROW_INDEX_FUNCTIONS = ("max", "last")


@dataclass(frozen=True)
class Aggregate:
    """An aggregation of one history column, named ``<func>_<column>`` unless ``rename`` is set."""

    func: str
    column: str
    rename: str | None = None

    def __post_init__(self):
        if self.func not in (*AGG_FUNCTIONS, "distinct"):
            raise ValueError(
                f"unknown aggregate {self.func!r}; choose from {AGG_FUNCTIONS}"
            )

    @property
    def name(self) -> str:
        """The name of the output column."""
        return self.rename or f"{self.func}_{self.column}"


def build_aggregates_from_spec(
    spec: Mapping[str, Sequence[str]], name_template: str = "{func}_{column}"
) -> list[Aggregate]:
    """Build aggregates from a column-to-functions mapping.

    ``name_template`` may also use ``{FUNC}`` for the upper-case function name.
    """
    return [
        Aggregate(
            func,
            column,
            name_template.format(func=func, FUNC=func.upper(), column=column),
        )
        for column, functions in spec.items()
        for func in functions
    ]


def infer_aggregates_by_suffix(
    columns: Sequence[str], key: str = CASE_ID
) -> list[Aggregate]:
    """Infer default aggregates from column names, skipping unrecognised columns."""
    value_cols = [name for name in columns if name != key]
    column_groups = [
        ([name for name in value_cols if name.lower().endswith(suffixes)], functions)
        for suffixes, functions in _FUNCTIONS_BY_SUFFIX.items()
    ]
    column_groups.append(
        (
            [name for name in value_cols if name in ROW_INDEX_COLUMNS],
            _ROW_INDEX_FUNCTIONS,
        )
    )
    return [
        Aggregate(func, name)
        for names, funcs in column_groups
        for func in funcs
        for name in names
    ]


def roll_up(
    history_df: DataFrame,
    aggregates: Sequence[Aggregate],
    key: str = CASE_ID,
    order: Sequence[str] | None = None,
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Aggregate a typed table or stream to one row per key, in one shuffle of partial aggregates.

    * ``count`` counts non-null values. ``min``, ``max``, ``mean`` and ``median`` ignore nulls and
      return null if there are no values; ``sum`` returns 0 in that case.
    * ``last`` is the value in the last row by ``order``, even if null. The default order is the
      table's row index, so the result does not depend on row order in the files.
    * Strings compare bytewise, booleans count as 0 and 1, and mean dates round down. A function
      that does not apply to the column type, such as the mean of strings, returns null.
    * ``distinct`` counts distinct values and suits low-cardinality columns, such as a shard.
    * ``median`` is exact regardless of the row count per key, and is not supported on streams.
    """
    require_columns(
        history_df, [key, *(agg.column for agg in aggregates)], "the history table"
    )
    types = {field.name: field.dataType for field in history_df.schema}
    last_columns = _get_columns_for_function(aggregates, "last")
    median_columns = _get_columns_for_function(aggregates, "median")

    agg_exprs, output_exprs = [], [quote(key)]
    for agg in aggregates:
        if agg.func == "last":
            output_exprs.append(
                alias(f"_last.value_{last_columns.index(agg.column)}", agg.name)
            )
        elif agg.func == "median":
            median = f"_medians[{median_columns.index(agg.column)}]"
            output_exprs.append(
                alias(from_numeric(median, types[agg.column]), agg.name)
            )
        else:
            agg_exprs.append(
                alias(_mergeable_agg_sql(agg, types[agg.column]), agg.name)
            )
            output_exprs.append(quote(agg.name))
    if last_columns:
        order = order or [name for name in ROW_INDEX_COLUMNS if name in types]
        agg_exprs.append(alias(_last_row_sql(order, last_columns), "_last"))

    if median_columns:
        measures = [to_numeric(quote(name), types[name]) for name in median_columns]
        aggregated_df = _aggregate_with_medians(
            history_df, key, agg_exprs, measures, hot_rows
        )
    else:
        aggregated_df = _aggregate_by_key(history_df, key, agg_exprs)
    return aggregated_df.selectExpr(*output_exprs)


def _get_columns_for_function(aggregates: Sequence[Aggregate], func: str) -> list[str]:
    return list(dict.fromkeys(agg.column for agg in aggregates if agg.func == func))


def _mergeable_agg_sql(aggregate: Aggregate, data_type: DataType) -> str:
    quoted_col = quote(aggregate.column)
    if aggregate.func == "mean":
        return mean_of(quoted_col, data_type)
    if aggregate.func == "sum":
        return sum_of(quoted_col, data_type)
    if aggregate.func == "distinct":
        return f"CAST(size(collect_set({quoted_col})) AS BIGINT)"
    return f"{aggregate.func}({quoted_col})"


def _last_row_sql(order: Sequence[str], columns: Sequence[str]) -> str:
    """Build one struct aggregate for all last values, so rows are compared once, not per column."""
    if not order:
        raise ValueError("last needs an order: the table has no row index")
    fields = [f"{quote(name)} AS order_{index}" for index, name in enumerate(order)]
    fields += [f"{quote(name)} AS value_{index}" for index, name in enumerate(columns)]
    return f"max(struct({', '.join(fields)}))"


def _aggregate_by_key(df: DataFrame, key: str, agg_exprs: Sequence[str]) -> DataFrame:
    if not agg_exprs:
        return df.select(key).distinct()
    return df.groupBy(key).agg(*map(expr, agg_exprs))


def _aggregate_with_medians(
    history_df: DataFrame,
    key: str,
    agg_exprs: Sequence[str],
    measures: Sequence[str],
    hot_rows: int,
) -> DataFrame:
    """Aggregate by key and add ``_medians``, an array with the median of each measure.

    A regular median buffers all values of a key in one task. To handle skew, hot keys are excluded
    from it and their medians are computed with a distributed sort.
    """
    if history_df.isStreaming:
        raise ValueError("a median cannot be kept current on a stream")
    hot_keys_df = find_hot_keys(history_df, [key], hot_rows)
    if hot_keys_df is None:
        medians_sql = array((_median(measure) for measure in measures), "DOUBLE")
        return _aggregate_by_key(
            history_df, key, [*agg_exprs, alias(medians_sql, "_medians")]
        )

    flagged_df = history_df.join(
        broadcast(hot_keys_df.withColumn("_hot", lit(True))), key, "left"
    )
    medians_sql = array(
        (_median(f"IF(_hot, NULL, {measure})") for measure in measures), "DOUBLE"
    )
    hot_medians_df = _compute_hot_key_medians(
        history_df.join(broadcast(hot_keys_df), key, "left_semi"), key, measures
    )
    return (
        _aggregate_by_key(flagged_df, key, [*agg_exprs, alias(medians_sql, "_medians")])
        .join(broadcast(hot_medians_df), key, "left")
        .withColumn("_medians", coalesce("_hot_medians", "_medians"))
    )


def _median(measure: str) -> str:
    """Build SQL equivalent to Spark's ``median``, avoiding its codegen for every shuffled key."""
    values = f"collect_list({measure})"
    low, high = (
        f"get(sort_array({values}), int((size({values}) - {n}) DIV 2))" for n in (1, 0)
    )
    return f"IF({low} = {high}, {low}, {low} / 2 + {high} / 2)"


def _compute_hot_key_medians(
    df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    explode_sql = f"posexplode({array(measures, 'DOUBLE')}) AS (_no, _value)"
    values_df = df.selectExpr(quote(key), explode_sql)
    medians_df = exact_quantiles(values_df, [key, "_no"], "_value", {"_median": 0.5})
    pivot_exprs = (
        f"max(IF(_no = {index}, _median, NULL))" for index in range(len(measures))
    )
    return _aggregate_by_key(
        medians_df, key, [alias(array(pivot_exprs, "DOUBLE"), "_hot_medians")]
    )
