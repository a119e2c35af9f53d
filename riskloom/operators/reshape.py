"""Select, replace, unpivot and summarise the columns of wide tables."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, inline, posexplode_outer

from riskloom.columns import RESERVED_COLUMNS
from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions.sql import alias, array, quote, quote_identifiers, text

COLUMN_NAME = "column_name"
COLUMN_INDEX = "_column_no"


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in a single projection, given a mapping of name to SQL."""
    projection = {name: quote(name) for name in df.columns}
    projection.update({name: alias(sql, name) for name, sql in expressions.items()})
    return df.selectExpr(*projection.values()) if expressions else df


def select_features(
    df: DataFrame,
    keep: Collection[str] | None = None,
    drop: Collection[str] = (),
    reserved: Collection[str] = RESERVED_COLUMNS,
) -> DataFrame:
    """Select the reserved columns plus those in ``keep`` but not ``drop``, in schema order.

    Names must match exactly, and unknown names are ignored. ``keep=None`` means all columns.
    """
    selected_cols = set(df.columns if keep is None else keep) - set(drop) | set(
        reserved
    )
    return df.selectExpr(
        *quote_identifiers(name for name in df.columns if name in selected_cols)
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    value_type: str,
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column, casting to ``value_type`` and keeping nulls.

    Each column is identified by ``COLUMN_INDEX``, its position in ``columns``, which is cheaper to
    group and shuffle than its name. Call ``restore_column_names`` after reducing the row count.
    """
    values_sql = array(
        (f"CAST({quote(column)} AS {value_type})" for column in columns), value_type
    )
    # Build the array first: the narrow row keeps the rest of the stage in whole-stage codegen.
    array_df = df.selectExpr(*quote_identifiers(id_cols), alias(values_sql, "_values"))
    exploded_df = array_df.select(
        *id_cols, posexplode_outer("_values").alias(COLUMN_INDEX, value)
    )
    return exploded_df if columns else exploded_df.limit(0)


def restore_column_names(
    melted_df: DataFrame, columns: Sequence[str], name_col: str = COLUMN_NAME
) -> DataFrame:
    """Replace the column indices produced by ``melt`` with the column names."""
    name_lookup_sql = f"{array(map(text, columns), 'STRING')}[{COLUMN_INDEX}]"
    return with_expressions(
        melted_df, {COLUMN_INDEX: name_lookup_sql}
    ).withColumnRenamed(COLUMN_INDEX, name_col)


def reindex_by_columns(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join column names to statistics of melted values, adding a null row for missing columns.

    ``stats_df`` has at most one row per column, so the broadcast is bounded by the schema width.
    """
    schema = f"{COLUMN_INDEX} int, {COLUMN_NAME} string"
    names_df = create_local_dataframe(stats_df.sparkSession, enumerate(columns), schema)
    return names_df.join(broadcast(stats_df), COLUMN_INDEX, "left").drop(COLUMN_INDEX)


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per group and column in a single pass, without exploding the input.

    ``statistics`` maps output names to aggregate SQL, with ``{0}`` as the column placeholder.
    """

    def build_summary_sql(column: str, value: str) -> str:
        fields = (
            alias(template.format(value), name) for name, template in statistics.items()
        )
        return f"struct({alias(text(column), COLUMN_NAME)}, {', '.join(fields)})"

    if columns:
        summaries_sql = f"array({', '.join(build_summary_sql(column, quote(column)) for column in columns)})"
    else:
        summaries_sql = (
            f"array_repeat({build_summary_sql('', 'CAST(NULL AS DOUBLE)')}, 0)"
        )
    return (
        df.groupBy(*by)
        .agg(expr(alias(summaries_sql, "_rows")))
        .select(*by, inline("_rows"))
    )
