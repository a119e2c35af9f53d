"""Jobs that ingest raw source files and write cleaned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from riskloom.columns import CASE_ID, MONTH, WEEK
from riskloom.distributed.actions import (
    create_local_dataframe,
    map_concurrently,
    materialize,
)
from riskloom.distributed.skew import prepare_lookup_join
from riskloom.functions.sql import quote_identifiers
from riskloom.operators.cases import dedupe_by_key, slice_rows
from riskloom.operators.casting import (
    cast_and_observe_counts,
    downcast_numeric,
    find_narrowest_types,
    rejected_values,
)
from riskloom.operators.profile import compute_control_totals
from riskloom.operators.reshape import COLUMN_NAME, select_features
from riskloom.operators.unions import (
    TABLE_NAME,
    build_report_per_table,
    union_train_test,
)
from riskloom.sources.catalog import (
    ALL_TABLES,
    APPLICATIONS,
    BASE,
    CONTRACTS,
    CORE_TABLES,
    STATIC,
    Catalog,
)
from riskloom.sources.filesystem import FileSystem
from riskloom.sources.shards import scan_shards
from riskloom.sources.workspace import Workspace


def ingest_raw_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tables: Sequence[str] = CORE_TABLES,
) -> DataFrame:
    """Cast every raw table by column suffix and save it to the ``typed`` data directory.

    No rows are dropped. Values that fail the cast become null and are recorded in
    ``rejected_values``. Returns one row per table and column with its type and null counts. Counts
    are observed during the write, so only columns with rejected values are scanned again.
    """
    catalog = Catalog(spark, data_dir, tables)
    workspace = Workspace(spark, work_dir)
    table_names = [BASE, *catalog.source_names]

    def cast_and_save(name: str) -> list[tuple]:
        observation = Observation()
        typed_df = workspace.save(
            f"typed/{name}", cast_and_observe_counts(catalog.raw(name), observation)
        )
        metrics = observation.get
        return [
            (
                name,
                *name_and_type,
                metrics["n_rows"],
                metrics["n_rows"] - n_after,
                n_before - n_after,
            )
            for name_and_type, n_before, n_after in zip(
                typed_df.dtypes, metrics["before"], metrics["after"], strict=True
            )
        ]

    column_stats = [
        row
        for rows in map_concurrently(spark, cast_and_save, table_names)
        for row in rows
    ]

    def find_rejected_values(name: str) -> DataFrame:
        failed_columns = [
            column
            for table, column, *_, n_rejected in column_stats
            if table == name and n_rejected
        ]
        return rejected_values(
            select_features(catalog.raw(name), failed_columns, reserved=[CASE_ID])
        )

    workspace.save(
        "rejected_values",
        build_report_per_table(spark, table_names, find_rejected_values),
    )
    schema_prefix = f"{TABLE_NAME} string, {COLUMN_NAME} string, data_type string"
    return create_local_dataframe(
        spark,
        column_stats,
        f"{schema_prefix}, n_rows long, n_null long, n_rejected long",
    )


def import_deliveries(
    spark: SparkSession, delivery_dir: str, data_dir: str
) -> DataFrame:
    """Build a data directory from files laid out as ``train/train_<table>[_<shard>].parquet``.

    The ``test`` directory has the same layout but no labels, and is unioned with the train rows by
    name. Column names are lowercased; types and values are unchanged. A rerun overwrites the tables.
    Returns each column's source name, row counts, and written type, null count and control total.
    """
    fs = FileSystem(spark)
    workspace = Workspace(spark, data_dir)
    file_stems = {BASE: "base"} | {name: name for name in ALL_TABLES}

    def build_glob(split: str, name: str) -> str:
        return (
            f"{delivery_dir}/{split}/{split}_{file_stems[name]}{{.parquet,_*.parquet}}"
        )

    def normalize_column_names(df: DataFrame) -> DataFrame:
        return df.toDF(*map(str.lower, df.columns)).withColumnRenamed("month", MONTH)

    def import_table(name: str) -> DataFrame:
        train_df = scan_shards(spark, build_glob("train", name), typed=False)
        table_df = normalize_column_names(train_df)
        if fs.glob(build_glob("test", name)):
            test_df = scan_shards(spark, build_glob("test", name), typed=False)
            table_df = union_train_test(table_df, normalize_column_names(test_df))
        source_name_map = map_from_arrays(lit(table_df.columns), lit(train_df.columns))
        n_train_rows = lit(train_df.count()).cast("bigint")
        return compute_control_totals(workspace.save(name, table_df)).select(
            COLUMN_NAME,
            source_name_map[col(COLUMN_NAME)].alias("delivered_name"),
            "data_type",
            n_train_rows.alias("n_train_rows"),
            (col("n_rows") - n_train_rows).alias("n_test_rows"),
            "n_null",
            "control_total",
        )

    table_names = [
        name
        for name in file_stems
        if name == BASE or fs.glob(build_glob("train", name))
    ]
    return build_report_per_table(spark, table_names, import_table)


def stack_train_and_test(
    spark: SparkSession,
    train_pattern: str,
    test_pattern: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Union the train and test data into one typed table, ``cases``, with a nullable label.

    The test data is projected onto the train columns by name; the job fails if one is missing.
    """
    combined_df = union_train_test(
        scan_shards(spark, train_pattern), scan_shards(spark, test_pattern)
    )
    return Workspace(spark, work_dir).save("cases", combined_df)


def restrict_history_to_base(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tables: Sequence[str] = CORE_TABLES,
) -> DataFrame:
    """Semi-join each static and history table to the base cases and save ``restricted/<table>``.

    This drops withdrawn cases. Returns one row per table with counts of retained and dropped data.
    """
    catalog = Catalog(spark, data_dir, tables)
    workspace = Workspace(spark, work_dir)
    base_df = catalog.raw(BASE).select(CASE_ID)
    table_names = catalog.source_names
    filter_to_base = prepare_lookup_join(base_df, [CASE_ID], "left_semi")

    def save_and_tag_keys(name: str) -> DataFrame:
        input_df = catalog.raw(name)
        filtered_df = filter_to_base(input_df).selectExpr(
            *quote_identifiers(input_df.columns)
        )
        written_df = workspace.save(f"restricted/{name}", filtered_df).selectExpr(
            CASE_ID, "true AS written"
        )
        return written_df.union(input_df.selectExpr(CASE_ID, "false"))

    rows_per_case_df = (
        build_report_per_table(spark, table_names, save_and_tag_keys)
        .groupBy(TABLE_NAME, CASE_ID)
        .agg(expr("count_if(NOT written) AS n"), expr("count_if(written) AS n_kept"))
    )
    placeholder_rows_df = create_local_dataframe(
        spark, zip(table_names), f"{TABLE_NAME} string"
    )
    return (
        rows_per_case_df.unionByName(placeholder_rows_df, allowMissingColumns=True)
        .groupBy(TABLE_NAME)
        .agg(
            expr("coalesce(sum(n), 0) AS n_rows"),
            expr("coalesce(sum(n_kept), 0) AS n_kept_rows"),
            expr("count_if(n_kept > 0) AS n_kept_cases"),
            expr("count_if(n_kept = 0) AS n_orphan_cases"),
            expr(f"{base_df.count()} - count_if(n_kept > 0) AS n_cases_without_rows"),
            expr("coalesce(max(n_kept), 0) AS max_rows_per_case"),
        )
    )


def slice_data_folder(
    spark: SparkSession,
    data_dir: str,
    target_dir: str,
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Write a smaller data directory for trial runs, using cases ``[start:stop]`` in time order.

    Static and history tables are filtered to exactly those cases. Returns the selected cases.
    """
    catalog = Catalog(spark, data_dir, ALL_TABLES)
    workspace = Workspace(spark, target_dir)
    cases_df = workspace.save(
        BASE, slice_rows(catalog.raw(BASE), [WEEK, CASE_ID], start, stop)
    )
    filter_to_cases = prepare_lookup_join(
        cases_df.select(CASE_ID), [CASE_ID], "left_semi"
    )

    def filter_and_save(name: str) -> None:
        df = catalog.raw(name)
        workspace.save(
            name, filter_to_cases(df).selectExpr(*quote_identifiers(df.columns))
        )

    map_concurrently(spark, filter_and_save, catalog.source_names)
    return cases_df


def dedupe_static_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the static table, whose source batches overlap, to one unmodified row per case."""
    return dedupe_by_key(Catalog(spark, data_dir).raw(STATIC), count_as="n_copies")


def narrow_numeric_types(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tables: Sequence[str] = (STATIC, APPLICATIONS, CONTRACTS),
) -> DataFrame:
    """Downcast numeric columns to the smallest types that fit and save as ``narrow/<table>``.

    Returns one row per numeric column with its range and its old and new type.
    """
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, work_dir)

    def downcast_and_save(name: str) -> DataFrame:
        types_df = materialize(find_narrowest_types(catalog.raw(name)))
        workspace.save(f"narrow/{name}", downcast_numeric(catalog.raw(name), types_df))
        return types_df

    return build_report_per_table(spark, tables, downcast_and_save)
