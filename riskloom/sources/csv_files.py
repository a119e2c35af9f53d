"""Read and write CSV files with a header: score files, feature lists and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.columns import CASE_ID, SCORE

SCORE_FILE_SCHEMA = f"{CASE_ID} bigint, {SCORE} double"
IMPORTANCE_SCHEMA = "feature string, gain double, splits double"

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or a malformed row.

    Set ``multiline`` if values may contain line breaks; each file is then read by a single task.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(
        path, schema, enforceSchema=False, mode="FAILFAST", multiLine=multiline
    )


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    single_file: bool = False,
) -> None:
    """Write CSV sorted by ``order_by`` across files in name order. Nulls become empty fields."""
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = (
            df.sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
        )
    df.write.options(**CSV_OPTIONS).csv(path)


def read_score_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file or a score template."""
    return read_csv(spark, path, SCORE_FILE_SCHEMA)


def write_score_file(scores: DataFrame, path: str) -> None:
    """Write ``case_id,score`` and no other column, in case order."""
    write_csv(scores.select(CASE_ID, SCORE), path, [CASE_ID])
