"""Tables partitioned by fold or scorer, so that each partition can be read independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lit,
    ltrim,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from riskloom.columns import CASE_ID, FOLD, SCORE, SCORER, TARGET
from riskloom.sources.csv_files import CSV_OPTIONS, SCORE_FILE_SCHEMA, read_csv
from riskloom.sources.workspace import Workspace, table_writer


@dataclass(frozen=True)
class FoldTables:
    """Cases partitioned by fold, so that filters on the fold use partition pruning."""

    cases: DataFrame

    @classmethod
    def write(cls, workspace: Workspace, name: str, df: DataFrame) -> "FoldTables":
        """Write all columns of ``df``. Cases with a null fold are excluded from training sets."""
        path = workspace.publish(name, table_writer(df).partitionBy(FOLD).parquet)
        return cls(workspace.spark.read.schema(df.schema).parquet(path))

    def held_out(self, fold: int) -> DataFrame:
        """Return the validation set: the cases in ``fold``."""
        return self.cases.filter(col(FOLD) == fold)

    def training(self, fold: int) -> DataFrame:
        """Return the training set: the cases in all folds except ``fold``."""
        return self.cases.filter(col(FOLD) != fold)

    def sizes(self, n_folds: int) -> DataFrame:
        """Count validation and training cases and defaults per fold, including empty folds."""
        fold_structs = ", ".join(
            f"struct({fold} AS {FOLD}, "
            f"count_if({FOLD} = {fold}) AS n_valid, "
            f"count_if({FOLD} = {fold} AND {TARGET} = 1) AS n_valid_defaults, "
            f"count_if({FOLD} != {fold}) AS n_train, "
            f"count_if({FOLD} != {fold} AND {TARGET} = 1) AS n_train_defaults)"
            for fold in range(n_folds)
        )
        return self.cases.selectExpr(f"array({fold_structs}) AS folds").select(
            inline("folds")
        )


def write_scorer_tables(df: DataFrame, path: str) -> None:
    """Write a Parquet table partitioned by scorer."""
    _with_folder_names(df).write.partitionBy(SCORER).parquet(path)


def read_scorer_tables(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table written by ``write_scorer_tables``."""
    return _with_scorer_names(spark.read.schema(schema).parquet(path)).select(
        *schema.names
    )


def write_scorer_files(scores: DataFrame, path: str) -> None:
    """Write CSV score files partitioned by scorer and sorted by ``case_id``."""
    sorted_df = _with_folder_names(scores.select(SCORER, CASE_ID, SCORE)).orderBy(
        SCORER, CASE_ID
    )
    sorted_df.write.options(**CSV_OPTIONS).partitionBy(SCORER).csv(path)


def read_scorer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the score files written by ``write_scorer_files``."""
    scores = read_csv(spark, path, f"{SCORE_FILE_SCHEMA}, {SCORER} string")
    return _with_scorer_names(scores).select(SCORER, CASE_ID, SCORE)


def _with_folder_names(df: DataFrame) -> DataFrame:
    """URL-encode scorer names as ASCII. A ``~`` prefix escapes those Spark might read as null."""
    prefix = when(col(SCORER).rlike("^[A-Za-z0-9]"), "").otherwise("~")
    return df.withColumn(SCORER, concat(prefix, url_encode(SCORER)))


def _with_scorer_names(df: DataFrame) -> DataFrame:
    return df.withColumn(SCORER, url_decode(ltrim(SCORER, lit("~"))))
