"""Jobs that process external scorers' predictions. Duplicates count once; NaN is treated as null."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.columns import CASE_ID, PREDS, RESERVED_COLUMNS, SCORE
from riskloom.models.stacking import ModelTree, Node, run_tree
from riskloom.operators.scores import (
    Adjustment,
    adjust_scores,
    attach_labels,
    blend_mean,
    classify,
    compare_scorer_keys,
    dedupe_scores,
    fill_template,
    join_gate_scores,
    pivot_scorers,
    prediction_columns,
    scores_of,
)
from riskloom.operators.unions import union_with_source_column
from riskloom.plans.settings import (
    DEFAULT_ADJUSTMENT,
    BLENDED_SCORERS,
    GATE_SCORER,
    MAIN_SCORER,
)
from riskloom.sources.catalog import BASE, SCORES, TEMPLATE, Catalog
from riskloom.sources.csv_files import read_score_file
from riskloom.sources.partitioned import (
    read_scorer_files,
    read_scorer_tables,
    write_scorer_files,
    write_scorer_tables,
)
from riskloom.sources.workspace import Workspace

# Gamma has the same weight as alpha and beta combined.
BLEND_TREE = {
    0: Node(children=(4, 3)),
    4: Node(children=(1, 2)),
    1: Node(source="alpha"),
    2: Node(source="beta"),
    3: Node(source="gamma"),
}


def export_score_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each scorer's predictions as sorted CSV to ``score_files`` and read them back."""
    scores_df = dedupe_scores(Catalog(spark, data_dir).typed(SCORES)).withColumnRenamed(
        PREDS, SCORE
    )
    output_dir = Workspace(spark, work_dir).publish(
        "score_files", partial(write_scorer_files, scores_df)
    )
    return read_scorer_files(spark, output_dir)


def fill_score_template(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    scorer: str = MAIN_SCORER,
) -> DataFrame:
    """Write and return ``score_file`` with one scorer's scores for exactly the template's cases."""
    catalog = Catalog(spark, data_dir)
    filled_df = fill_template(
        catalog.raw(TEMPLATE), scores_of(catalog.typed(SCORES), scorer), PREDS
    )
    return read_score_file(
        spark, Workspace(spark, work_dir).save_scores("score_file", filled_df)
    )


def attach_labels_to_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join week and label to base case scores and save ``model_outputs``, partitioned by scorer."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    outputs_df = attach_labels(dedupe_scores(catalog.typed(SCORES)), catalog.raw(BASE))
    output_dir = workspace.publish(
        "model_outputs", partial(write_scorer_tables, outputs_df)
    )
    return read_scorer_tables(spark, output_dir, outputs_df.schema)


def compare_score_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair of scorers covers the same cases before blending."""
    return compare_scorer_keys(Catalog(spark, data_dir).raw(SCORES))


def blend_scores(
    spark: SparkSession, data_dir: str, scorers: Sequence[str] = BLENDED_SCORERS
) -> DataFrame:
    """Average the scorers' predictions and classify each base case that all of them cover."""
    catalog = Catalog(spark, data_dir)
    pivoted_df = pivot_scorers(catalog.typed(SCORES), scorers)
    complete_df = pivoted_df.filter(col("n_scorers") == len(scorers)).drop("n_scorers")
    cases_df = catalog.raw(BASE).select(*RESERVED_COLUMNS).join(complete_df, CASE_ID)
    return classify(blend_mean(cases_df, prediction_columns(len(scorers))))


def blend_score_tree(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tree: ModelTree = BLEND_TREE,
) -> DataFrame:
    """Evaluate an averaging tree whose leaves are scorers, and return every node's saved output."""
    scores_df = Catalog(spark, data_dir).typed(SCORES)
    workspace = Workspace(spark, work_dir)
    node_outputs = run_tree(
        tree, partial(scores_of, scores_df), workspace, same_cases=False
    )
    predictions = {
        node_id: df.select(CASE_ID, PREDS) for node_id, df in node_outputs.items()
    }
    return union_with_source_column(predictions, "node_id")


def adjust_scores_by_gate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    adjustment: Adjustment = DEFAULT_ADJUSTMENT,
    scorer: str = MAIN_SCORER,
    gate: str = GATE_SCORER,
) -> DataFrame:
    """Lower a scorer's scores where the gate score is below a threshold and write ``score_file``."""
    workspace = Workspace(spark, work_dir)
    joined_df = join_gate_scores(Catalog(spark, data_dir).typed(SCORES), scorer, gate)
    adjusted_df = workspace.save("scores", adjust_scores(joined_df, adjustment))
    workspace.save_scores("score_file", adjusted_df)
    return adjusted_df
