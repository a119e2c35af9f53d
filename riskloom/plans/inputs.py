"""Joined views of a data directory that are shared as inputs by many jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import CASE_ID, PREDS
from riskloom.operators.cases import join_features, labelled
from riskloom.operators.scores import attach_labels, dedupe_scores
from riskloom.sources.catalog import BASE, BUREAU_SUMMARY, SCORES, STATIC, Catalog


def load_cases_with_static_columns(
    catalog: Catalog, table_names: Sequence[str] = (STATIC, BUREAU_SUMMARY)
) -> DataFrame:
    """Left-join the static tables to the base table, returning one typed row per case."""
    return join_features(
        catalog.typed(BASE), {name: catalog.static(name) for name in table_names}
    )


def load_labelled_scores(catalog: Catalog) -> DataFrame:
    """Return one finite prediction per scorer and labelled case, with its week and label."""
    # Repartition by case ID so that deduplication and the join share a single shuffle.
    scores_df = dedupe_scores(
        catalog.typed(SCORES).dropna(subset=[PREDS]).repartition(CASE_ID)
    )
    return attach_labels(scores_df, labelled(catalog.typed(BASE)))
