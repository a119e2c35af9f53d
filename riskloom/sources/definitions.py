"""Readers for the analyst-maintained feature spec and feature list tables."""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.distributed.actions import collect_bounded
from riskloom.operators.derive import Ratio
from riskloom.operators.rollup import AGG_FUNCTIONS, Aggregate

log = logging.getLogger(__name__)

# Each definition becomes a column, so exceeding this limit indicates invalid input.
MAX_DEFINITIONS = 100_000


@dataclass(frozen=True)
class FeatureSpec:
    """Feature definitions: aggregates per history table, followed by ratios in evaluation order.

    ``names`` lists every defined feature, including those that cannot be computed and stay null.
    """

    aggregates: Mapping[str, list[Aggregate]]
    ratios: list[Ratio]
    names: list[str]

    def require_new_names(self, existing_columns: Iterable[str]) -> None:
        """Raise if a feature name collides with another feature or an existing column.

        The comparison is case-insensitive to match Spark's column resolution.
        """
        counts = Counter(name.lower() for name in [*set(existing_columns), *self.names])
        collisions = [name for name in self.names if counts[name.lower()] > 1]
        if collisions:
            raise ValueError(
                f"the names of the features {collisions} are already in use"
            )


def read_feature_spec(
    spec_df: DataFrame, history_tables: Mapping[str, DataFrame]
) -> FeatureSpec:
    """Read the definitions in ``entry_no`` order and validate them against the history tables."""
    entries = collect_bounded(spec_df, MAX_DEFINITIONS, "feature definitions")
    entries.sort(key=lambda entry: (entry.entry_no, entry.feature))
    columns = {name: set(df.columns) for name, df in history_tables.items()}
    aggregates, ratios = defaultdict(list), []
    for entry in entries:
        if entry.func == "ratio":
            ratios.append(Ratio(entry.feature, entry.source_column, entry.divisor))
        elif entry.func in AGG_FUNCTIONS and entry.source_column in columns.get(
            entry.source_table, ()
        ):
            aggregate = Aggregate(entry.func, entry.source_column, entry.feature)
            aggregates[entry.source_table].append(aggregate)
        else:
            log.warning(
                "feature %s names an unknown function, table or column", entry.feature
            )
    return FeatureSpec(dict(aggregates), ratios, [entry.feature for entry in entries])


def read_listed_features(feature_list_df: DataFrame) -> set[str]:
    """Return the distinct names in a feature list, preserving case and whitespace."""
    names_df = feature_list_df.select("feature").distinct()
    return {
        row.feature
        for row in collect_bounded(names_df, MAX_DEFINITIONS, "listed features")
    }
