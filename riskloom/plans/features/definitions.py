"""Feature definitions as rows that can be persisted and applied to any data directory."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.columns import CASE_ID, DECISION_DATE, RESERVED_COLUMNS, require_columns
from riskloom.distributed.actions import map_concurrently
from riskloom.functions.sql import alias, number, quote
from riskloom.operators.cases import reserve_unique_name
from riskloom.operators.derive import CALENDAR_FEATURES, Ratio
from riskloom.operators.feature_table import assemble_features
from riskloom.operators.reshape import with_expressions
from riskloom.operators.rollup import Aggregate, infer_aggregates_by_suffix, roll_up
from riskloom.sources.catalog import BASE, FEATURE_SPEC, SOURCES, Catalog
from riskloom.sources.definitions import read_feature_spec

COPY = "copy"
FILLED = "filled"
RATIO = "ratio"
NULL = "null"


class FeatureDefinition(NamedTuple):
    """Describes how one feature is computed.

    ``func`` is ``COPY`` for a static column, an aggregate function for a history column, ``RATIO``,
    ``NULL`` or ``FILLED``. ``FILLED`` gives 1 where a static column is non-null, and null otherwise.
    """

    feature: str
    func: str
    source_table: str | None = None
    source_column: str | None = None
    divisor: str | None = None


def get_static_definitions(catalog: Catalog) -> list[FeatureDefinition]:
    """Return definitions for the columns of the static tables."""
    return _build_disambiguated_definitions(catalog, catalog.static_names)


def suffix_definitions(catalog: Catalog) -> list[FeatureDefinition]:
    """Return definitions for static columns and aggregates inferred from history column suffixes."""
    return _build_disambiguated_definitions(catalog, catalog.source_names)


def spec_definitions(catalog: Catalog) -> list[FeatureDefinition]:
    """Return definitions for static columns and the feature spec's aggregates and ratios."""
    static_defs = get_static_definitions(catalog)
    spec = read_feature_spec(
        catalog.raw(FEATURE_SPEC), catalog.all_raw(catalog.history_names)
    )
    static_features = (d.feature for d in static_defs)
    spec.require_new_names(
        chain(CALENDAR_FEATURES, catalog.raw(BASE).columns, static_features)
    )
    spec_defs = [
        FeatureDefinition(agg.name, agg.func, table, agg.column)
        for table, aggregates in spec.aggregates.items()
        for agg in aggregates
    ]
    spec_defs += [
        FeatureDefinition(name, RATIO, None, *operands)
        for name, *operands in spec.ratios
    ]
    unresolved_names = sorted(set(spec.names) - {d.feature for d in spec_defs})
    return [
        *static_defs,
        *spec_defs,
        *(FeatureDefinition(name, NULL) for name in unresolved_names),
    ]


def resolve_dependencies(
    definitions: Sequence[FeatureDefinition], features: Iterable[str]
) -> list[FeatureDefinition]:
    """Return the definitions of ``features`` and their transitive dependencies, preserving order."""
    required = set(features)
    for definition in reversed(definitions):
        if definition.feature in required and definition.func == RATIO:
            required |= {definition.source_column, definition.divisor}
    return [d for d in definitions if d.feature in required]


def build_features(
    catalog: Catalog, definitions: Sequence[FeatureDefinition]
) -> DataFrame:
    """Build calendar and defined features for every base case, raising if a column is missing."""
    defs_by_table = defaultdict(list)
    for definition in definitions:
        defs_by_table[definition.source_table].append(definition)
    derived_defs = defs_by_table.pop(None, [])

    def build_table_features(table: str) -> DataFrame:
        table_defs = defs_by_table[table]
        require_columns(
            catalog.raw(table), sorted({d.source_column for d in table_defs}), table
        )
        if table_defs[0].func in (COPY, FILLED):
            return catalog.static(table).selectExpr(
                CASE_ID, *map(_static_feature_sql, table_defs)
            )
        aggregates = [Aggregate(d.func, d.source_column, d.feature) for d in table_defs]
        return roll_up(catalog.typed(table), aggregates)

    tables = dict(
        zip(
            defs_by_table,
            map_concurrently(catalog.spark, build_table_features, defs_by_table),
            strict=True,
        )
    )
    ratios = [
        Ratio(d.feature, d.source_column, d.divisor)
        for d in derived_defs
        if d.func == RATIO
    ]
    null_exprs = {d.feature: number(None) for d in derived_defs if d.func == NULL}
    return with_expressions(
        assemble_features(catalog.typed(BASE), tables, ratios), null_exprs
    )


def _static_feature_sql(definition: FeatureDefinition) -> str:
    column = quote(definition.source_column)
    expr = column if definition.func == COPY else f"nvl2({column}, 1, NULL)"
    return alias(expr, definition.feature)


def _build_disambiguated_definitions(
    catalog: Catalog, table_names: list[str]
) -> list[FeatureDefinition]:
    """Build definitions for the tables, resolving name collisions with the later table's index."""
    used_names = {*RESERVED_COLUMNS, DECISION_DATE, *CALENDAR_FEATURES}
    definitions = []
    tables = catalog.all_raw(table_names)
    for table_index, source in enumerate(SOURCES):
        columns = tables[source.name].columns if source.name in tables else []
        if source.is_history:
            table_features = [
                (agg.name, agg.func, agg.column)
                for agg in infer_aggregates_by_suffix(columns)
            ]
        else:
            table_features = [(name, COPY, name) for name in columns if name != CASE_ID]
        definitions += [
            FeatureDefinition(
                reserve_unique_name(name, str(table_index), used_names),
                func,
                source.name,
                column,
            )
            for name, func, column in table_features
        ]
    return definitions
