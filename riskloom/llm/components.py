"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from riskloom.llm.frames import join_lookup_table, map_batches, store
from riskloom.llm.kernels.steps import label_components

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Roots are omitted from the output. Each iteration links every node to its smallest neighbour and
    contracts the resulting trees. The first iteration always runs and resolves star graphs, such as
    duplicates linked to one original. Iteration continues until at most ``edges_per_task`` edges
    remain between trees, and these are resolved in a single task.
    """
    return _contract_graph(_canonicalize_edges(edges), edges_per_task)


def map_to_roots(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with the root of its component."""
    roots = components.select(col("node").alias(column), col("root").alias("_root"))
    joined = join_lookup_table(df, roots, [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, drop self-loops and deduplicate."""
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    return store(edges.select(*endpoints).filter("node != root").distinct())


def _contract_graph(edges: DataFrame, edges_per_task: int) -> DataFrame:
    trees = _compress_paths(
        store(edges.groupBy("node").agg(F.min("root").alias("root")))
    )
    cross_edges = _canonicalize_edges(
        map_to_roots(map_to_roots(edges, "node", trees), "root", trees)
    )
    n_cross_edges = cross_edges.count()
    if not n_cross_edges:
        return trees
    if n_cross_edges <= edges_per_task:
        root_components = store(
            map_batches(
                cross_edges.coalesce(1), label_components, "node long, root long"
            )
        )
    else:
        root_components = _contract_graph(cross_edges, edges_per_task)
    return store(
        map_to_roots(trees, "root", root_components).unionByName(root_components)
    )


def _compress_paths(trees: DataFrame) -> DataFrame:
    """Apply pointer jumping (replace parents with grandparents) until all nodes point to roots."""
    parents = trees.select(col("root").alias("node")).distinct()
    if parents.join(trees, "node", "left_semi").isEmpty():
        return trees
    return _compress_paths(store(map_to_roots(trees, "root", trees)))
