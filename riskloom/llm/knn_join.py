"""Exact top-k inner product join using Voronoi partitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from riskloom.distributed.actions import create_local_dataframe
from riskloom.functions.sql import quote
from riskloom.llm.frames import repartition_by_keys, map_batches, store
from riskloom.llm.kernels import voronoi

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_VECTOR_SCHEMA = "id long, vector array<long>"
_TILE_KEYS = ["group", "share", "block"]
_SAMPLES_PER_PIVOT = 8


@dataclass(frozen=True)
class KnnJoinSettings:
    """Partitioning settings for the join. They do not affect the result.

    The number of pivots is the square root of the data row count, capped at ``max_pivots``. Pivots
    are fitted on a sample of eight rows per pivot. Each tile compares about ``tile_queries``
    queries with ``tile_rows`` data vectors.
    """

    max_pivots: int = 1024
    tile_queries: int = 4096
    tile_rows: int = 4096


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < lit(math.inf))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def knn_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    exclude_self: bool = True,
    settings: KnnJoinSettings = KnnJoinSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Vectors must contain integers (see ``quantize``). The score is their inner product, with ties
    broken by the smaller id. With ``exclude_self``, a query never matches the row with its own id.

    Queries and data are assigned to the cell of their nearest pivot. Per-cell statistics give a
    search radius around each pivot that contains the neighbours of its queries, and a data vector
    is routed only to the cell groups whose radius covers it. Skewed cells are split, so task size
    does not grow with the input. If the vectors are not clustered, nothing can be pruned and the
    join scans all blocks.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest vector. Scores that overflow a long are clamped. A
    query returns fewer than ``k`` rows if there are not enough data vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    queries, data = (
        store(_clean_vectors(df, id_column, vector_column)) for df in (queries, data)
    )
    (n_queries, query_dim, _), (n_rows, data_dim, max_norm) = map(
        _compute_vector_stats, (queries, data)
    )
    if not n_queries or not n_rows:
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)

    space = voronoi.VectorSpace(max(data_dim, query_dim), max_norm)
    pivots = _fit_pivots(data, space, min(settings.max_pivots, math.isqrt(n_rows)))
    schema = f"{_VECTOR_SCHEMA}, cell int, offset double"
    queries = store(
        map_batches(queries, voronoi.assign_cells, schema, space, pivots, True)
    )
    assigned_data = map_batches(
        data, voronoi.assign_cells, schema, space, pivots, False
    )
    query_counts, max_distances = _summarise_queries(queries, len(pivots))
    search_radii = voronoi.compute_search_radii(
        pivots,
        max_distances,
        *_summarise_data(assigned_data, k + exclude_self),
        k + exclude_self,
    )
    cell_to_group = _group_cells(pivots, query_counts, settings.tile_queries)

    bounds = space, pivots, search_radii
    routed_data = map_batches(
        data, voronoi.route_data, f"{_VECTOR_SCHEMA}, group int", *bounds, cell_to_group
    )
    tiles = repartition_by_keys(
        _build_tiles(queries, routed_data, cell_to_group, query_counts, settings),
        *_TILE_KEYS,
    )
    schema = "query_id long, vec_id long, score long"
    candidates = map_batches(
        tiles, voronoi.search_tiles, schema, *bounds, k, exclude_self
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vectors = df.selectExpr(
        f"bigint({quote(id_column)}) AS id",
        f"CAST({quote(vector_column)} AS array<long>) AS vector",
    )
    vectors = vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return tuple(
        vectors.selectExpr("count(*)", "max(size(vector))", f"max({norm_expr})").first()
    )


def _fit_pivots(
    data: DataFrame, space: voronoi.VectorSpace, n_pivots: int
) -> np.ndarray:
    sample = data.orderBy(xxhash64("id")).limit(n_pivots * _SAMPLES_PER_PIVOT).toArrow()
    points = space.lift(space.matrix(sample["vector"].combine_chunks()), is_query=False)
    return voronoi.choose_pivots(points, n_pivots)


def _summarise_queries(
    queries: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and maximum query-to-pivot distance."""
    query_counts = np.zeros(n_cells, np.int64)
    max_distances = np.zeros(n_cells)
    for cell, count, distance in (
        queries.groupBy("cell").agg(F.count("*"), F.max("offset")).collect()
    ):
        query_counts[cell], max_distances[cell] = count, distance
    return query_counts, max_distances


def _summarise_data(
    assigned_data: DataFrame, n_nearest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell and pivot distance of the ``n_nearest`` vectors closest to each pivot."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("offset"))
    summary = assigned_data.select("cell", "offset", rank.alias("place"))
    summary = summary.filter(col("place") <= n_nearest).toArrow()
    return summary["cell"].to_numpy(), summary["offset"].to_numpy()


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, max_queries: int
) -> np.ndarray:
    """Group neighbouring cells, since they need mostly the same data. Empty cells map to -1."""
    cell_to_group = np.full(len(pivots), -1)
    distances = voronoi.pairwise_distances(pivots, pivots)
    while len(unassigned := np.flatnonzero((cell_to_group < 0) & (query_counts > 0))):
        nearest = unassigned[np.argsort(distances[unassigned[0], unassigned])]
        n_within_limit = np.searchsorted(
            np.cumsum(query_counts[nearest]), max_queries, "right"
        )
        cell_to_group[nearest[: max(n_within_limit, 1)]] = cell_to_group.max() + 1
    return cell_to_group


def _build_tiles(
    queries: DataFrame,
    routed_data: DataFrame,
    cell_to_group: np.ndarray,
    query_counts: np.ndarray,
    settings: KnnJoinSettings,
) -> DataFrame:
    """Build one tile per query shard (``share``) and data block (``block``) in each group."""
    n_queries = np.bincount(
        cell_to_group[cell_to_group >= 0], query_counts[cell_to_group >= 0]
    )
    n_shards = np.ceil(n_queries / settings.tile_queries).astype(int).tolist()
    n_routed = dict(routed_data.groupBy("group").count().collect())
    n_blocks = [
        -(-n_routed.get(group, 1) // settings.tile_rows)
        for group in range(len(n_shards))
    ]
    shard_count = _array_lookup("group", n_shards)
    block_count = _array_lookup("group", n_blocks)
    queries = queries.withColumn("group", _array_lookup("cell", cell_to_group))
    queries = queries.withColumn("share", _hash_bucket(shard_count)).withColumn(
        "block", _explode_buckets(block_count)
    )
    routed_data = routed_data.withColumn(
        "share", _explode_buckets(shard_count)
    ).withColumn("block", _hash_bucket(block_count))
    return queries.drop("offset").unionByName(routed_data.withColumn("cell", lit(-1)))


def _array_lookup(column: str, values: Sequence[int]) -> Column:
    return lit(np.array(values, np.int32))[col(column)]


def _hash_bucket(n_buckets: Column) -> Column:
    return pmod(F.hash("id"), n_buckets)


def _explode_buckets(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), n_buckets - 1))
