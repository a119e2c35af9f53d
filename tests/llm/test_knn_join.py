"""Test the Voronoi k-NN join against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from riskloom.equivalent_sql import render_equivalent_sql
from riskloom.llm.kernels import voronoi
from riskloom.llm.knn_join import KnnJoinSettings, knn_join, quantize
from riskloom.llm.queries import nearest_embeddings
from tests.support import assert_same_table, run_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries: dict, data: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, left in sorted(queries.items()):
        scores = {
            vec_id: sum(map(int.__mul__, left, right))
            for vec_id, right in data.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = np.vstack((np.eye(4), -np.eye(4))) * 1000
    return (centroids[rng.integers(8, size=n)] + rng.normal(0, 15, (n, 4))).astype(
        np.int64
    )


def test_matches_brute_force_with_ties_skew_and_small_tiles(table):
    matrix = clustered_vectors(450)
    matrix[::3] = matrix[0]
    matrix[5] = 0
    data = dict(enumerate(matrix.tolist()))
    queries = {vec_id: vector for vec_id, vector in data.items() if vec_id % 5 == 0}
    input_dfs = (
        table(VECTORS_SCHEMA, rows.items()).coalesce(2) for rows in (queries, data)
    )
    result_df = knn_join(
        *input_dfs, 4, settings=KnnJoinSettings(tile_queries=12, tile_rows=40)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(queries, data, 4)


def test_distant_clusters_are_not_replicated():
    matrix = clustered_vectors(400)
    space = voronoi.VectorSpace(4, np.linalg.norm(matrix, axis=1).max())
    pivots = space.lift(np.vstack((np.eye(4), -np.eye(4))) * 1000, is_query=False)
    batch = pa.record_batch({"id": range(400), "vector": matrix.tolist()})
    [(*_, cells, distances)] = voronoi.assign_cells([batch], space, pivots, False)
    [(*_, query_distances)] = voronoi.assign_cells([batch], space, pivots, True)
    radii = voronoi.compute_search_radii(
        pivots, np.full(8, query_distances.max()), cells, distances, 5
    )
    [(ids, _, groups)] = voronoi.route_data([batch], space, pivots, radii, np.arange(8))
    assert ids.to_pylist() == list(range(400)) and groups.tolist() == cells.tolist()


def test_handles_nulls_duplicates_ragged_vectors_and_large_values(table):
    valid_vectors = {1: [2**31, 1], 2: [2**31 + 1], 3: [], 4: [-3, 5, 7]}
    rows = [
        *valid_vectors.items(),
        (1, [2**31, 1]),
        (None, [1]),
        (5, None),
        (6, [1, None]),
    ]
    vectors_df = (
        table(VECTORS_SCHEMA, rows)
        .coalesce(1)
        .selectExpr("*", "0 AS id", "0 AS cell", "0 AS score")
    )
    assert sorted(
        map(tuple, knn_join(vectors_df, vectors_df, 5).collect())
    ) == brute_force_knn(valid_vectors, valid_vectors, 5)


def test_empty_data_returns_no_rows_and_invalid_k_raises(table):
    result_df = knn_join(
        table(VECTORS_SCHEMA, [(1, [1])]), table(VECTORS_SCHEMA, []), 3
    )
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
    with pytest.raises(ValueError, match="at least 1"):
        knn_join(result_df, result_df, 0)


def test_quantize_floors_values_and_rejects_non_finite_vectors(table):
    rows = [
        ([0.5, -0.001],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    ]
    quantized = table("v array<float>", rows).select(quantize(col("v"))).collect()
    assert [row[0] for row in quantized] == [[128, -1], None, None, None, None]


def test_query_matches_equivalent_sql(spark, tiny_dir):
    expected = run_sql(render_equivalent_sql("nearest_embeddings"), tiny_dir)
    assert_same_table(nearest_embeddings(spark, tiny_dir).toArrow(), expected)
