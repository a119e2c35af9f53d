"""Voronoi partitioning, distance bounds and exact local search for a kNN join.

W. Lu, Y. Shen, S. Chen and B. C. Ooi, "Efficient Processing of k Nearest Neighbor Joins using
MapReduce", VLDB 2012. Vectors are lifted onto the unit sphere, where a higher inner product
corresponds to a smaller distance.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import iter_groups, expand_runs
from riskloom.llm.kernels.steps import Batches, Columns

# Well above the rounding error of a distance on the unit sphere, so bounds are never too tight.
DISTANCE_TOLERANCE = 1e-6

_ROWS_PER_PRODUCT = 512
_KMEANS_ITERATIONS = 5
_INT64_INFO = np.iinfo(np.int64)


class VectorSpace(NamedTuple):
    """The maximum dimension of any vector and the maximum L2 norm of any data vector."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to a zero-padded matrix with one row per vector."""
        matrix = np.zeros((len(vectors), self.width), np.int64)
        matrix[expand_runs(vectors.value_lengths().to_numpy())] = (
            vectors.flatten().to_numpy()
        )
        return matrix

    def lift(self, matrix: np.ndarray, is_query: bool) -> np.ndarray:
        """Normalise queries; scale data vectors and append a component that gives unit norm."""
        points = matrix.astype(np.float64)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if is_query:
            return np.hstack((points / np.maximum(norms, 1), np.zeros_like(norms)))
        scale = max(self.radius, 1)
        return np.hstack(
            (points / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0)))
        )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance between every row of ``left`` and every row of ``right``."""
    squared_distances = (
        (left**2).sum(axis=1)[:, np.newaxis]
        + (right**2).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the k-means centroids of a pre-shuffled sample."""
    pivots = np.unique(sample[:n_pivots], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        cells = _assign_nearest_pivots(sample, pivots)[0]
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunks = np.split(points, range(_ROWS_PER_PRODUCT, len(points), _ROWS_PER_PRODUCT))
    cells = np.concatenate(
        [pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )
    return cells, np.linalg.norm(points - pivots[cells], axis=1)


def assign_cells(
    batches: Batches, space: VectorSpace, pivots: np.ndarray, is_query: bool
) -> Columns:
    """Append the index of each ``vector``'s nearest pivot and the distance to it."""
    for batch in batches:
        yield *batch.columns, *_assign_nearest_pivots(
            space.lift(space.matrix(batch["vector"]), is_query), pivots
        )


def compute_search_radii(
    pivots: np.ndarray,
    query_radii: np.ndarray,
    cells: np.ndarray,
    pivot_distances: np.ndarray,
    n_neighbours: int,
) -> np.ndarray:
    """Bound the distance from each pivot to any neighbour of a query within its ``query_radii``.

    ``cells`` and ``pivot_distances`` summarise the data vectors closest to each cell's pivot. By
    the triangle inequality, they give a radius guaranteed to contain ``n_neighbours`` vectors.
    """
    if len(pivot_distances) < n_neighbours:
        return np.full(len(pivots), np.inf)
    upper_bounds = (
        row[cells] + pivot_distances for row in pairwise_distances(pivots, pivots)
    )
    knn_bounds = np.array(
        [np.partition(row, n_neighbours - 1)[n_neighbours - 1] for row in upper_bounds]
    )
    return knn_bounds + 2 * query_radii + DISTANCE_TOLERANCE


def route_data(
    batches: Batches,
    space: VectorSpace,
    pivots: np.ndarray,
    reach: np.ndarray,
    group_of: np.ndarray,
) -> Columns:
    """Replicate each data vector to every group with a query cell whose search radius covers it.

    Yields ``id``, ``vector`` and ``group``.
    """
    membership = (group_of[:, np.newaxis] == np.arange(group_of.max() + 1)).astype(
        np.float32
    )
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_PRODUCT):
            chunk = batch.slice(offset, _ROWS_PER_PRODUCT)
            within_radius = (
                pairwise_distances(
                    space.lift(space.matrix(chunk["vector"]), False), pivots
                )
                <= reach
            )
            rows, groups = np.nonzero(within_radius.astype(np.float32) @ membership)
            yield *chunk.take(rows).columns, groups


def search_tiles(
    batches: Batches,
    space: VectorSpace,
    pivots: np.ndarray,
    reach: np.ndarray,
    k: int,
    skip_own: bool,
) -> Columns:
    """Find each query's top ``k`` data vectors per tile. Data rows have a ``cell`` of -1."""
    for tile in iter_groups(batches, "group", "share", "block"):
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        cells = tile["cell"].to_numpy()
        matrix = space.matrix(tile["vector"])
        data_rows = np.flatnonzero(cells < 0)
        points = space.lift(matrix[data_rows], False)
        for cell in np.unique(cells[cells >= 0]):
            candidate_rows = data_rows[
                pairwise_distances(points, pivots[[cell]])[:, 0] <= reach[cell]
            ]
            cell_rows = np.flatnonzero(cells == cell)
            for offset in range(
                0, len(cell_rows) if len(candidate_rows) else 0, _ROWS_PER_PRODUCT
            ):
                query_rows = cell_rows[offset : offset + _ROWS_PER_PRODUCT]
                scores = inner_products(matrix[query_rows], matrix[candidate_rows])
                yield _select_top_k(
                    scores, ids[query_rows], ids[candidate_rows], k, skip_own
                )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, clamping results to the int64 range."""
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    exact = left.astype(object) @ right.T.astype(object)
    return exact.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
    skip_own: bool,
) -> tuple:
    """Select each row's top scores. ``candidate_ids`` is sorted, so ties go to the lowest ID."""
    n_selected = min(k + skip_own, len(candidate_ids))
    threshold = np.partition(scores, -n_selected, axis=1)[:, [-n_selected]]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = n_selected - is_above.sum(axis=1, keepdims=True)
    rows, columns = np.nonzero(
        is_above
        | is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= remaining_slots)
    )
    if skip_own:
        is_not_self = query_ids[rows] != candidate_ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
    return query_ids[rows], candidate_ids[columns], scores[rows, columns]
