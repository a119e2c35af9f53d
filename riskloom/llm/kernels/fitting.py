"""Shared training utilities for the text models."""

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.arrays import expand_runs
from riskloom.llm.kernels.bags import build_shingle_bags
from riskloom.llm.kernels.steps import Batches, Columns
from riskloom.llm.kernels.text import rebatch_by_text_size

_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 16


def fit_within(batches: Batches, max_bytes: int, fit: Callable, *arguments) -> Columns:
    """Train on up to ``max_bytes`` of texts, selected in input order; yield names and serialized arrays.

    Near-duplicates are skipped: a text is dropped if most of its bottom-k shingle sketch appears
    in the sketches of texts already selected with the same label. Otherwise, a large cluster of
    near-duplicates would make each of its words look predictive of the label.
    """
    texts, labels, seen = [], [], set()
    for chunk in rebatch_by_text_size(batches):
        bags = build_shingle_bags(chunk["text"], _SHINGLE_WORDS)
        shingles_per_text = np.split(bags.shingles, bags.bounds[1:-1])
        for label, text, bag in zip(
            chunk["label"].tolist(), chunk["text"], shingles_per_text, strict=True
        ):
            sketch = {
                shingle + label for shingle in bag[:_SKETCH_SHINGLES].tolist() or [0]
            }
            buffer = text.as_buffer()
            if buffer.size <= max_bytes and 2 * len(sketch & seen) <= len(sketch):
                seen |= sketch
                texts.append(buffer.to_pybytes())
                labels.append(label)
                max_bytes -= buffer.size
    texts = pa.array(texts, pa.large_binary())
    for name, array in fit(texts, np.array(labels, np.int64), *arguments).items():
        yield [name], [serialize_array(array)]


def serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array to bytes in NumPy's ``.npy`` format."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_array(data: bytes) -> np.ndarray:
    """Load an array from bytes produced by ``serialize_array``."""
    return np.load(io.BytesIO(data), allow_pickle=False)


def iter_minibatches(
    n_rows: int, size: int, n_steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield ``n_steps`` minibatches of row indices, reshuffling the rows for each epoch."""
    rng = np.random.default_rng(seed)
    remaining = np.zeros(0, np.int64)
    for _ in range(n_steps if n_rows else 0):
        if len(remaining) < size:
            remaining = np.concatenate((remaining, rng.permutation(n_rows)))
        yield remaining[:size]
        remaining = remaining[size:]


def ragged_indices(
    bounds: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of each element of the selected ragged rows, and its row's index in ``rows``."""
    row_indices, positions = expand_runs(bounds[rows + 1] - bounds[rows])
    return bounds[rows][row_indices] + positions, row_indices


class Adagrad:
    """Adagrad optimiser that updates one array in place, with a per-element learning rate."""

    def __init__(self, values: np.ndarray, rate: float, damping: float = 1e-8):
        self._values, self._rate = values, rate
        self._squares = np.full_like(values, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply a gradient update to ``rows`` (all by default), which must not contain duplicates."""
        self._squares[rows] += gradient**2
        self._values[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])

    def scattered_step(self, gradients: np.ndarray, rows: np.ndarray) -> None:
        """Apply a sparse update, summing the gradients of duplicate ``rows``."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        columns = gradients.reshape(len(rows), self._values[:1].size).T
        sums = np.array(
            [np.bincount(inverse, column, len(unique_rows)) for column in columns]
        ).T
        self.step(sums.reshape(len(unique_rows), *self._values.shape[1:]), unique_rows)
