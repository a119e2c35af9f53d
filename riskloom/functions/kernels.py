"""NumPy kernels over Arrow batches, for work that would need thousands of SQL expressions.

Spark partitions the rows and merges the partial results; a kernel processes one batch at a time.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A centered-to-raw sum of squares ratio below this limit indicates catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-6

# Kernels emit wide rows in chunks of about this many values.
VALUES_PER_CHUNK = 500_000

# A packed array is a single binary value of contiguous little-endian doubles.
PACKED_DTYPE = "<f8"


class PairwiseMoments(NamedTuple):
    """Count, means and centered sums for each column pair, over rows where both are non-null."""

    n: np.ndarray
    mean_a: np.ndarray
    mean_b: np.ndarray
    squares_a: np.ndarray
    squares_b: np.ndarray
    products: np.ndarray


def pair_moments(
    batches: Iterable[pa.RecordBatch], blocks: Sequence[Sequence[int]]
) -> Iterator[pa.RecordBatch]:
    """Yield one row of ``PairwiseMoments`` for each column pair ``a``, ``b`` within a block."""
    pairs = [np.triu_indices(len(block), k=1) for block in blocks]
    totals = [
        PairwiseMoments(*np.zeros((len(PairwiseMoments._fields), len(a))))
        for a, _ in pairs
    ]
    for batch in batches:
        if batch.num_rows == 0:
            continue
        for index, block in enumerate(blocks):
            values = np.stack(
                [batch[column].to_numpy(zero_copy_only=False) for column in block]
            )
            totals[index] = _merge_moments(
                totals[index], _compute_batch_moments(values, *pairs[index])
            )
    for block, (a, b), moments in zip(blocks, pairs, totals, strict=True):
        columns = np.asarray(block, dtype=np.int32)
        yield pa.record_batch({"a": columns[a], "b": columns[b], **moments._asdict()})


def _compute_batch_moments(
    values: np.ndarray, a: np.ndarray, b: np.ndarray
) -> PairwiseMoments:
    """Compute the moments of one batch, where ``values`` has one row per column and NaN for null.

    Each column is shifted by one of its own values so that constant columns yield exact zeros.
    """
    present = ~np.isnan(values)
    mask = present.astype(np.float64)
    filled = np.where(present, values, 0.0)
    col_means = filled.sum(axis=1, keepdims=True) / np.maximum(
        mask.sum(axis=1, keepdims=True), 1
    )
    nearest = np.where(present, np.abs(filled - col_means), np.inf).argmin(
        axis=1, keepdims=True
    )
    shift = np.take_along_axis(filled, nearest, axis=1)
    shifted = (filled - shift) * mask

    n = mask @ mask.T
    sums = shifted @ mask.T
    raw_squares = shifted**2 @ mask.T
    offsets = sums / np.maximum(n, 1)
    means = shift + offsets
    squares = raw_squares - sums * offsets
    products = shifted @ shifted.T - sums * offsets.T
    moments = np.stack(
        [
            n[a, b],
            means[a, b],
            means[b, a],
            squares[a, b],
            squares[b, a],
            products[a, b],
        ]
    )

    imprecise = squares < _CANCELLATION_LIMIT * raw_squares
    for pair in np.flatnonzero(imprecise[a, b] | imprecise[b, a]):
        both_present = present[a[pair]] & present[b[pair]]
        moments[:, pair] = _two_pass_moments(
            values[a[pair], both_present], values[b[pair], both_present]
        )
    return PairwiseMoments(*moments)


def _two_pass_moments(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    mean_x = x[0] + (x - x[0]).mean()
    mean_y = y[0] + (y - y[0]).mean()
    x, y = x - mean_x, y - mean_y
    return len(x), mean_x, mean_y, x @ x, y @ y, x @ y


def _merge_moments(left: PairwiseMoments, right: PairwiseMoments) -> PairwiseMoments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    right_fraction = right.n / np.maximum(n, 1)
    delta_a = right.mean_a - left.mean_a
    delta_b = right.mean_b - left.mean_b
    weight = left.n * right_fraction
    return PairwiseMoments(
        n,
        left.mean_a + delta_a * right_fraction,
        left.mean_b + delta_b * right_fraction,
        left.squares_a + right.squares_a + weight * delta_a * delta_a,
        left.squares_b + right.squares_b + weight * delta_b * delta_b,
        left.products + right.products + weight * delta_a * delta_b,
    )


def value_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each distinct value, including null, per batch and string column."""
    for batch in batches:
        column_counts = (column.value_counts().flatten() for column in batch.columns)
        values, counts = zip(*column_counts, strict=True)
        column_indices = np.arange(len(values), dtype=np.int32).repeat(
            list(map(len, values))
        )
        arrays = [
            column_indices,
            pa.concat_arrays(values).cast(pa.binary()),
            pa.concat_arrays(counts),
        ]
        yield pa.record_batch(arrays, names=["column_no", "value", "n"])


def code_counts(
    batches: Iterable[pa.RecordBatch], sizes: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """Count rows and loan defaults per feature index and code in each (features, label) batch."""
    feature_indices, codes = np.array(
        [(i, code) for i in sizes for code in range(sizes[i])]
    ).T
    for batch in batches:
        bins = to_matrix(batch[0], -1)[:, list(sizes)].astype(np.intp) + np.flatnonzero(
            codes == 0
        )
        defaults = np.bincount(
            bins[batch[1].to_numpy() == 1].ravel(), minlength=len(codes)
        )
        n = np.bincount(bins.ravel(), minlength=len(codes))
        yield pa.record_batch(
            {"place": feature_indices, "code": codes, "defaults": defaults, "n": n}
        )


def lay_out(
    batches: Iterable[pa.RecordBatch],
    numbers: np.ndarray,
    categories: Sequence[Mapping[str, int]],
    scales: np.ndarray,
    output: str,
    packed: bool,
) -> Iterator[pa.RecordBatch]:
    """Replace the trailing columns (imputed numeric, then categorical) with a feature vector.

    ``numbers`` gives the vector index of each numeric column, and ``categories`` that of each
    level's one-hot indicator. The rows of ``scales`` are the mean, standard deviation and clipping
    limit for each index.
    """

    def standardize(
        values: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        mean, std, limit = scales[:, indices]
        z_scores = np.divide(
            values - mean, std, out=np.zeros(values.shape), where=std != 0
        )
        # As in Spark, NaN is treated as greater than any limit.
        return np.fmin(
            np.maximum(z_scores, -limit), limit, out=z_scores, where=limit < np.inf
        )

    scaled_zeros, scaled_ones = (
        standardize(np.full(scales.shape[1], flag)) for flag in (0.0, 1.0)
    )
    lookups = [
        (pa.array(list(mapping)), np.array([*mapping.values(), -1]))
        for mapping in categories
    ]
    for batch in batches:
        categorical_start = batch.num_columns - len(categories)
        passthrough = batch.select(range(categorical_start - len(numbers)))
        values = [
            col.to_numpy()
            for col in batch.columns[passthrough.num_columns : categorical_start]
        ]
        values = np.reshape(values, (len(numbers), batch.num_rows))
        one_hot_indices = np.empty((batch.num_rows, len(categories)), np.intp)
        for i, (levels, indices) in enumerate(lookups):
            one_hot_indices[:, i] = indices[
                pc.index_in(batch[categorical_start + i], levels).fill_null(-1)
            ]
        for rows in iter_row_slices(batch.num_rows, len(scaled_zeros)):
            matrix = np.tile(scaled_zeros, (rows.stop - rows.start, 1))
            matrix[:, numbers] = standardize(values[:, rows].T, numbers)
            is_known = one_hot_indices[rows] >= 0
            indices = one_hot_indices[rows][is_known]
            matrix[is_known.nonzero()[0], indices] = scaled_ones[indices]
            yield passthrough[rows].append_column(
                output, (to_packed if packed else to_lists)(matrix)
            )


def repack(
    batches: Iterable[pa.RecordBatch], column: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Convert an array column to or from its packed binary representation."""
    for batch in batches:
        column_index = batch.schema.get_field_index(column)
        matrix = to_matrix(batch[column], -1)
        for rows in iter_row_slices(*matrix.shape):
            values = (to_packed if packed else to_lists)(matrix[rows])
            yield batch[rows].set_column(column_index, column, values)


def gram_rows(
    batches: Iterable[pa.RecordBatch], origin: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Gram matrix ``Z.T @ Z``, where rows of Z are ``[1, *(array - origin)]``."""
    size = len(origin) + 1
    gram = np.zeros((size, size))
    for batch in batches:
        rows = np.ones((batch.num_rows, size))
        np.subtract(to_matrix(batch[0], len(origin)), origin, out=rows[:, 1:])
        gram += rows.T @ rows
    if gram[0, 0]:
        yield pa.record_batch(
            {"row_no": np.arange(size, dtype=np.int32), "sums": to_lists(gram)}
        )


def add_rows(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Sum the ``sums`` arrays element-wise, grouped by ``row_no``."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = to_matrix(batch["sums"], width)
        for row_no, row in zip(batch["row_no"].to_pylist(), rows, strict=True):
            totals[row_no] = totals.get(row_no, 0.0) + row
    if totals:
        sums = to_lists(np.stack(list(totals.values())))
        yield pa.record_batch(
            {"row_no": pa.array(list(totals), pa.int32()), "sums": sums}
        )


def project(
    batches: Iterable[pa.RecordBatch], mean: np.ndarray, axes: np.ndarray, output: str
) -> Iterator[pa.RecordBatch]:
    """Replace the last column, an array, with its centered projection onto the rows of ``axes``."""
    for batch in batches:
        last_index = batch.num_columns - 1
        scores = (to_matrix(batch[last_index], len(mean)) - mean) @ axes.T
        yield batch.set_column(last_index, output, to_lists(scores))


def sums_so_far(
    batches: Iterable[pa.RecordBatch], column: str, output: str
) -> Iterator[pa.RecordBatch]:
    """Append the exclusive prefix sum of an integer column within the partition."""
    running_total = 0
    for batch in batches:
        values = batch[column].to_numpy()
        yield batch.append_column(
            output, pa.array(running_total + values.cumsum() - values)
        )
        running_total += values.sum()


def add_risks(
    batches: Iterable[pa.RecordBatch],
    scorers: Mapping[str, Callable],
    column: str,
    keep: bool,
) -> Iterator[pa.RecordBatch]:
    """Append each scorer's predictions for the array ``column``, dropping it unless ``keep``."""
    for batch in batches:
        matrix = to_matrix(batch[column], -1)
        scored = batch if keep else batch.drop_columns(column)
        for output, scorer in scorers.items():
            scored = scored.append_column(output, pa.array(scorer(matrix)))
        yield scored


def net_risks(inputs: np.ndarray, layers: Sequence[np.ndarray]) -> np.ndarray:
    """Predict a probability for each row using a neural network with one hidden layer."""
    return sigmoid(_forward_pass(inputs, *layers)[1])


def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize array columns as matrix bytes, with one output row per chunk of each batch."""
    for batch in batches:
        matrices = [to_matrix(column, -1) for column in batch.columns]
        for rows in iter_row_slices(*matrices[0].shape):
            yield pa.record_batch(
                [[m[rows].tobytes()] for m in matrices], names=batch.schema.names
            )


def unpack_rows(row: Sequence[bytes], widths: Sequence[int]) -> list[np.ndarray]:
    """Deserialize the matrices in a row produced by ``pack_rows``."""
    return [
        np.frombuffer(buffer).reshape(-1, n)
        for buffer, n in zip(row, widths, strict=True)
    ]


def net_losses(
    piece: Sequence[np.ndarray], nets: Mapping[int, Sequence[np.ndarray]]
) -> np.ndarray:
    """Return each network's validation and training cross-entropy losses and training gradient.

    ``piece`` is a chunk of inputs, labels, and per-network training and validation sample weights.
    """
    inputs, labels, train_weights, val_weights = piece
    sums, labels = [], labels[:, 0]
    for net_index, (hidden, output) in nets.items():
        activations, logits = _forward_pass(inputs, hidden, output)
        losses = np.logaddexp(0, logits) - labels * logits
        errors = train_weights[:, net_index] * (sigmoid(logits) - labels)
        hidden_errors = np.outer(errors, output[1:]) * (activations > 0)
        gradients = (
            hidden_errors.sum(axis=0),
            (inputs.T @ hidden_errors).ravel(),
            errors.sum(),
            errors @ activations,
        )
        sums.append(
            np.hstack(
                (
                    losses @ val_weights[:, net_index],
                    losses @ train_weights[:, net_index],
                    *gradients,
                )
            )
        )
    return np.array(sums)


def _forward_pass(inputs: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple:
    """Return the hidden activations and logits. The first row of each layer is its bias."""
    activations = np.maximum(inputs @ hidden[1:] + hidden[0], 0)
    return activations, activations @ output[1:] + output[0]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def prepickle(kernel: Callable) -> Callable:
    """Pickle a kernel once so that many jobs can use it without serializing its code again."""
    pickled = cloudpickle.dumps(kernel)
    loads = cloudpickle.loads
    return lambda *args, **kwargs: loads(pickled)(*args, **kwargs)


def iter_row_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Yield consecutive row slices of about ``VALUES_PER_CHUNK`` values each."""
    chunk_size = VALUES_PER_CHUNK // max(width, 1) + 1
    return (
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    )


def to_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length arrays, packed or unpacked, to the rows of a matrix."""
    if arrays.type in (pa.binary(), pa.large_binary()):
        _, offsets, data = arrays.buffers()
        bounds = np.frombuffer(
            offsets, np.int32 if arrays.type == pa.binary() else np.int64
        )
        start, end = bounds[[arrays.offset, arrays.offset + len(arrays)]].tolist()
        values = np.frombuffer((data or b"")[start:end], PACKED_DTYPE)
    else:
        values = arrays.flatten().to_numpy()
    return values.reshape(len(arrays), width)


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert the rows of a matrix to packed binary arrays."""
    values = np.ascontiguousarray(matrix, PACKED_DTYPE)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (
        values.shape[1] * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
