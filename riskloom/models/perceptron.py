"""A neural network with one hidden layer, trained with distributed full-batch gradients.

MLlib's multilayer perceptron does not support sample weights, ReLU activations or monitoring the
validation loss during training.
"""

from collections import deque
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, ln

from riskloom.columns import TARGET
from riskloom.distributed.actions import create_local_dataframe, reduce_partial_results
from riskloom.functions import kernels
from riskloom.operators.matrix import FEATURES

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4

_VALUES_PER_TASK = 16_000_000
_BLOCK_FIELDS = ("inputs", "labels", "fitted", "watched")


@dataclass(frozen=True, eq=False)
class Perceptron:
    """Flattened network weights: hidden layer, then output layer, each with its biases first."""

    weights: np.ndarray
    hidden_units: int

    @property
    def layers(self) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer's weight matrix and the output layer's weight vector."""
        hidden, output = np.split(self.weights, [-self.hidden_units - 1])
        return hidden.reshape(-1, self.hidden_units), output

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that executors call to score a feature matrix."""
        return partial(kernels.net_risks, layers=self.layers)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        row = self.weights, self.hidden_units
        return create_local_dataframe(
            spark, [row], "weights array<double>, hidden_units int"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Perceptron":
        """Deserialize a model from the output of ``to_table``."""
        weights, hidden_units = table.first()
        return cls(np.array(weights), hidden_units)


def fit_perceptrons(
    cases: DataFrame,
    sample_weights: Sequence[tuple[Column, Column]],
    shape: tuple[int, int],
    penalty: float,
    max_epochs: int,
    patience: int,
    seed: int,
) -> list[Perceptron]:
    """Train one network with L-BFGS per (training, validation) pair in ``sample_weights``.

    ``shape`` is the number of inputs and hidden units. The cases are cached once as matrix blocks,
    and each pass over them runs one epoch for every network that is still training.
    """
    train_weights, val_weights = zip(*sample_weights, strict=True)
    label = col(TARGET).cast("double")
    odds = (
        (F.sum(w * label) + 0.5) / (F.sum(w * (1 - label)) + 0.5) for w in train_weights
    )
    n_cases, *priors = cases.select(count("*"), *map(ln, odds)).first()
    n_cores = cases.sparkSession.sparkContext.defaultParallelism
    blocks = (
        cases.select(FEATURES, array(label), array(*train_weights), array(*val_weights))
        .toDF(*_BLOCK_FIELDS)
        .coalesce(max(n_cores, n_cases * shape[0] // _VALUES_PER_TASK))
        .mapInArrow(
            kernels.pack_rows, ", ".join(f"{name} binary" for name in _BLOCK_FIELDS)
        )
        .rdd.map(
            partial(
                kernels.unpack_rows,
                widths=(shape[0], 1, len(sample_weights), len(sample_weights)),
            )
        )
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    optimizers = [
        _run_lbfgs(_init_weights(*shape, seed, p), max_epochs, patience) for p in priors
    ]
    results = dict.fromkeys(range(len(sample_weights)))
    best_nets = {}
    try:
        while results:
            candidates = {}
            for net_id, result in results.items():
                try:
                    candidates[net_id] = Perceptron(
                        optimizers[net_id].send(result), shape[1]
                    )
                except StopIteration as stop:
                    best_nets[net_id] = Perceptron(stop.value, shape[1])
            results = (
                _compute_losses_and_gradients(blocks, candidates, penalty)
                if candidates
                else {}
            )
        return [best_nets[net_id] for net_id in range(len(sample_weights))]
    finally:
        blocks.unpersist()


def _run_lbfgs(
    initial_weights: np.ndarray, max_epochs: int, patience: int
) -> Generator[np.ndarray, tuple, np.ndarray]:
    """Run L-BFGS with early stopping and return the weights with the lowest validation loss.

    Yields candidate weights and receives their (validation loss, objective, gradient). A step that
    does not sufficiently decrease the objective is halved in the next epoch (backtracking).
    """
    best = current = candidate = initial_weights
    objective = np.inf
    gradient = np.zeros_like(candidate)
    best_loss = np.inf
    best_epoch = 0
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for epoch in range(max_epochs):
        val_loss, new_objective, new_gradient = yield candidate
        if val_loss < best_loss:
            best = candidate
            best_loss = val_loss
            best_epoch = epoch
        if epoch - best_epoch >= patience:
            break
        step = candidate - current
        if new_objective > objective + _SUFFICIENT_DECREASE * (step @ gradient):
            candidate = current + step / 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        current = candidate
        objective = new_objective
        gradient = new_gradient
        candidate = current - _apply_inverse_hessian(gradient, history)
    return best


def _init_weights(
    n_inputs: int, hidden_units: int, seed: int, prior: float
) -> np.ndarray:
    """Initialize small random weights, with the output bias set to the prior log-odds."""
    weights = np.random.default_rng(seed).normal(size=(n_inputs + 2) * hidden_units + 1)
    hidden, output = Perceptron(weights, hidden_units).layers
    hidden *= 0.1 / np.sqrt(n_inputs)
    output /= np.sqrt(hidden_units)
    output[0] = prior
    return weights


def _compute_losses_and_gradients(
    blocks: RDD, nets: Mapping[int, Perceptron], penalty: float
) -> dict[int, tuple]:
    """Return each network's validation loss, L2-regularized training loss and gradient.

    Biases are not regularized.
    """
    evaluate_block = partial(
        kernels.net_losses, nets={net_id: net.layers for net_id, net in nets.items()}
    )
    results = {}
    for (net_id, net), sums in zip(
        nets.items(),
        reduce_partial_results(blocks.map(evaluate_block), add),
        strict=True,
    ):
        l2_gradient = penalty * net.weights
        for layer in Perceptron(l2_gradient, net.hidden_units).layers:
            layer[0] = 0
        results[net_id] = (
            sums[0],
            sums[1] + (l2_gradient @ net.weights) / 2,
            sums[2:] + l2_gradient,
        )
    return results


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return 0.1 * gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
