"""Spark passes for network training: full-batch gradient steps and mini-batch epochs.

Running one job per 16-row batch would be dominated by scheduling overhead. Instead, each epoch
trains network replicas on separate shards with standard mini-batch Adam and then averages them
(McDonald, Hall and Mann, 2010). An epoch runs as a single job with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from fitloom.models.blocks import Block, RowBlocks, iter_slices
from fitloom.models.network import Network, softmax

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.999
_EPSILON = 1e-7

_SLICE_ROWS, _STEPS_AT_ONCE = 4_096, 32


class Scores(NamedTuple):
    """Cross-entropy and accuracy for a classifier, or MSE and MAE for a regressor."""

    loss: float | None
    metric: float | None


@dataclass(frozen=True, eq=False)
class Learner:
    """A network and its Adam optimizer state: moment estimates and step count."""

    network: Network
    first_moment: np.ndarray
    second_moment: np.ndarray
    steps: int

    @classmethod
    def start(cls, network: Network) -> "Learner":
        return cls(network, *np.zeros((2, len(network.parameters))), 0)

    def stacked(self) -> np.ndarray:
        return np.stack(
            [self.network.parameters, self.first_moment, self.second_moment]
        )

    def advanced(self, state: np.ndarray, steps: int) -> "Learner":
        parameters, first_moment, second_moment = state
        network = replace(self.network, parameters=parameters)
        return Learner(network, first_moment, second_moment, self.steps + steps)


def whole_table_step(
    blocks: RowBlocks, learner: Learner, rate: float
) -> tuple[Scores, Learner]:
    """Take a full-batch Adam step in one pass; return pre-step scores and the updated learner."""
    aggregate_block = partial(_scores_and_gradient, learner.network)
    means = (
        blocks.sum_blocks(aggregate_block, learner.network.parameters.size)
        / blocks.n_train
    )
    state = learner.stacked()
    _adam_step(state, means[2:], learner.steps + 1, rate)
    return Scores(*means[:2].tolist()), learner.advanced(state, 1)


def run_epoch(
    blocks: RowBlocks, learner: Learner, batch_size: int, rate: float, seed: int
) -> tuple[Scores, Scores, Learner]:
    """Train for one epoch in a single pass.

    Returns the training and validation scores from before the epoch, and the updated learner.
    """
    train_block = partial(_train_block_epoch, learner, batch_size, rate, seed)
    sums = blocks.sum_blocks(train_block, learner.stacked().size)
    steps = sums[4] / blocks.n_train
    state = sums[5:].reshape(3, -1) / blocks.n_train
    return *_mean_scores(blocks, sums), learner.advanced(state, int(np.rint(steps)))


def evaluate_network(blocks: RowBlocks, network: Network) -> tuple[Scores, Scores]:
    """Return the network's training and validation scores."""
    return _mean_scores(
        blocks, blocks.sum_blocks(partial(_score_sums_by_split, network))
    )


def _mean_scores(blocks: RowBlocks, sums: np.ndarray) -> tuple[Scores, Scores]:
    return tuple(
        Scores(*(split_sums / n).tolist()) if n else Scores(None, None)
        for split_sums, n in (
            (sums[0:2], blocks.n_train),
            (sums[2:4], blocks.n_held_out),
        )
    )


def _train_block_epoch(
    start: Learner, batch_size: int, rate: float, seed: int, block: Block
) -> np.ndarray:
    """Train a block's replicas for one epoch.

    Returns a flat array of the initial network's score sums, followed by the sums of the
    replicas' step counts and states, weighted by row count.
    """
    inputs, labels, held_out, replicas = block
    train_idx = np.flatnonzero(~held_out)
    replica_ids, offsets, sizes = np.unique(
        replicas[train_idx], return_index=True, return_counts=True
    )
    shards = [
        np.random.default_rng([seed, start.steps, replica_id]).permutation(row_idx)
        for replica_id, row_idx in zip(replica_ids, np.split(train_idx, offsets[1:]))
    ]
    steps, states = _train_replicas(start, inputs, labels, shards, batch_size, rate)
    return np.hstack(
        [
            _score_sums_by_split(start.network, block),
            sizes @ steps,
            (sizes @ states).ravel(),
        ]
    )


def _train_replicas(
    learner: Learner,
    inputs: np.ndarray,
    labels: np.ndarray,
    shards: list[np.ndarray],
    batch_size: int,
    rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Train one replica per shard and return their step counts and final states.

    Each shard lists row indices in training order. Updates are vectorized across replicas, with
    the final batches padded with zero-weight rows.
    """
    steps = np.array([-(-len(shard) // batch_size) for shard in shards], int)
    batches = _stacked_batches(inputs, labels, shards, batch_size, steps.max(initial=0))

    network = learner.network
    final_steps = set(steps.tolist())
    state = np.repeat(learner.stacked()[:, None, :], len(shards), axis=1)
    final_state = np.empty_like(state)
    gradient = np.empty_like(state[0])
    layers = network.layers(state[0])
    layer_grads = network.layers(gradient)
    for step, (x, y, row_weights) in enumerate(batches, start=1):
        activations = _forward(layers, x)
        _backward(
            layers,
            activations,
            _output_gradient(activations[-1], y) * row_weights,
            layer_grads,
        )
        _adam_step(state, gradient, learner.steps + step, rate)
        if step in final_steps:
            final_state[:, steps == step] = state[:, steps == step]
    return steps, final_state


def _stacked_batches(
    inputs: np.ndarray,
    labels: np.ndarray,
    shards: list[np.ndarray],
    batch_size: int,
    steps: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each step's inputs, labels and row weights for all replicas, copying in chunks."""
    sizes = np.array([len(shard) for shard in shards], int)
    row_idx = np.concatenate([*shards, [0]])
    offsets = (sizes.cumsum() - sizes)[:, None]
    all_positions = np.arange(steps * batch_size).reshape(-1, 1, batch_size)
    for chunk_start in range(0, steps, _STEPS_AT_ONCE):
        positions = all_positions[chunk_start : chunk_start + _STEPS_AT_ONCE]
        valid_mask = (positions < sizes[:, None])[:, :, None, :]
        row_weights = valid_mask / np.maximum(valid_mask.sum(axis=-1, keepdims=True), 1)
        batch_row_idx = row_idx.take(offsets + positions, mode="clip")
        features = inputs.take(batch_row_idx, axis=1).transpose(1, 2, 0, 3)
        yield from zip(features, labels.take(batch_row_idx), row_weights)


def _score_sums_by_split(network: Network, block: Block) -> np.ndarray:
    """Return the loss and metric sums for a block's training rows, then its validation rows."""
    layers, sums = network.layers(), np.zeros((2, 2))
    for inputs, labels, held_out, *_ in iter_slices(block, _SLICE_ROWS):
        split_masks = np.stack([~held_out, held_out]).astype(float)
        sums += split_masks @ _row_scores(_forward(layers, inputs)[-1], labels).T
    return sums.ravel()


def _scores_and_gradient(network: Network, block: Block) -> np.ndarray:
    """Sum the loss, metric and gradient over a block."""
    gradient = np.empty_like(network.parameters)
    layers = network.layers()
    layer_grads = network.layers(gradient)
    sums = np.zeros(2 + len(gradient))
    for inputs, labels, *_ in iter_slices(block, _SLICE_ROWS):
        activations = _forward(layers, inputs)
        _backward(
            layers, activations, _output_gradient(activations[-1], labels), layer_grads
        )
        sums += np.append(_row_scores(activations[-1], labels).sum(axis=1), gradient)
    return sums


def _forward(layers: list, inputs: np.ndarray) -> list[np.ndarray]:
    """Return the inputs and each layer's activations, with shape ``(n_units, n_rows)``."""
    activations = [inputs]
    for weights, biases in layers:
        values = weights @ activations[-1]
        values += biases
        is_hidden = len(activations) < len(layers)
        activations.append(np.maximum(values, 0.0, out=values) if is_hidden else values)
    return activations


def _backward(
    layers: list, activations: list, output_grad: np.ndarray, layer_grads: list
) -> None:
    """Backpropagate ``output_grad``, writing parameter gradients into the ``layer_grads`` views."""
    for layer_idx in reversed(range(len(layers))):
        np.matmul(output_grad, activations[layer_idx].mT, out=layer_grads[layer_idx][0])
        output_grad.sum(axis=-1, keepdims=True, out=layer_grads[layer_idx][1])
        if layer_idx:
            output_grad = layers[layer_idx][0].mT @ output_grad
            output_grad *= activations[layer_idx] > 0


def _output_gradient(outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of each row's loss with respect to the last layer's outputs."""
    labels = labels[..., None, :]
    n_units = outputs.shape[-2]
    if n_units == 1:
        return 2 * (outputs - labels)
    return softmax(outputs) - (labels == np.arange(n_units)[:, None])


def _row_scores(outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the loss and metric for each row."""
    if len(outputs) == 1:
        errors = outputs[0] - labels
        return np.stack([errors * errors, np.abs(errors)])
    logits = outputs - outputs.max(axis=0)
    label_logits = logits[labels.astype(int), np.arange(len(labels))]
    return np.stack(
        [
            np.log(np.exp(logits).sum(axis=0)) - label_logits,
            outputs.argmax(axis=0) == labels,
        ]
    )


def _adam_step(state: np.ndarray, gradient: np.ndarray, step: int, rate: float) -> None:
    """Update stacked parameters, first moment and second moment in place."""
    parameters, first_moment, second_moment = state
    first_moment += (1 - _FIRST_DECAY) * (gradient - first_moment)
    second_moment += (1 - _SECOND_DECAY) * (gradient * gradient - second_moment)
    denominator = np.sqrt(second_moment / (1 - _SECOND_DECAY**step)) + _EPSILON
    parameters -= rate / (1 - _FIRST_DECAY**step) * first_moment / denominator
