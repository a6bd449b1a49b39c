"""A bidirectional GRU with attention pooling, implemented in NumPy.

The GRU (Cho et al., 2014) encodes windows of word vectors. Attention (Yang et al., 2016) weights
every word across a section's windows, and the section's logit is computed from the weighted mean
of their hidden states. States have axes (step, direction, unit, window), so a single matrix
multiplication advances both directions.
"""

from typing import NamedTuple

import numpy as np

# Bound on the magnitude of attention logits, so their exponentials can be summed without overflow.
_ATTENTION_RANGE = 6.0


class Weights(NamedTuple):
    """Model parameters. Gates are stacked in the order reset, update, candidate."""

    inputs: np.ndarray
    states: np.ndarray
    biases: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    @classmethod
    def initial(cls, n_inputs: int, units: int, rng: np.random.Generator) -> "Weights":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            inputs=sample_normal(n_inputs**-0.5, 2, 3 * units, n_inputs),
            states=sample_normal(0.5 * units**-0.5, 2, 3 * units, units),
            biases=sample_normal(0, 2, 3 * units, 1),
            attention=sample_normal(0, 2 * units),
            output=sample_normal(0, 2 * units),
            intercept=sample_normal(0, 1),
        )


class ForwardPass:
    """A forward pass over a batch of windows.

    ``vectors`` has axes (step, window, input), and ``mask`` is 0 at padded positions. ``sums`` has
    one row per window: the attention-weighted sum of hidden states, followed by the sum of the
    attention weights.
    """

    def __init__(self, weights: Weights, vectors: np.ndarray, mask: np.ndarray):
        n_steps, n_windows, _ = vectors.shape
        units = weights.states.shape[-1]
        self._weights, self._units = weights, units
        self._inputs = np.stack([vectors, vectors[::-1]], axis=1)
        self._gates = weights.inputs @ self._inputs.swapaxes(2, 3)
        self._recalled = np.empty((n_steps, 2, units, n_windows), vectors.dtype)
        self._history = np.zeros((n_steps + 1, 2, units, n_windows), vectors.dtype)
        for step in range(n_steps):
            self._advance(step)
        self._states = np.concatenate(
            [self._history[1:, 0], self._history[:0:-1, 1]], axis=1
        )
        self._interest = np.tanh(weights.attention @ self._states)
        self._emphasis = np.exp(_ATTENTION_RANGE * self._interest) * mask
        weighted_sum = np.einsum("tuw,tw->wu", self._states, self._emphasis)
        self.sums = np.column_stack([weighted_sum, self._emphasis.sum(axis=0)])

    def _advance(self, step: int) -> None:
        h_prev = self._history[step]
        h_next = self._history[step + 1]
        gates = self._gates[step]
        reset, update, candidate = self._split(gates)
        hidden_proj = self._weights.states @ h_prev
        sigmoid_gates = gates[:, : 2 * self._units]
        gates += self._weights.biases
        sigmoid_gates += hidden_proj[:, : 2 * self._units]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        self._recalled[step] = hidden_proj[:, 2 * self._units :]
        candidate += reset * self._recalled[step]
        np.tanh(candidate, out=candidate)
        np.subtract(h_prev, candidate, out=h_next)
        h_next *= update
        h_next += candidate

    def backward(self, d_sums: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return the gradients for the first four ``Weights`` fields and for ``vectors``."""
        weights, units = self._weights, self._units
        d_weighted_sum = d_sums[:, :-1].T
        d_normalizer = d_sums[:, -1]
        d_attn_weights = (
            np.einsum("tuw,uw->tw", self._states, d_weighted_sum) + d_normalizer
        )
        d_attn_scores = (
            d_attn_weights * self._emphasis * _ATTENTION_RANGE * (1 - self._interest**2)
        )
        d_states = self._emphasis[:, None] * d_weighted_sum
        d_states += d_attn_scores[:, None] * weights.attention[:, None]
        d_history = np.stack([d_states[:, :units], d_states[::-1, units:]], axis=1)

        d_gates = np.empty_like(self._gates)
        d_hidden_proj = np.empty_like(self._gates)
        d_recurrent = 0
        for step in reversed(range(len(d_history))):
            reset, update, candidate = self._split(self._gates[step])
            d_reset, d_update, d_candidate = self._split(d_gates[step])
            d_h_next = d_history[step] + d_recurrent
            d_candidate[:] = d_h_next * (1 - update) * (1 - candidate**2)
            d_update[:] = (
                d_h_next * (self._history[step] - candidate) * update * (1 - update)
            )
            d_reset[:] = d_candidate * self._recalled[step] * reset * (1 - reset)
            d_hidden_proj[step] = d_gates[step]
            d_hidden_proj[step, :, 2 * units :] *= reset
            d_recurrent = (
                d_h_next * update + weights.states.swapaxes(1, 2) @ d_hidden_proj[step]
            )

        d_inputs = d_gates.swapaxes(2, 3) @ weights.inputs
        gradients = (
            (d_gates @ self._inputs).sum(axis=0),
            (d_hidden_proj @ self._history[:-1].swapaxes(2, 3)).sum(axis=0),
            d_gates.sum(axis=(0, 3))[..., None],
            np.einsum("tuw,tw->u", self._states, d_attn_scores),
        )
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    def _split(self, gates: np.ndarray) -> tuple[np.ndarray, ...]:
        return tuple(
            gates[:, gate * self._units : (gate + 1) * self._units] for gate in range(3)
        )


def section_logits(weights: Weights, sums: np.ndarray) -> np.ndarray:
    """Compute each section's logit from ``ForwardPass.sums`` summed by section."""
    return sums[:, :-1] @ weights.output / sums[:, -1] + weights.intercept


def logit_gradients(
    weights: Weights, sums: np.ndarray, d_logits: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return the gradients for the ``output`` and ``intercept`` weights and for ``sums``."""
    pooled = sums[:, :-1] / sums[:, -1:]
    partials = np.column_stack(
        [np.tile(weights.output, (len(sums), 1)), -pooled @ weights.output]
    )
    d_sums = partials * (d_logits / sums[:, -1])[:, None]
    return (d_logits @ pooled, d_logits.sum(keepdims=True)), d_sums
