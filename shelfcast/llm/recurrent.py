"""A byte-level bidirectional GRU for sequence labeling, and its training loop.

Both directions are computed in the same vectorized operations: axis 0 of the hidden state is the direction, and the
backward direction reads its input reversed. Gates are stacked in the order update, reset, candidate.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Padding symbol used before and after a text; symbols 0 to 255 are the byte values.
PADDING = 256
NUM_SYMBOLS = 257

# Adam's default decay rates (beta1, beta2) for the first and second moment estimates.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Network(NamedTuple):
    """The GRU's weights, or their gradients.

    Attributes:
        inputs: ``[gate, direction * NUM_SYMBOLS + symbol, unit]``; the input is one-hot, so it selects a row.
        recurrent: ``[gate, direction, unit, unit]``.
        outputs: ``[direction, label, unit]``.
        bias: ``[label, 1, 1]``.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_units: int, n_labels: int, rng: np.random.Generator) -> Network:
        """Initialize small random weights, biasing the update gates to retain state over different timescales."""
        inputs = rng.normal(0, 0.1, (3, 2 * NUM_SYMBOLS, n_units))
        inputs[0] += np.linspace(-0.5, 1.5, n_units)
        recurrent = rng.normal(0, 0.5 / n_units**0.5, (3, 2, n_units, n_units))
        outputs = rng.normal(0, 1 / n_units**0.5, (2, n_labels, n_units))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, outputs, np.zeros((n_labels, 1, 1)))
            )
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities of shape ``[label, position, sequence]`` for symbols of shape ``[position, sequence]``."""
        return self._softmax(self._states(_bidirectional_indices(symbols)))

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Network]:
        """Compute the mean cross-entropy over non-padding positions, and its gradients by backpropagation through time.

        A sequence's label is used as the target at all of its positions.
        """
        input_indices = _bidirectional_indices(symbols)
        tape = []
        states = self._states(input_indices, tape)
        loss_weights = (
            (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
        ).astype(states.dtype)
        d_logits = self._softmax(states)
        target_index = (labels, slice(None), np.arange(len(labels)))
        loss = -(np.log(d_logits[target_index] + 1e-30) * loss_weights.T).sum()
        d_logits[target_index] -= 1
        d_logits *= loss_weights

        seq_len, n_units = len(symbols), states.shape[-1]
        d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
            2, len(d_logits), -1
        )
        d_states = (d_logits_by_direction.mT @ self.outputs).reshape(
            2, seq_len, -1, n_units
        )
        d_input_proj, d_hidden_proj = np.empty((2, 3, *d_states.shape), states.dtype)
        d_state_next = 0
        for step in reversed(range(seq_len)):
            (update, reset, candidate), hidden_proj = tape[step]
            d_state = d_states[:, step] + d_state_next
            d_gates = d_input_proj[:, :, step]
            d_candidate = d_state * (1 - update)
            d_gates[2] = d_candidate * (1 - candidate**2)
            d_gates[1] = d_gates[2] * hidden_proj[2] * 2 * reset * (1 - reset)
            d_gates[0] = d_candidate * (states[:, step] - candidate) * 2 * update
            d_hidden_proj[:, :, step] = d_gates
            d_hidden_proj[2, :, step] *= reset
            d_state_next = d_state * update + (
                d_hidden_proj[:, :, step] @ self.recurrent.mT
            ).sum(axis=0)

        flat_indices = (input_indices[..., None] * n_units + np.arange(n_units)).ravel()
        d_inputs = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
                for d_gate in d_input_proj
            ]
        )
        return float(loss), Network(
            d_inputs.reshape(self.inputs.shape),
            states[:, :-1].reshape(2, -1, n_units).mT
            @ d_hidden_proj.reshape(3, 2, -1, n_units),
            d_logits_by_direction @ states[:, 1:].reshape(2, -1, n_units),
            d_logits.sum(axis=(1, 2), keepdims=True),
        )

    def _states(
        self, input_indices: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return hidden states of shape ``[direction, step, sequence, unit]``, starting with the zero state.

        If ``tape`` is given, each step's gate activations and hidden projections are appended for the backward pass.
        """
        _, seq_len, batch_size = input_indices.shape
        states = np.empty(
            (2, seq_len + 1, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        states[:, 0] = state
        for step in range(seq_len):
            gates = self.inputs.take(input_indices[:, step], axis=1)
            hidden_proj = state @ self.recurrent
            (update, reset, candidate), sigmoid_gates = gates, gates[:2]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is faster to compute.
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state -= candidate
            state *= update
            state += candidate
            states[:, step + 1] = state
            if tape is not None:
                tape.append((gates, hidden_proj))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        _, _, batch_size, n_units = states.shape
        logits_by_direction = self.outputs @ states[:, 1:].reshape(2, -1, n_units).mT
        logits, backward_logits = logits_by_direction.reshape(
            2, len(self.bias), -1, batch_size
        )
        logits += backward_logits[:, ::-1]
        logits += self.bias
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=0)
        return logits


def train(
    network: Network,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    lr: float,
) -> None:
    """Train in place with Adam on batches of symbols and labels. The learning rate decays linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradients = network.gradients(*next_batch())
        step_size = (
            lr
            * (1 - (step - 1) / steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return each direction's row indices into ``Network.inputs``, with shape ``[direction, step, sequence]``."""
    return np.stack([symbols, symbols[::-1] + NUM_SYMBOLS]).astype(np.intp, order="C")
