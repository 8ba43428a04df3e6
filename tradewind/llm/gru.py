"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Both directions are computed in the same step. Per-step arrays have shape (gate, direction, window, unit), with gates
ordered update, reset, candidate. Gates use `(1 + tanh x) / 2`, which equals `sigmoid(2x)` and is much faster in NumPy.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PAD = 256

_VOCAB_SIZE = PAD + 1
_PAD_INDICES = [PAD, _VOCAB_SIZE + PAD]


class Network(NamedTuple):
    inputs: np.ndarray
    """Input embeddings for each gate, including the bias. Shape: (gate, direction * token, unit)."""
    recurrent: np.ndarray
    """Recurrent weights. Shape: (gate, direction, unit, unit)."""
    output: np.ndarray
    """Output weights. Shape: (direction, label, unit)."""
    bias: np.ndarray
    """Output bias. Shape: (label, 1)."""

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_labels: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "Network":
        """Initialise random weights. The update gate saturates at 0 on padding, so padding never changes the state."""
        inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
        inputs[0] -= 1
        inputs[0, _PAD_INDICES] = -1e4
        recurrent = rng.normal(
            0, 0.3 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        output = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, output, np.zeros((num_labels, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window), given one token window per row. Padding gets 0."""
        input_ids = _input_indices_by_step(windows)
        state = np.zeros((2, len(windows), self.inputs.shape[2]), self.inputs.dtype)
        gates, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
        direction_logits = np.empty(
            (len(input_ids), 2, len(self.bias), len(windows)), state.dtype
        )
        for step, step_ids in enumerate(input_ids):
            self._gates(step_ids, state, gates, hidden_proj)
            update, _, delta = gates
            delta -= state
            delta *= update
            state += delta
            np.matmul(self.output, state.mT, out=direction_logits[step])
        return self._softmax(direction_logits, windows)

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Return the mean per-position cross-entropy loss and its gradient, using backpropagation through time."""
        input_ids = _input_indices_by_step(windows)
        hidden_size = self.inputs.shape[2]
        states = np.zeros(
            (len(input_ids) + 1, 2, len(windows), hidden_size), self.inputs.dtype
        )
        gates, hidden_projs = np.empty(
            (2, len(input_ids), 3, *states.shape[1:]), states.dtype
        )
        for step, step_ids in enumerate(input_ids):
            self._gates(step_ids, states[step], gates[step], hidden_projs[step])
            states[step + 1] = states[step] + gates[step, 0] * (
                gates[step, 2] - states[step]
            )

        probs = self._softmax(self.output @ states[1:].mT, windows)
        one_hot = (labels.T[:, None] == np.arange(len(self.bias))[:, None]) & (
            windows.T != PAD
        )[:, None]
        d_logits = (probs - one_hot) / int(one_hot.sum())
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_direction_logits.mT @ self.output

        d_gates = np.empty_like(gates)
        d_hidden_projs = np.empty_like(gates)
        d_state_next = 0
        for step in reversed(range(len(input_ids))):
            update, reset, candidate = gates[step]
            d_state = d_states[step] + d_state_next
            d_gates[step, 2] = d_state * update * (1 - candidate**2)
            d_gates[step, 1] = (
                d_gates[step, 2] * hidden_projs[step, 2] * 2 * reset * (1 - reset)
            )
            d_gates[step, 0] = (
                d_state * (candidate - states[step]) * 2 * update * (1 - update)
            )
            d_hidden_projs[step] = d_gates[step]
            d_hidden_projs[step, 2] *= reset
            d_state_next = d_state * (1 - update) + (
                d_hidden_projs[step] @ self.recurrent.mT
            ).sum(axis=0)

        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_inputs = [
            np.bincount(flat_indices, d_gates[:, gate].ravel(), self.inputs[0].size)
            for gate in range(3)
        ]
        return -float(np.log(probs[one_hot] + 1e-30).mean()), Network(
            np.reshape(d_inputs, self.inputs.shape).astype(states.dtype),
            (states[:-1, None].mT @ d_hidden_projs).sum(axis=0),
            (d_direction_logits @ states[1:]).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float = 0.02,
    ) -> "Network":
        """Return a copy trained on `steps` batches of windows and labels, using Adam with linear decay to 0."""
        network = Network(*map(np.copy, self))
        first_moments = list(map(np.zeros_like, self))
        second_moments = list(map(np.zeros_like, self))
        for step, batch in zip(range(1, steps + 1), batches):
            _, grads = network.gradient(*batch)
            clip_scale = 1 / max(1, np.sqrt(sum(np.sum(g**2) for g in grads)))
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weights, grad, first_moment, second_moment in zip(
                network, grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (clip_scale * grad - first_moment)
                second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def _gates(
        self,
        input_ids: np.ndarray,
        state: np.ndarray,
        gates: np.ndarray,
        hidden_proj: np.ndarray,
    ) -> None:
        """Write one step's gate activations to `gates` and the recurrent projection of `state` to `hidden_proj`."""
        np.matmul(state, self.recurrent, out=hidden_proj)
        np.take(self.inputs, input_ids, axis=1, out=gates, mode="clip")
        sigmoid_gates, candidate = gates[:2], gates[2]
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += sigmoid_gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)

    def _softmax(self, direction_logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((windows.T != PAD) / exp_logits.sum(axis=1))[:, None]


def _input_indices_by_step(windows: np.ndarray) -> np.ndarray:
    """Return each step's row indices into `inputs`, with shape (step, direction, window)."""
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)
