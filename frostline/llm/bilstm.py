"""Training and inference for a bidirectional LSTM that predicts a probability for each item in a sequence.

Sequences are concatenated into one matrix without padding, and each timestep processes all sequences still active.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from frostline.llm.arrays import lengths_to_offsets


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _iter_timesteps(lengths: np.ndarray, backwards: bool) -> Iterator[np.ndarray]:
    """Yield each timestep's row indices, longest sequence first, so the active sequences always form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for step, count in enumerate(active_counts):
        yield starts[:count] + (lengths[:count] - 1 - step if backwards else step)


class BiLstm:
    """An embedding layer, one LSTM in each direction, and a logistic output over all three."""

    def __init__(self, input_size: int, width: int = 32, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self._width = width
        shapes = {
            "embed": (input_size, width),
            "feed": (2, width, 4 * width),
            "recur": (2, width, 4 * width),
        }
        self.weights = {
            name: rng.normal(0, 0.1, shape)
            for name, shape in {**shapes, "out": 3 * width}.items()
        }
        # Gate order is input, forget, output, candidate. A positive initial forget bias preserves long-range context.
        self.weights["bias"] = np.tile(np.repeat([0.0, 2.0, 0.0, 0.0], width), (2, 1))
        self.weights = {
            name: values.astype(np.float32) for name, values in self.weights.items()
        }

    def _states(
        self, inputs: np.ndarray, lengths: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return each item's forward hidden state, backward hidden state and embedding, concatenated."""
        weights, width = self.weights, self._width
        embedded = np.maximum(inputs @ weights["embed"], 0)
        states = np.tile(embedded, 3)
        for direction in (0, 1):
            input_projection = (
                embedded @ weights["feed"][direction] + weights["bias"][direction]
            )
            hidden = cell = np.zeros((len(lengths), width), embedded.dtype)
            for rows in _iter_timesteps(lengths, backwards=direction == 1):
                prev_hidden = hidden[: len(rows)]
                prev_cell = cell[: len(rows)]
                preactivation = (
                    input_projection[rows] + prev_hidden @ weights["recur"][direction]
                )
                gates = _sigmoid(preactivation[:, : 3 * width])
                candidate = np.tanh(preactivation[:, 3 * width :])
                cell = (
                    gates[:, :width] * candidate
                    + gates[:, width : 2 * width] * prev_cell
                )
                hidden = states[rows, direction * width : (direction + 1) * width] = (
                    gates[:, 2 * width :] * np.tanh(cell)
                )
                if cache is not None:
                    cache[direction].append(
                        (rows, prev_hidden, prev_cell, gates, candidate, np.tanh(cell))
                    )
        return states

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _sigmoid(self._states(inputs, lengths) @ self.weights["out"])

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        width = self._width
        cache = [[], []]
        states = self._states(inputs, lengths, cache)
        d_logits = (_sigmoid(states @ weights["out"]) - labels) / len(labels)
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["out"] = states.T @ d_logits
        *d_states, d_embedded = np.split(np.outer(d_logits, weights["out"]), 3, axis=1)
        embedded = states[:, 2 * width :]
        for direction in (0, 1):
            d_input_projection = np.zeros((len(inputs), 4 * width), states.dtype)
            d_hidden_next, d_cell_next = np.zeros(
                (2, len(lengths), width), states.dtype
            )
            for rows, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(
                cache[direction]
            ):
                d_hidden = d_states[direction][rows] + d_hidden_next[: len(rows)]
                d_cell = (
                    d_hidden * gates[:, 2 * width :] * (1 - tanh_cell**2)
                    + d_cell_next[: len(rows)]
                )
                d_gates = np.hstack(
                    [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
                )
                d_preactivation = np.hstack(
                    [
                        d_gates * gates * (1 - gates),
                        d_cell * gates[:, :width] * (1 - candidate**2),
                    ]
                )
                d_input_projection[rows] = d_preactivation
                grads["recur"][direction] += prev_hidden.T @ d_preactivation
                d_hidden_next[: len(rows)] = (
                    d_preactivation @ weights["recur"][direction].T
                )
                d_cell_next[: len(rows)] = d_cell * gates[:, width : 2 * width]
            grads["feed"][direction], grads["bias"][direction] = (
                embedded.T @ d_input_projection,
                d_input_projection.sum(axis=0),
            )
            d_embedded = d_embedded + d_input_projection @ weights["feed"][direction].T
        grads["embed"] = inputs.T @ (d_embedded * (embedded > 0))
        return grads

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one Adam step per batch of (inputs, lengths, labels) until the batches or learning rates run out."""
        first_moments, second_moments = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, (learning_rate, batch) in enumerate(
            zip(learning_rates, batches), start=1
        ):
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / scale
                )
