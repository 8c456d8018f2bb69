"""A bidirectional LSTM that outputs one logit per sequence element."""

from collections.abc import Iterator

import numpy as np

from reelrank.llm.kernels.learning import Adam, sigmoid
from reelrank.llm.kernels.ragged import Ragged, lengths_to_offsets

_MAX_GRADIENT_NORM = 1.0

# Weight decay on the input layer keeps rare features from retaining spurious weights.
_INPUT_DECAY = 0.5


def _pack_sequences(sequences: Ragged) -> tuple[np.ndarray, list[slice]]:
    """Return the time-major element indices for both directions, and a slice for each time step.

    Within a step, sequences are sorted longest first, so the active ones always form a prefix and
    no padding is needed.
    """
    rows = sequences.rows()
    positions = sequences.places()
    lengths = sequences.lengths[rows]
    forward_order = np.lexsort([rows, -lengths, positions])
    backward_order = forward_order + (lengths - 1 - 2 * positions)[forward_order]
    bounds = lengths_to_offsets(np.bincount(positions)).tolist()
    return np.stack([forward_order, backward_order]), list(
        map(slice, bounds, bounds[1:])
    )


class BiLstm:
    """A dense layer, forward and backward LSTMs, and a linear output layer over all three."""

    def __init__(self, n_inputs: int, size: int, rng: np.random.Generator):
        def init_weights(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.size = size
        self.weights = {
            "dense": init_weights(n_inputs, size, scale=0.05),
            "input": init_weights(2, size, 4 * size, scale=size**-0.5),
            "recurrent": init_weights(2, size, 4 * size, scale=0.5 * size**-0.5),
            "gate_bias": np.zeros((2, 1, 4 * size), np.float32),
            "read_state": init_weights(2, size, 1, scale=0.1),
            "read_dense": init_weights(size, scale=0.1),
        }

    def logits(self, sequences: Ragged) -> np.ndarray:
        return self._forward(sequences)[0]

    def _forward(self, sequences: Ragged, tape: list | None = None):
        weights, size = self.weights, self.size
        order, steps = _pack_sequences(sequences)
        dense = np.maximum(sequences.values @ weights["dense"], 0)
        input_proj = dense[order] @ weights["input"] + weights["gate_bias"]
        states = np.zeros((*order.shape, size), dense.dtype)
        state = cell = np.zeros((2, len(sequences), size), dense.dtype)
        for step in steps:
            prev_state, prev_cell = (
                prev[:, : step.stop - step.start] for prev in (state, cell)
            )
            preact = input_proj[:, step] + prev_state @ weights["recurrent"]
            gates = sigmoid(preact[..., size:])
            candidate = np.tanh(preact[..., :size])
            cell = gates[..., :size] * candidate + gates[..., size:-size] * prev_cell
            cell_tanh = np.tanh(cell)
            states[:, step] = state = gates[..., -size:] * cell_tanh
            if tape is not None:
                tape.append((step, prev_state, prev_cell, gates, candidate, cell_tanh))
        logits = dense @ weights["read_dense"]
        for indices, direction_logits in zip(order, states @ weights["read_state"]):
            logits[indices] += direction_logits[:, 0]
        return logits, order, dense, states

    def gradients(self, sequences: Ragged, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean logistic loss by backpropagation through time."""
        weights, size, tape = self.weights, self.size, []
        logits, order, dense, states = self._forward(sequences, tape)
        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_states = d_logits[order][..., None] * weights["read_state"].mT
        d_cells = np.zeros_like(states)
        prev_states = np.zeros_like(states)
        d_preact = np.zeros((*order.shape, 4 * size), dense.dtype)
        for t in reversed(range(len(tape))):
            step, prev_states[:, step], prev_cell, gates, candidate, cell_tanh = tape[t]
            d_cell = d_cells[:, step] + d_states[:, step] * gates[..., -size:] * (
                1 - cell_tanh**2
            )
            d_gates = [
                d_cell * candidate,
                d_cell * prev_cell,
                d_states[:, step] * cell_tanh,
            ]
            d_preact[:, step, size:] = (
                np.concatenate(d_gates, axis=-1) * gates * (1 - gates)
            )
            d_preact[:, step, :size] = d_cell * gates[..., :size] * (1 - candidate**2)
            if t:
                start = tape[t - 1][0].start
                prev_step = slice(start, start + step.stop - step.start)
                d_states[:, prev_step] += d_preact[:, step] @ weights["recurrent"].mT
                d_cells[:, prev_step] = d_cell * gates[..., size:-size]

        d_dense = np.outer(d_logits, weights["read_dense"])
        for indices, d_inputs in zip(order, d_preact @ weights["input"].mT):
            d_dense[indices] += d_inputs
        return {
            "dense": sequences.values.T @ (d_dense * (dense > 0)),
            "input": dense[order].mT @ d_preact,
            "recurrent": prev_states.mT @ d_preact,
            "gate_bias": d_preact.sum(axis=1, keepdims=True),
            "read_state": states.mT @ d_logits[order][..., None],
            "read_dense": dense.T @ d_logits,
        }

    def fit(
        self, batches: Iterator[tuple[Ragged, np.ndarray]], n_steps: int, lr: float
    ) -> None:
        """Train on ``n_steps`` batches of sequences with a binary label for each element."""
        optimizer = Adam(self.weights)
        for step, batch in zip(range(n_steps), batches):
            gradients = self.gradients(*batch)
            norm = np.sqrt(
                sum(np.vdot(gradient, gradient) for gradient in gradients.values())
            )
            scale = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
            clipped = {name: gradient * scale for name, gradient in gradients.items()}
            optimizer.step(clipped, decayed_lr := lr * (1 - step / n_steps))
            self.weights["dense"] *= 1 - _INPUT_DECAY * decayed_lr
