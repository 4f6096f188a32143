"""A NumPy bidirectional LSTM that outputs one score per sequence element.

See Hochreiter and Schmidhuber, "Long short-term memory", 1997. Sequences are packed, not padded:
time step ``t`` processes only sequences longer than ``t``, so a long sequence adds no overhead to the others.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from spendsort.llm.histogram_trees import logistic
from spendsort.llm.ragged import lengths_to_offsets, offsets_to_row_ids, concat_ranges


class _ForwardCache(NamedTuple):
    """Forward pass results. ``gates``, ``cells`` and ``states`` are indexed by direction, then packed by ``orders``."""

    orders: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    summaries: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """A dense layer feeding forward and backward LSTMs, with a linear output layer over all three concatenated."""

    embedding: np.ndarray
    embedding_bias: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_inputs: int,
        width: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "BiLstm":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[-2]), shape)

        # Gate order is input, forget, output, candidate. The forget gate's bias is 1 so that it starts open.
        gate_bias = np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], width), (2, 1, 1))
        recurrent = (
            init_weights(2, width, 4 * width),
            init_weights(2, width, 4 * width),
            gate_bias,
        )
        params = (
            init_weights(n_inputs, width),
            np.zeros(width),
            *recurrent,
            init_weights(3 * width, 1)[:, 0],
            np.zeros(1),
        )
        return cls(*(param.astype(dtype) for param in params))

    @property
    def parameters(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def margins(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the logit for each row of ``inputs``. Sequence ``i`` spans rows ``offsets[i]:offsets[i + 1]``."""
        return self._forward(inputs, offsets).margins

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the summed log loss for each of :attr:`parameters`. NaN labels contribute no loss."""
        cache = self._forward(inputs, offsets)
        width = len(self.embedding_bias)
        d_margins = np.nan_to_num(logistic(cache.margins) - labels).astype(inputs.dtype)
        d_embedded, *d_directions = np.split(
            np.outer(d_margins, self.output), 3, axis=1
        )
        d_states = np.array(
            [
                d_state[order]
                for d_state, order in zip(d_directions, cache.orders, strict=True)
            ]
        )
        d_cells = np.zeros_like(cache.cells)
        d_gates = np.zeros_like(cache.gates)
        prev_states = np.zeros_like(cache.states)

        gate_derivatives = cache.gates * (1 - cache.gates)
        gate_derivatives[..., 3 * width :] = 1 - cache.gates[..., 3 * width :] ** 2
        tanh_cells = np.tanh(cache.cells)
        for prev_step, step in reversed(list(pairwise([None, *cache.steps]))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                cache.gates[:, step]
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[:, step]
            )
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (
                1 - tanh_cells[:, step] ** 2
            )
            d_input_gate[:], d_candidate[:] = d_cell * candidate, d_cell * input_gate
            d_output_gate[:] = d_states[:, step] * tanh_cells[:, step]
            if prev_step:
                prev_step = _continuing_slice(prev_step, step)
                d_forget_gate[:], d_cells[:, prev_step] = (
                    d_cell * cache.cells[:, prev_step],
                    d_cell * forget_gate,
                )
                prev_states[:, step] = cache.states[:, prev_step]
            d_gates[:, step] *= gate_derivatives[:, step]
            if prev_step:
                d_states[:, prev_step] += d_gates[:, step] @ self.from_state.swapaxes(
                    1, 2
                )

        embedded = cache.summaries[:, :width]
        for order, d_input in zip(
            cache.orders, d_gates @ self.from_input.swapaxes(1, 2), strict=True
        ):
            d_embedded[order] += d_input
        d_embedded *= embedded > 0
        return [
            inputs.T @ d_embedded,
            d_embedded.sum(axis=0),
            embedded[cache.orders].swapaxes(1, 2) @ d_gates,
            prev_states.swapaxes(1, 2) @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            d_margins @ cache.summaries,
            d_margins.sum(keepdims=True),
        ]

    def _forward(self, inputs: np.ndarray, offsets: np.ndarray) -> _ForwardCache:
        orders, steps = _pack_sequences(offsets)
        embedded = np.maximum(inputs @ self.embedding + self.embedding_bias, 0)
        width = embedded.shape[1]
        gates = embedded[orders] @ self.from_input
        gates += self.gate_bias
        cells, states = np.zeros((2, 2, *embedded.shape), embedded.dtype)
        for prev_step, step in pairwise([None, *steps]):
            step_gates = gates[:, step]
            if prev_step:
                prev_step = _continuing_slice(prev_step, step)
                step_gates += states[:, prev_step] @ self.from_state
            step_gates[..., : 3 * width] = logistic(step_gates[..., : 3 * width])
            input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
            np.tanh(candidate, out=candidate)
            cells[:, step] = input_gate * candidate + (
                forget_gate * cells[:, prev_step] if prev_step else 0
            )
            states[:, step] = output_gate * np.tanh(cells[:, step])

        features = np.hstack(
            [
                embedded,
                *(
                    h[np.argsort(order)]
                    for h, order in zip(states, orders, strict=True)
                ),
            ]
        )
        return _ForwardCache(
            orders,
            steps,
            gates,
            cells,
            states,
            features,
            features @ self.output + self.output_bias,
        )


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return time-major row indices for each direction (longest sequence first) and the slice for each time step."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    sequence_ids = longest_first[concat_ranges(0, batch_sizes)]
    time_steps = offsets_to_row_ids(step_offsets)
    orders = np.array(
        [offsets[sequence_ids] + time_steps, offsets[sequence_ids + 1] - 1 - time_steps]
    )
    return orders, [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]


def _continuing_slice(prev_step: slice, step: slice) -> slice:
    """Return the part of ``prev_step`` whose sequences are still active at ``step``."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[-1] // 4
    return [gates[..., start : start + width] for start in range(0, 4 * width, width)]
