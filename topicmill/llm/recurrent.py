"""A NumPy gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

Arrays have one row per hidden unit and one column per text, so every operation is vectorized along long rows.
"""

import math
from typing import NamedTuple

import numpy as np

from topicmill.llm.arrays import lengths_to_offsets, concat_ranges, iter_equal_runs

# End-of-text symbol. It is also the input before a text's first symbol, where the hidden state is zero.
END = 0

# Truncated backpropagation length in time steps, and the maximum batch size (parallel text streams).
_TRUNCATION, _LANES = 16, 256
# A short epoch uses a smaller batch size, so that it still makes about this many updates.
_UPDATES = 256
# Scoring uses windows of about this many symbols, so that their arrays fit in the CPU cache.
_WINDOW_SYMBOLS = 4096
# For logits up to this magnitude, the exponentials, their sums and their reciprocals all fit in float32.
_SAFE_LOGIT = 40


class Weights(NamedTuple):
    """Views into one flat parameter vector. Both output layers store their bias in the last column."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


class _Softmax:
    """An unnormalized column-wise softmax, with the target row of each column."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        # Subtracting each column's maximum for numerical stability doubles the cost, and is rarely needed.
        self._targets = targets * len(targets) + np.arange(len(targets))
        if (
            logits.max() > _SAFE_LOGIT
            or logits.take(self._targets).min() < -_SAFE_LOGIT
        ):
            logits -= logits.max(0)
        self._chosen = logits.take(self._targets)
        self._odds = np.exp(logits, out=logits)
        self.totals = np.ones(len(logits), logits.dtype) @ self._odds

    def log_likelihoods(self) -> np.ndarray:
        return self._chosen - np.log(self.totals)

    def into_errors(self) -> np.ndarray:
        """Compute the loss gradient with respect to the logits in place, with each column scaled by its total."""
        self._odds.ravel()[self._targets] -= self.totals
        return self._odds


class Network:
    """P(symbol | state) = P(class | state) P(symbol | class, state), with ``classes`` classes of size ``classes``."""

    def __init__(self, units: int, classes: int, values: np.ndarray | None = None):
        self.units, self.classes = units, classes
        shapes = [
            (classes**2, units),
            (3 * units, units),
            (3 * units, 1),
            (3 * units, units),
        ]
        self._shapes = [*shapes, (classes, units + 1), (classes, classes, units + 1)]
        self._cuts = np.cumsum([math.prod(shape) for shape in self._shapes])
        self.values = (
            np.zeros(self._cuts[-1], np.float32)
            if values is None
            else values.astype(np.float32)
        )
        self.weights = self._views(self.values)

    @classmethod
    def starting_from(cls, frequencies: np.ndarray, units: int, seed: int) -> "Network":
        """Randomly initialize a network that approximately predicts the given symbol frequencies.

        ``frequencies`` must be positive, and its length must be a perfect square.
        """
        network = cls(units, math.isqrt(len(frequencies)))
        weights = network.weights
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, units**-0.5, matrix.shape)
        # Start each unit with a different memory timescale, so separately trained replicas give it the same role.
        weights.gate_bias[:units, 0] = np.linspace(-1.5, 1.5, units)
        freqs_by_class = frequencies.reshape(network.classes, -1)
        weights.to_class[:, -1] = np.log(freqs_by_class.sum(1) / freqs_by_class.sum())
        weights.to_member[:, :, -1] = np.log(
            freqs_by_class / freqs_by_class.sum(1, keepdims=True)
        )
        return network

    def _views(self, values: np.ndarray) -> Weights:
        return Weights(
            *(
                part.reshape(shape)
                for part, shape in zip(np.split(values, self._cuts), self._shapes)
            )
        )

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run one GRU step and return the next hidden state and the activations cached for backpropagation."""
        units = self.units
        state_proj = self.weights.from_state @ state
        gates = state_proj[: 2 * units]
        gates += input_proj[: 2 * units]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate = np.tanh(
            input_proj[2 * units :] + gates[units:] * state_proj[2 * units :]
        )
        delta = candidate - state
        return state + gates[:units] * delta, (
            state,
            gates,
            state_proj[2 * units :],
            candidate,
            delta,
        )

    def _drive(self, inputs: np.ndarray) -> np.ndarray:
        input_proj = self.weights.from_input @ self.weights.embedding.take(inputs, 0).T
        input_proj += self.weights.gate_bias
        return input_proj

    def _predict(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[_Softmax, _Softmax, list]:
        """Return the class softmax, the softmax within each target's class, and each class's slice of the targets.

        ``targets`` must be sorted in ascending order.
        """
        classes, members = np.divmod(targets, self.classes)
        class_runs = [(classes[run.start], run) for run in iter_equal_runs(classes)]
        logits = np.empty((self.classes, len(targets)), states.dtype)
        for class_id, run in class_runs:
            np.matmul(
                self.weights.to_member[class_id], states[run].T, out=logits[:, run]
            )
        member_dist = _Softmax(logits, members)
        return (
            _Softmax(self.weights.to_class @ states.T, classes),
            member_dist,
            class_runs,
        )

    def _by_class(self, states: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Stack a window's hidden states as rows in the given order, appending a column of ones for the bias."""
        rows = np.ones(
            (sum(state.shape[1] for state in states), self.units + 1), self.values.dtype
        )
        np.concatenate([state.T for state in states], out=rows[:, :-1])
        return rows.take(order, 0)

    def log_likelihoods(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each full text, carrying its hidden state across windows."""
        text_order = np.argsort(-np.diff(text_offsets), kind="stable")
        starts = text_offsets[text_order]
        batch_sizes = (
            len(text_order) - np.cumsum(np.bincount(np.diff(text_offsets)))[:-1]
        )
        state = np.zeros((self.units, len(text_order)), self.values.dtype)
        totals = np.zeros(len(text_order))
        for window in iter_equal_runs(
            lengths_to_offsets(batch_sizes)[:-1] // _WINDOW_SYMBOLS
        ):
            columns = concat_ranges(0, batch_sizes[window])
            step_offsets = lengths_to_offsets(batch_sizes[window]).tolist()
            positions = starts.take(columns) + np.repeat(
                np.arange(window.start, window.stop), batch_sizes[window]
            )
            input_proj = self._drive(symbols.take(positions - 1))
            states = []
            for start, end in zip(step_offsets, step_offsets[1:]):
                state, _ = self._step(input_proj[:, start:end], state[:, : end - start])
                states.append(state)
            order = np.argsort(targets := symbols.take(positions), kind="stable")
            class_dist, member_dist, _ = self._predict(
                self._by_class(states, order), targets.take(order).astype(np.intp)
            )
            log_probs = class_dist.log_likelihoods() + member_dist.log_likelihoods()
            totals[text_order[: step_offsets[1]]] += np.bincount(
                columns.take(order), log_probs
            )
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed loss over one window (one row per step) and the final hidden state.

        Negative targets are padding. No gradient flows into the window's initial state.
        """
        weights, grads = self.weights, self._views(
            flat_grad := np.zeros_like(self.values)
        )
        state_masks = (inputs != END).astype(state.dtype)
        states = []
        caches = []
        for symbols, mask in zip(inputs, state_masks):
            state, cache = self._step(self._drive(symbols), state * mask)
            states.append(state)
            caches.append(cache)

        order = np.argsort(targets, axis=None, kind="stable")[
            np.count_nonzero(targets < 0) :
        ]
        sorted_states = self._by_class(states, order)
        class_dist, member_dist, class_runs = self._predict(
            sorted_states, targets.take(order).astype(np.intp)
        )
        d_class_logits = class_dist.into_errors()
        d_member_logits = member_dist.into_errors()
        grads.to_class[:] = d_class_logits @ (
            sorted_states / class_dist.totals[:, None]
        )
        d_outputs = np.zeros((len(order) + 1, self.units), state.dtype)
        scaled_states = sorted_states / member_dist.totals[:, None]
        for class_id, run in class_runs:
            np.matmul(
                d_member_logits[:, run],
                scaled_states[run],
                out=grads.to_member[class_id],
            )
            np.matmul(
                d_member_logits[:, run].T,
                weights.to_member[class_id, :, :-1],
                out=d_outputs[run],
            )
        d_outputs[:-1] /= member_dist.totals[:, None]
        d_outputs[:-1] += (
            d_class_logits.T @ weights.to_class[:, :-1] / class_dist.totals[:, None]
        )
        inverse_order = np.full(targets.size, len(order))
        inverse_order[order] = np.arange(len(order))
        d_outputs = d_outputs.take(inverse_order, 0).reshape(*targets.shape, self.units)

        d_state, units = np.zeros_like(state), self.units
        d_input_projs = np.empty((len(caches), 3 * units, state.shape[1]), state.dtype)
        for t in reversed(range(len(caches))):
            prev_state, gates, state_proj, candidate, delta = caches[t]
            d_state += d_outputs[t].T
            d_candidate = d_state * gates[:units]
            d_input_proj = d_input_projs[t]
            d_preactivation = np.multiply(
                d_candidate, 1 - candidate * candidate, out=d_input_proj[2 * units :]
            )
            np.multiply(d_state, delta, out=d_input_proj[:units])
            np.multiply(
                d_preactivation, state_proj, out=d_input_proj[units : 2 * units]
            )
            d_input_proj[: 2 * units] *= 2 * (gates - gates * gates)
            d_state_proj = np.concatenate(
                [d_input_proj[: 2 * units], d_preactivation * gates[units:]]
            )
            grads.from_state[:] += d_state_proj @ prev_state.T
            d_state = (
                d_state - d_candidate + weights.from_state.T @ d_state_proj
            ) * state_masks[t]
        grads.from_input[:] = (d_input_projs @ weights.embedding.take(inputs, 0)).sum(0)
        grads.gate_bias[:, 0] = d_input_projs.sum(0).sum(1)
        flat_indices = (
            inputs[:, None, :].astype(np.intp) * units + np.arange(units)[:, None]
        )
        np.add.at(
            grads.embedding.ravel(),
            flat_indices.ravel(),
            (weights.from_input.T @ d_input_projs).ravel(),
        )
        return flat_grad, state

    def train(self, symbols: np.ndarray, learning_rate: float) -> None:
        """Train for one epoch on concatenated full texts, using Adam and truncated backpropagation through time."""
        batch_size = min(-(-len(symbols) // (_UPDATES * _TRUNCATION)), _LANES)
        stream = np.full(-(-len(symbols) // batch_size) * batch_size, -1, np.int16)
        stream[: len(symbols)] = symbols
        inputs = np.maximum(np.roll(stream, 1), END).reshape(batch_size, -1).T.copy()
        targets = stream.reshape(batch_size, -1).T.copy()
        state = np.zeros((self.units, batch_size), np.float32)
        moment1, moment2 = np.zeros((2, len(self.values)), np.float32)
        starts = range(0, len(inputs), _TRUNCATION)
        for step, start in enumerate(starts):
            window = slice(start, start + _TRUNCATION)
            grad, state = self.gradient(inputs[window], targets[window], state)
            # The first and second moment estimates are stored at 10x and 100x, which avoids scaling each gradient.
            moment1 *= 0.9
            moment1 += grad
            moment2 *= 0.99
            moment2 += np.square(grad, out=grad)
            self.values -= (
                learning_rate
                * (1 - step / len(starts))
                * moment1
                / (np.sqrt(moment2, out=grad) + 1)
            )
