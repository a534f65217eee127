"""A GRU network (Cho et al., 2014) with a class-factored softmax, for training and inference within a single task.

Symbol sequences are processed in batches, where `lanes` is the batch size. Arrays have shape (step, unit, batch), so
each gate is contiguous in memory at every time step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripweave.llm.words import counts_to_offsets

# End-of-document symbol, also used as the first input of the next document.
END = 0

# Positions scored per window: large enough to amortise the per-class call overhead, small enough to fit in CPU cache.
WINDOW_POSITIONS = 12_288


class ForwardCache(NamedTuple):
    """Forward-pass activations of one window, cached for backpropagation. `states[0]` is the initial hidden state."""

    embedded: np.ndarray
    states: np.ndarray
    gates: np.ndarray
    recurrent: np.ndarray


def assign_frequency_classes(counts: np.ndarray, classes: int) -> np.ndarray:
    """Bin symbols into contiguous classes of roughly equal total square-root frequency (Mikolov et al., 2011)."""
    mass = np.sqrt(counts)
    bins = ((np.cumsum(mass) - mass / 2) * classes / mass.sum()).astype(np.int64)
    return np.unique(bins, return_inverse=True)[1].astype(np.int16)


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return each column's target log probability. If `compute_grad`, overwrite `logits` with the loss gradient."""
    logits -= logits.max(axis=0)
    target_indices = targets * logits.shape[1] + np.arange(logits.shape[1])
    target_logits = logits.ravel()[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits /= sum_exp
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp)


class Network:
    """GRU language model where P(symbol | history) = P(class | state) * P(symbol | class, state).

    All parameters are stored in the flat vector `weights`. An untrained network predicts the unigram distribution
    given by `counts`.
    """

    def __init__(self, counts: np.ndarray, units: int, classes: int, seed: int):
        self.units = units
        self.class_of = assign_frequency_classes(counts, classes)
        self._class_starts = counts_to_offsets(np.bincount(self.class_of))
        class_counts = np.bincount(self.class_of, counts)
        # The last column of each of the two output layers holds its bias.
        self._shapes = {
            "embedding": (len(counts), units),
            "input": (3 * units, units),
            "gate_bias": (3 * units, 1),
            "recurrent": (3 * units, units),
            "classes": (len(class_counts), units + 1),
            "symbols": (len(counts), units + 1),
        }
        self._layer_starts = counts_to_offsets(
            np.prod(list(self._shapes.values()), axis=1)
        )
        self.weights = np.zeros(self._layer_starts[-1], np.float32)
        layers = self._layers(self.weights)
        rng = np.random.default_rng(seed)
        for name, std in {
            "embedding": 0.1,
            "input": units**-0.5,
            "recurrent": units**-0.5,
        }.items():
            layers[name][:] = rng.normal(0, std, self._shapes[name])
        # Spread the update gate biases so that some units retain long-range context from the start of training.
        layers["gate_bias"][:units, 0] = np.linspace(-2, 1, units)
        layers["classes"][:, -1] = np.log(class_counts / counts.sum())
        layers["symbols"][:, -1] = np.log(counts / class_counts[self.class_of])

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each concatenated document, carrying hidden state across windows."""
        longest_first = np.argsort(-lengths, kind="stable")
        starts = counts_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        totals = np.zeros(len(lengths))
        state = np.zeros((self.units, len(lengths)), self.weights.dtype)
        offset = 0
        while batch_size := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset, min(offset + max(WINDOW_POSITIONS // batch_size, 1), lengths[0])
            )[:, None]
            valid_mask = steps < lengths[:batch_size]
            positions = starts[:batch_size] + steps * valid_mask
            states = self._recur(symbols[positions - 1], state[:, :batch_size]).states
            log_probabilities, _ = self._predict(states[1:], symbols[positions])
            totals[longest_first[:batch_size]] += log_probabilities.sum(
                axis=0, where=valid_mask, dtype=np.float64
            )
            state, offset = states[-1], offset + len(steps)
        return totals

    def backpropagate(
        self, window: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean next-symbol prediction loss over `window`, its gradient and the final hidden state.

        Backpropagation is truncated at `state`, the hidden state carried over from the previous window.
        """
        gradient = np.zeros_like(self.weights)
        layers = self._layers(self.weights)
        gradients = self._layers(gradient)
        units = self.units
        inputs = window[:-1]
        embedded, states, gates, recurrent = self._recur(inputs, state)
        log_probabilities, d_outputs = self._predict(states[1:], window[1:], gradients)

        states[:-1].mT[inputs == END] = 0
        # The backward pass overwrites `gates` and `recurrent` with their pre-activation gradients.
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = gates[step].reshape(3, units, -1)
            d_state += d_outputs[step]
            d_mixed = d_state * update
            d_candidate = d_mixed * (1 - candidate * candidate)
            d_reset_state = d_candidate * reset
            update[:] = 2 * d_mixed * (candidate - states[step]) * (1 - update)
            reset[:] = 2 * d_reset_state * recurrent[step, 2 * units :] * (1 - reset)
            candidate[:] = d_candidate
            recurrent[step, : 2 * units], recurrent[step, 2 * units :] = (
                gates[step, : 2 * units],
                d_reset_state,
            )
            d_state -= d_mixed
            d_state += layers["recurrent"].T @ recurrent[step]
            d_state[:, inputs[step] == END] = 0

        gradients["recurrent"][:] = (recurrent @ states[:-1].mT).sum(axis=0)
        gradients["input"][:] = (gates @ embedded).sum(axis=0)
        gradients["gate_bias"][:, 0] = gates.sum(axis=0).sum(axis=1)
        d_embedded = layers["input"].T @ gates
        input_ids = inputs.ravel().astype(np.intp)
        for unit in range(units):
            gradients["embedding"][:, unit] = np.bincount(
                input_ids, d_embedded[:, unit].ravel(), len(self.class_of)
            )
        return -log_probabilities.mean(), gradient / inputs.size, states[-1]

    def _layers(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        bounds = zip(self._shapes.items(), self._layer_starts, self._layer_starts[1:])
        return {
            name: vector[start:end].reshape(shape)
            for (name, shape), start, end in bounds
        }

    def _recur(self, inputs: np.ndarray, state: np.ndarray) -> ForwardCache:
        """Run the forward pass over a window, resetting each sequence's hidden state at document boundaries."""
        layers = self._layers(self.weights)
        units = self.units
        embedded = layers["embedding"].take(inputs, axis=0)
        gates = layers["input"] @ embedded.mT
        gates += layers["gate_bias"]
        recurrent = np.empty_like(gates)
        states = np.empty((len(inputs) + 1, *state.shape), state.dtype)
        states[0] = state
        for step, has_boundary in enumerate((inputs == END).any(axis=1)):
            h_prev = (
                states[step] * (inputs[step] != END) if has_boundary else states[step]
            )
            h_next = states[step + 1]
            h_proj = np.matmul(layers["recurrent"], h_prev, out=recurrent[step])
            # The update and reset gates use (1 + tanh(x)) / 2, which equals sigmoid(2x).
            sigmoid_gates = gates[step, : 2 * units]
            candidate = gates[step, 2 * units :]
            sigmoid_gates += h_proj[: 2 * units]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[units:] * h_proj[2 * units :]
            np.subtract(np.tanh(candidate, out=candidate), h_prev, out=h_next)
            h_next *= sigmoid_gates[:units]
            h_next += h_prev
        return ForwardCache(embedded, states, gates, recurrent)

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradients: dict[str, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target.

        If `gradients` is given, also write the output layer gradients to it and return the hidden state gradients.
        """
        layers = self._layers(self.weights)
        compute_grad = gradients is not None
        # Sort positions by target class so that each class needs only one matrix multiplication.
        class_order = np.argsort(self.class_of.take(targets).ravel(), kind="stable")
        inverse_order = np.empty_like(class_order)
        inverse_order[class_order] = np.arange(len(class_order))
        symbols = targets.ravel()[class_order].astype(np.intp)
        classes = self.class_of[symbols].astype(np.intp)
        hidden = np.ones((*targets.shape, self.units + 1), states.dtype)
        hidden[..., :-1] = states.mT
        hidden = hidden.reshape(targets.size, -1).take(class_order, axis=0)

        logits = layers["classes"] @ hidden.T
        log_probabilities = _softmax(logits, classes, compute_grad)
        if compute_grad:
            gradients["classes"][:] = logits @ hidden
            d_hidden = logits.T @ layers["classes"]
        for rows, members in self._shared_classes(classes):
            logits = layers["symbols"][members] @ hidden[rows].T
            log_probabilities[rows] += _softmax(
                logits, symbols[rows] - members.start, compute_grad
            )
            if compute_grad:
                gradients["symbols"][members] = logits @ hidden[rows]
                d_hidden[rows] += logits.T @ layers["symbols"][members]
        d_states = (
            d_hidden.take(inverse_order, axis=0)
            .reshape(*targets.shape, -1)[..., :-1]
            .mT
            if compute_grad
            else None
        )
        return log_probabilities[inverse_order].reshape(targets.shape), d_states

    def _shared_classes(self, classes: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Yield (row slice, symbol slice) for each multi-symbol class present in the sorted `classes`."""
        rows = np.searchsorted(classes, np.arange(len(self._class_starts)))
        members = self._class_starts
        for index in np.flatnonzero((np.diff(rows) > 0) & (np.diff(members) > 1)):
            yield slice(rows[index], rows[index + 1]), slice(
                members[index], members[index + 1]
            )


class Trainer:
    """Trains a network in place using truncated backpropagation through time and Adam (Kingma and Ba, 2015)."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-5

    def __init__(self, network: Network, lanes: int, steps: int, learning_rate: float):
        self._network = network
        self._lanes = lanes
        self._steps = steps
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros(
            (2, len(network.weights)), network.weights.dtype
        )
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Run one training pass over concatenated documents. The last sequence wraps around to the first document."""
        batch_size = min(self._lanes, -(-len(symbols) // self._steps))
        seq_len = -(-len(symbols) // batch_size)
        state = np.zeros((self._network.units, batch_size), self._network.weights.dtype)
        for offset in range(0, seq_len, self._steps):
            positions = (
                np.arange(offset - 1, min(offset + self._steps, seq_len))[:, None]
                + np.arange(batch_size) * seq_len
            )
            _, gradient, state = self._network.backpropagate(
                symbols.take(positions, mode="wrap"), state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += (1 - self.MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self.SQUARE_DECAY) * (gradient * gradient - self._square)
        bias_correction = (1 - self.SQUARE_DECAY**self._updates) ** 0.5 / (
            1 - self.MEAN_DECAY**self._updates
        )
        self._network.weights -= (
            self._learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + self.EPSILON)
        )
