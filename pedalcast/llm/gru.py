"""A GRU language model with a class-factored softmax, for use inside Spark tasks.

A symbol's probability is P(class) * P(symbol | class) (Mikolov et al., 2011), so each step normalises over the
classes and one class's members instead of the whole vocabulary. The gates use the softsign function, which avoids
computing exponentials. Sequences are processed in batches, with the batch dimension as the last array axis.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

from pedalcast.llm.adam import Adam
from pedalcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    softmax,
)

# End-of-document symbol. As an input, it resets the hidden state.
END_SYMBOL = 0

TRAINING_BATCH_SIZE = 256
SCORING_BATCH_SIZE = 512
BPTT_STEPS = 16


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation.

    ``before`` is the previous hidden state, ``gates`` stacks the reset and update gates, and ``recalled`` is the
    recurrent projection for the ``candidate`` state, before the reset gate is applied.
    """

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class Network:
    """Single-layer GRU. Output class ``k`` contains the symbols in ``[class_bounds[k], class_bounds[k + 1])``."""

    def __init__(
        self,
        class_bounds: np.ndarray,
        embedding: int,
        hidden: int,
        weights: np.ndarray | None = None,
    ):
        self.class_bounds = class_bounds
        self.embedding = embedding
        self.hidden = hidden
        self.class_of = lengths_to_segment_ids(np.diff(class_bounds))
        vocab_size = len(self.class_of)
        num_classes = len(class_bounds) - 1
        shapes = [
            (vocab_size, embedding),
            (3 * hidden, embedding),
            (3 * hidden, hidden),
            (3 * hidden, 1),
        ]
        shapes += [
            (num_classes, hidden),
            (num_classes, 1),
            (vocab_size, hidden),
            (vocab_size, 1),
        ]
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        params = list(map(np.reshape, np.split(self.weights, offsets[1:-1]), shapes))
        self.embeddings, self.from_input, self.from_state, self.gate_bias = params[:4]
        self.to_class, self.class_bias, self.to_symbol, self.symbol_bias = params[4:]

    def __reduce__(self):
        return Network, (self.class_bounds, self.embedding, self.hidden, self.weights)

    def with_weights(self, weights: np.ndarray) -> "Network":
        return Network(self.class_bounds, self.embedding, self.hidden, weights)

    def initialised(self, symbol_counts: np.ndarray, seed: int) -> "Network":
        """Return a network with random embedding and GRU weights whose output layer predicts unigram frequencies."""
        network = self.with_weights(np.zeros_like(self.weights))
        rng = np.random.default_rng(seed)
        for param in (network.embeddings, network.from_input, network.from_state):
            param[:] = rng.normal(0, 0.3, param.shape)
        class_counts = np.add.reduceat(symbol_counts, self.class_bounds[:-1])
        network.class_bias[:, 0] = np.log(class_counts / class_counts.sum())
        network.symbol_bias[:, 0] = np.log(symbol_counts / class_counts[self.class_of])
        return network

    def trained(
        self, stream: np.ndarray, learning_rate: float, epochs: int = 1
    ) -> "Network":
        """Return a copy trained with truncated BPTT on concatenated documents, decaying the learning rate to 0."""
        network = self.with_weights(self.weights.copy())
        optimiser = Adam(network.weights)
        batch_size = min(
            TRAINING_BATCH_SIZE, math.ceil(len(stream) / (32 * BPTT_STEPS))
        )
        num_windows = math.ceil(len(stream) / (batch_size * BPTT_STEPS))
        inputs, targets = (
            np.resize(seq, (batch_size, num_windows * BPTT_STEPS)).T.copy()
            for seq in (np.roll(stream, 1), stream)
        )
        for epoch in range(epochs):
            state = np.zeros((self.hidden, batch_size), self.weights.dtype)
            for window in range(num_windows):
                steps = slice(window * BPTT_STEPS, (window + 1) * BPTT_STEPS)
                grads, state = network.gradient(inputs[steps], targets[steps], state)
                optimiser.step(
                    grads, learning_rate * (1 - (epoch + window / num_windows) / epochs)
                )
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document.

        Each document stays in a single batch slot, so its hidden state carries across windows.
        """
        batch_size = int(np.clip(len(symbols) // lengths.max(), 1, SCORING_BATCH_SIZE))
        start_positions = np.empty(len(lengths), np.int64)
        slot_heap = [(0, slot) for slot in range(batch_size)]
        for doc_index in np.argsort(-lengths, kind="stable").tolist():
            slot_length, slot = slot_heap[0]
            start_positions[doc_index] = slot_length * batch_size + slot
            heapq.heapreplace(slot_heap, (slot_length + int(lengths[doc_index]), slot))
        seq_len = max(slot_heap)[0]
        positions = concat_ranges(
            start_positions % batch_size * seq_len + start_positions // batch_size,
            lengths,
        )
        padded = np.full(batch_size * seq_len, END_SYMBOL, symbols.dtype)
        padded[positions] = symbols
        inputs, targets = (
            seq.reshape(batch_size, seq_len).T.copy()
            for seq in (np.roll(padded, 1), padded)
        )

        probs = np.empty((seq_len, batch_size), self.weights.dtype)
        state = np.zeros((self.hidden, batch_size), self.weights.dtype)
        window_size = BPTT_STEPS * TRAINING_BATCH_SIZE // batch_size
        for start in range(0, seq_len, window_size):
            steps = slice(start, start + window_size)
            states, state = self._unroll(inputs[steps], state)
            probs[steps] = self._predict(states, targets[steps].ravel())[0].reshape(
                -1, batch_size
            )
        log_probs = np.log(
            np.maximum(probs.T.ravel()[positions], np.finfo(probs.dtype).tiny)
        )
        return np.add.reduceat(
            log_probs, lengths_to_offsets(lengths)[:-1], dtype=np.float64
        )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean loss, truncated at the window start, and the final hidden state."""
        hidden, cache = self.hidden, []
        grads = self.with_weights(np.zeros_like(self.weights))
        states, state = self._unroll(inputs, state, cache)
        d_states = self._predict(states, targets.ravel(), grads)[1].reshape(
            *inputs.shape, hidden
        )
        embedded = self.embeddings.take(inputs, axis=0)
        d_embedded = np.empty((self.embedding, *inputs.shape), states.dtype)
        d_preact, d_bias = np.zeros((2, 3 * hidden, inputs.shape[1]), states.dtype)
        d_state = np.zeros_like(state)
        for t, (prev_state, gates, state_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state += d_states[t].T
            d_candidate = d_state * gates[hidden:]
            np.multiply(
                d_candidate,
                np.square(1 - np.abs(candidate)),
                out=d_preact[2 * hidden :],
            )
            np.multiply(d_preact[2 * hidden :], state_proj, out=d_preact[:hidden])
            np.multiply(
                d_state, candidate - prev_state, out=d_preact[hidden : 2 * hidden]
            )
            d_preact[: 2 * hidden] *= 2 * np.square(np.minimum(gates, 1 - gates))
            d_bias += d_preact
            grads.from_input += d_preact @ embedded[t]
            d_embedded[:, t] = self.from_input.T @ d_preact
            d_preact[2 * hidden :] *= gates[:hidden]
            grads.from_state += d_preact @ prev_state.T
            d_state += self.from_state.T @ d_preact - d_candidate
            d_state[:, inputs[t] == END_SYMBOL] = 0
        grads.gate_bias[:, 0] = d_bias.sum(axis=1)
        symbols = inputs.ravel().astype(np.intp)
        for grad_column, d_feature in zip(grads.embeddings.T, d_embedded):
            grad_column[:] = np.bincount(symbols, d_feature.ravel(), len(grad_column))
        return grads.weights / inputs.size, state

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning one row of hidden state per input and the final state of each sequence."""
        hidden = self.hidden
        embedded = self.embeddings.take(inputs, axis=0)
        state_mask = (inputs != END_SYMBOL).astype(state.dtype)
        states = np.empty((*inputs.shape, hidden), state.dtype)
        for t in range(len(inputs)):
            prev_state = state * state_mask[t]
            input_proj = self.from_input @ embedded[t].T
            state_proj = self.from_state @ prev_state
            input_proj += self.gate_bias
            gates = 0.5 + 0.5 * _softsign(
                input_proj[: 2 * hidden] + state_proj[: 2 * hidden]
            )
            candidate = _softsign(
                input_proj[2 * hidden :] + gates[:hidden] * state_proj[2 * hidden :]
            )
            state = prev_state + gates[hidden:] * (candidate - prev_state)
            states[t] = state.T
            if cache is not None:
                cache.append(
                    _StepCache(prev_state, gates, state_proj[2 * hidden :], candidate)
                )
        return states.reshape(-1, hidden), state

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's probability and, if ``grads`` is given, the loss gradient for each hidden state.

        Output layer gradients are written to ``grads`` in place.
        """
        probs, d_logits = _softmax_cross_entropy(
            self.to_class @ states.T + self.class_bias, self.class_of.take(targets)
        )
        d_states = None
        if grads:
            grads.to_class[:], grads.class_bias[:, 0] = d_logits @ states, d_logits.sum(
                axis=1
            )
            d_states = d_logits.T @ self.to_class
        order = np.argsort(targets, kind="stable")
        offsets = np.searchsorted(targets[order], self.class_bounds).tolist()
        for class_start, class_end, start, end in zip(
            self.class_bounds.tolist(),
            self.class_bounds[1:].tolist(),
            offsets,
            offsets[1:],
        ):
            if class_end - class_start == 1 or start == end:
                continue
            rows = order[start:end]
            class_slice = slice(class_start, class_end)
            class_states = states.take(rows, axis=0)
            logits = (
                self.to_symbol[class_slice] @ class_states.T
                + self.symbol_bias[class_slice]
            )
            conditional_probs, d_logits = _softmax_cross_entropy(
                logits, targets[rows] - class_start
            )
            probs[rows] *= conditional_probs
            if grads:
                grads.to_symbol[class_slice], grads.symbol_bias[class_slice, 0] = (
                    d_logits @ class_states,
                    d_logits.sum(axis=1),
                )
                d_states[rows] = (
                    d_states.take(rows, axis=0)
                    + d_logits.T @ self.to_symbol[class_slice]
                )
        return probs, d_states


def _softsign(values: np.ndarray) -> np.ndarray:
    denominator = np.abs(values)
    denominator += 1
    return np.divide(values, denominator, out=denominator)


def _softmax_cross_entropy(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target probability and the cross-entropy gradient for each column of ``logits``."""
    d_logits = softmax(logits, axis=0)
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    probs = d_logits.take(flat_indices)
    d_logits.put(flat_indices, probs - 1)
    return probs, d_logits
