"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), in NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from docketry.llm.arrays import time_major_order, lengths_to_offsets, slice_by_size

_SCORING_BATCH_SIZE = 8192


class Weights(NamedTuple):
    """Views into a flat parameter array.

    Gates are stacked as reset, update and candidate. The last column of each output matrix is the bias.
    """

    embeddings: np.ndarray
    input_gates: np.ndarray
    state_gates: np.ndarray
    gate_biases: np.ndarray
    class_outputs: np.ndarray
    unit_outputs: np.ndarray


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation. Each array has one column per sequence."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def _forward_step(
    recurrent_weights: np.ndarray, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, _StepCache]:
    size = len(state)
    state_proj = recurrent_weights @ state
    gates = np.tanh(0.5 * (input_proj[: 2 * size] + state_proj[: 2 * size]))
    gates += 1
    gates *= 0.5
    gated_state_proj = gates[:size] * state_proj[2 * size :]
    candidate = np.tanh(input_proj[2 * size :] + gated_state_proj)
    return candidate + gates[size:] * (state - candidate), _StepCache(
        state, gates, gated_state_proj, candidate
    )


def _softmax(
    output_weights: np.ndarray, states: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the target log-probabilities, unnormalized probabilities (one column per state) and their column sums."""
    logits = output_weights @ states.T
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    normalizers = np.exp(logits, out=logits).sum(axis=0)
    return target_logits - np.log(normalizers), logits, normalizers


@dataclass(frozen=True)
class Gru:
    """GRU architecture over token ids 0, 1, ...; class c covers ids in [class_bounds[c], class_bounds[c + 1]).

    `boundary` is the end-of-document token. It resets the hidden state, so context does not leak between documents.
    """

    class_bounds: np.ndarray
    hidden_size: int
    boundary: int

    def _shapes(self) -> list[tuple[int, int]]:
        vocab_size = self.class_bounds[-1]
        num_classes = len(self.class_bounds) - 1
        size = self.hidden_size
        gate_rows = 3 * size
        return [
            (vocab_size, size),
            (gate_rows, size),
            (gate_rows, size),
            (gate_rows, 1),
            (num_classes, size + 1),
            (vocab_size, size + 1),
        ]

    def views(self, parameters: np.ndarray) -> Weights:
        bounds = pairwise(lengths_to_offsets(np.prod(self._shapes(), axis=1)))
        return Weights(
            *(
                parameters[start:stop].reshape(shape)
                for (start, stop), shape in zip(bounds, self._shapes())
            )
        )

    def initial_parameters(self, token_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize embeddings and gate weights randomly, and set output biases to predict the unigram distribution."""
        parameters = np.zeros(np.prod(self._shapes(), axis=1).sum(), np.float32)
        weights = self.views(parameters)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embeddings, weights.input_gates, weights.state_gates):
            matrix[:] = rng.normal(0, self.hidden_size**-0.5, matrix.shape)
        weights.class_outputs[:, -1] = np.log(
            np.add.reduceat(token_counts, self.class_bounds[:-1])
        )
        weights.unit_outputs[:, -1] = np.log(token_counts)
        return parameters

    def _factors(
        self, weights: Weights, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Yield the softmax factors for sorted targets: the class softmax, then each within-class softmax.

        Each factor is a tuple of its output weights, the slice of targets it covers, and their indices within it.
        """
        class_offsets = np.searchsorted(targets, self.class_bounds)
        yield weights.class_outputs, slice(None), np.repeat(
            np.arange(len(class_offsets) - 1), np.diff(class_offsets)
        )
        for (class_start, class_stop), (start, stop) in zip(
            pairwise(self.class_bounds.tolist()), pairwise(class_offsets.tolist())
        ):
            if start < stop and class_stop - class_start > 1:
                yield weights.unit_outputs[class_start:class_stop], slice(
                    start, stop
                ), targets[start:stop] - class_start

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-probability of each target given its column of `states`.

        If `grads` is given, accumulate the output-layer loss gradients into it and also return the state gradients.
        """
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.class_bounds[-1])), kind="stable"
        )
        features = np.vstack([states, np.ones_like(states[0])]).T[order]
        log_probs = np.zeros(len(order))
        feature_grads = np.zeros_like(features)
        factors = zip(
            self._factors(weights, targets[order]),
            self._factors(grads or weights, targets[order]),
        )
        for (output_weights, target_slice, labels), (output_grads, _, _) in factors:
            factor_log_probs, logit_grads, normalizers = _softmax(
                output_weights, features[target_slice], labels
            )
            log_probs[target_slice] += factor_log_probs
            if grads:
                logit_grads *= 1 / normalizers
                logit_grads[labels, np.arange(len(labels))] -= 1
                output_grads += logit_grads @ features[target_slice]
                feature_grads[target_slice] += logit_grads.T @ output_weights
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            feature_grads.take(inverse_order, axis=0)[:, :-1]
            if grads
            else feature_grads
        )

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Backpropagate through one window of shape (time steps, streams). Negative targets mark padding.

        Returns the summed loss, its gradient, and the hidden state for the next window. No gradient flows between
        windows.
        """
        gradient = np.zeros_like(parameters)
        size = self.hidden_size
        weights = self.views(parameters)
        grads = self.views(gradient)
        embedded = weights.embeddings.take(inputs, axis=0)
        state_mask = (inputs != self.boundary).astype(parameters.dtype)
        states, caches = [], []
        for step_embeddings, step_mask in zip(embedded, state_mask):
            input_proj = weights.input_gates @ step_embeddings.T + weights.gate_biases
            state, cache = _forward_step(
                weights.state_gates, input_proj, state * step_mask
            )
            states.append(state)
            caches.append(cache)

        non_padding = np.flatnonzero(targets >= 0) if targets.min() < 0 else slice(None)
        upstream_grads = np.zeros((targets.size, size), parameters.dtype)
        log_probs, upstream_grads[non_padding] = self._predict(
            weights,
            np.hstack(states)[:, non_padding],
            targets.ravel()[non_padding],
            grads,
        )
        upstream_grads = upstream_grads.reshape(embedded.shape)

        state_grad = np.zeros_like(state)
        input_grads = np.empty((size, *inputs.shape), parameters.dtype)
        for t in reversed(range(len(caches))):
            prev_state, gates, gated_state_proj, candidate = caches[t]
            state_grad += upstream_grads[t].T
            direct_grad = state_grad * gates[size:]
            candidate_grad = (state_grad - direct_grad) * (1 - candidate * candidate)
            gate_grads = np.vstack(
                [
                    candidate_grad * gated_state_proj,
                    direct_grad * (prev_state - candidate),
                    candidate_grad,
                ]
            )
            gate_grads[: 2 * size] *= 1 - gates
            grads.input_gates[:] += gate_grads @ embedded[t]
            grads.gate_biases[:] += gate_grads.sum(axis=1, keepdims=True)
            input_grads[:, t] = weights.input_gates.T @ gate_grads
            gate_grads[2 * size :] *= gates[:size]
            grads.state_gates[:] += gate_grads @ prev_state.T
            state_grad = (
                direct_grad + weights.state_gates.T @ gate_grads
            ) * state_mask[t]
        for column, values in zip(grads.embeddings.T, input_grads):
            column[:] = np.bincount(inputs.ravel(), values.ravel(), len(column))
        return -log_probs.sum(), gradient, state

    def learn(
        self,
        parameters: np.ndarray,
        squared_grad_sums: np.ndarray,
        tokens: np.ndarray,
        num_streams: int,
        window_size: int,
        learning_rate: float,
    ) -> None:
        """Run one pass of truncated backpropagation with AdaGrad over whole documents, split into parallel streams."""
        padding = -len(tokens) % num_streams
        inputs = (
            np.pad(np.roll(tokens, 1), (0, padding)).reshape(num_streams, -1).T.copy()
        )
        targets = (
            np.pad(tokens, (0, padding), constant_values=-1)
            .reshape(num_streams, -1)
            .T.copy()
        )
        state = np.zeros((self.hidden_size, num_streams), parameters.dtype)
        for start in range(0, len(inputs), window_size):
            window = slice(start, start + window_size)
            _, gradient, state = self.gradient(
                parameters, inputs[window], targets[window], state
            )
            squared_grad_sums += gradient * gradient
            parameters -= learning_rate * gradient / np.sqrt(squared_grad_sums)

    def log_probabilities(
        self, parameters: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log-probability given the preceding tokens in its document.

        Expects whole documents. They are scored as a batch, one window of time steps at a time, and hidden states
        carry over between windows.
        """
        weights = self.views(parameters)
        order, step_bounds = time_major_order(lengths)
        inputs = np.roll(tokens, 1)[order]
        log_probs = np.empty(len(tokens))
        state = np.zeros((self.hidden_size, len(lengths)), parameters.dtype)
        for window in slice_by_size(np.diff(step_bounds).ravel(), _SCORING_BATCH_SIZE):
            batch_start = step_bounds[window.start][0]
            batch_stop = step_bounds[window.stop - 1][1]
            input_projs = (
                weights.input_gates
                @ weights.embeddings.take(inputs[batch_start:batch_stop], axis=0).T
                + weights.gate_biases
            )
            states = []
            for start, stop in step_bounds[window].tolist():
                input_proj = input_projs[:, start - batch_start : stop - batch_start]
                state, _ = _forward_step(
                    weights.state_gates, input_proj, state[:, : stop - start]
                )
                states.append(state)
            positions = order[batch_start:batch_stop]
            log_probs[positions], _ = self._predict(
                weights, np.concatenate(states, axis=1), tokens[positions]
            )
        return log_probs
