"""A character-level bidirectional LSTM with a CRF output layer (Huang et al., 2015), in NumPy.

The batch dimension is the last axis, so each time step is a few large vectorized operations.
Tag 0 is the "outside" tag and also serves as the start and end state of every sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

OUTSIDE_TAG = 0

_SEQUENCES_PER_BATCH = 40
_LEARNING_RATE = 0.04
_GRADIENT_LIMIT = 20.0

# Clipping the transition scores keeps the pruning bound in ``may_be_tagged`` tight.
_TRANSITION_LIMIT = 2.0


@dataclass(frozen=True)
class BiLstmCrf:
    """Model weights. ``gates`` and ``readout`` are indexed by direction (forward, backward)."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, symbols: int, tags: int, width: int, hidden: int, seed: int
    ) -> BiLstmCrf:
        """Initialize randomly, with embedding size ``width`` and ``hidden`` units per direction."""
        rng = np.random.default_rng(seed)
        fan_in = width + hidden + 1
        gates = rng.normal(0, fan_in**-0.5, (2, 4 * hidden, fan_in))
        gates[:, hidden : 2 * hidden, -1] = 0.5
        readout = rng.normal(0, 0.1, (2, tags, hidden + 1))
        weights = (
            rng.normal(0, 0.7, (symbols, width)),
            gates,
            readout,
            np.zeros((tags, tags)),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def weights(self) -> tuple[np.ndarray, ...]:
        """Return all weight arrays in field order."""
        return self.embedding, self.gates, self.readout, self.transitions

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute (step, tag, sequence) emission scores from (step, sequence) symbols."""
        shape = (len(symbols), len(self.transitions), symbols.shape[1])
        scores = np.zeros(shape, self.gates.dtype)
        for direction, sign in enumerate((1, -1)):
            for score, (state, _, _) in zip(
                scores[::sign], self._run(direction, symbols[::sign])
            ):
                score += self.readout[direction] @ state
        return scores

    def best_gains(self, emissions: np.ndarray) -> np.ndarray:
        """Return the maximum score gain of any span tag over "outside", per step and sequence."""
        stay_gain = (
            self.transitions[1:, 1:].max(axis=0)
            - self.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        )
        return (emissions[:, 1:] + stay_gain[:, None]).max(axis=1) - emissions[
            :, OUTSIDE_TAG
        ]

    def may_be_tagged(self, gains: np.ndarray) -> np.ndarray:
        """Given a text's ``best_gains``, flag positions where the best path may be inside a span.

        A position qualifies if the gains of some interval containing it offset the entry and exit
        costs. All other positions are provably outside, so decoding only the flagged runs is exact.
        """
        transitions = self.transitions
        entry_score = (
            transitions[OUTSIDE_TAG, 1:] - transitions[1:, 1:].max(axis=0)
        ).max()
        exit_score = (
            transitions[1:, OUTSIDE_TAG].max() - transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        )
        prefix_sum = np.cumsum(gains, dtype=float)
        best_end = np.maximum.accumulate(prefix_sum[::-1])[::-1]
        return (
            best_end
            - np.minimum.accumulate(prefix_sum - gains)
            + entry_score
            + exit_score
            >= 0
        )

    def decode(self, emissions: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Viterbi-decode concatenated runs of (position, tag) scores that begin at ``starts``."""
        lengths = np.diff(starts, append=len(emissions))
        longest_first = np.argsort(-lengths)
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        best_scores = np.full((len(starts), len(self.transitions)), -np.inf)
        best_scores[:, OUTSIDE_TAG] = 0
        backpointers = np.zeros(emissions.shape, np.int8)
        for step, n_active in enumerate(active_counts):
            path_scores = best_scores[:n_active, None, :] + self.transitions.T
            backpointers[starts[:n_active] + step] = path_scores.argmax(axis=2)
            best_scores[:n_active] = (
                path_scores.max(axis=2) + emissions[starts[:n_active] + step]
            )
        current_tags = (best_scores + self.transitions[:, OUTSIDE_TAG]).argmax(axis=1)
        tags = np.zeros(len(emissions), np.int8)
        for step, n_active in reversed(list(enumerate(active_counts))):
            tags[starts[:n_active] + step] = current_tags[:n_active]
            current_tags[:n_active] = backpointers[
                starts[:n_active] + step, current_tags[:n_active]
            ]
        return tags

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, BiLstmCrf]:
        """Return the negative log-likelihood of the tags and its gradient for every weight."""
        caches, emissions = [], 0
        for direction, sign in enumerate((1, -1)):
            steps = [
                list(map(np.copy, step))
                for step in self._run(direction, symbols[::sign])
            ]
            caches.append([np.stack(activations) for activations in zip(*steps)])
            emissions = emissions + (self.readout[direction] @ caches[-1][0])[::sign]
        loss, d_emissions, d_transitions = _crf_gradients(
            emissions, self.transitions, tags
        )
        grads = BiLstmCrf(*(np.zeros_like(param) for param in self.weights()))
        grads.transitions[...] = d_transitions
        d_emissions = d_emissions.astype(self.gates.dtype)
        for direction, (sign, cache) in enumerate(zip((1, -1), caches)):
            self._unroll(direction, symbols[::sign], cache, d_emissions[::sign], grads)
        return loss, grads

    def _run(
        self, direction: int, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's hidden state (plus a bias row), gates and cell state in reused buffers.

        The sigmoid gates are computed as (1 + tanh) / 2, so a single tanh call covers all four.
        """
        weights = self.gates[direction]
        width = self.embedding.shape[1]
        hidden = len(weights) // 4
        batch_size = symbols.shape[1]
        inputs = np.zeros((weights.shape[1], batch_size), weights.dtype)
        inputs[-1] = 1
        gates = np.empty((4 * hidden, batch_size), weights.dtype)
        in_gate, forget_gate, out_gate, candidate = gates.reshape(4, hidden, batch_size)
        sigmoids = gates[: 3 * hidden]
        state = inputs[width:-1]
        cells = np.zeros_like(candidate)
        for step_symbols in symbols:
            inputs[:width] = self.embedding.take(step_symbols, axis=0).T
            np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
            sigmoids *= 0.5
            sigmoids += 0.5
            cells *= forget_gate
            cells += np.multiply(in_gate, candidate, out=state)
            np.multiply(np.tanh(cells, out=state), out_gate, out=state)
            yield inputs[width:], gates, cells

    def _unroll(
        self,
        direction: int,
        symbols: np.ndarray,
        cache: list[np.ndarray],
        d_emissions: np.ndarray,
        grads: BiLstmCrf,
    ) -> None:
        """Accumulate one direction's gradients into ``grads`` by backpropagation through time."""
        states, gates, cells = cache
        n_steps, hidden, batch_size = cells.shape
        weights = self.gates[direction]
        width = self.embedding.shape[1]
        in_gate, forget_gate, out_gate, candidate = gates.reshape(
            n_steps, 4, hidden, batch_size
        ).swapaxes(0, 1)
        prev_cells = np.roll(cells, 1, axis=0)
        prev_states = np.roll(states, 1, axis=0)
        prev_cells[0], prev_states[0, :-1] = 0, 0
        tanh_cells = np.tanh(cells)
        d_state_d_cells = out_gate * (1 - tanh_cells**2)
        gate_operands = (
            (in_gate, candidate),
            (forget_gate, prev_cells),
            (out_gate, tanh_cells),
        )
        local_grads = [
            2 * gate * (1 - gate) * operand for gate, operand in gate_operands
        ]
        d_gates = np.stack([*local_grads, in_gate * (1 - candidate**2)], axis=1)
        d_states = self.readout[direction, :, :-1].T @ d_emissions
        d_recurrent = d_cells = 0
        for step in reversed(range(n_steps)):
            d_state = d_states[step] + d_recurrent
            d_cells = d_cells + d_state * d_state_d_cells[step]
            d_gates[step] *= np.array([d_cells, d_cells, d_state, d_cells])
            d_recurrent = weights[:, width:-1].T @ d_gates[step].reshape(-1, batch_size)
            d_cells = d_cells * forget_gate[step]
        d_gates = d_gates.reshape(n_steps, -1, batch_size)
        inputs = np.concatenate(
            [self.embedding[symbols], prev_states.swapaxes(1, 2)], axis=2
        )
        grads.gates[direction] = (d_gates @ inputs).sum(axis=0)
        grads.readout[direction] = (d_emissions @ states.swapaxes(1, 2)).sum(axis=0)
        np.add.at(grads.embedding, symbols, d_gates.swapaxes(1, 2) @ weights[:, :width])


def fit(
    model: BiLstmCrf, symbols: np.ndarray, tags: np.ndarray, n_steps: int, seed: int
) -> None:
    """Train in place on (step, sequence) arrays using Adam, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    moments = [np.zeros((2, *param.shape), param.dtype) for param in model.weights()]
    for step in range(1, n_steps + 1):
        batch = rng.integers(symbols.shape[1], size=_SEQUENCES_PER_BATCH)
        grads = model.gradients(symbols[:, batch], tags[:, batch])[1].weights()
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads))
        scale = 1 / max(grad_norm / _GRADIENT_LIMIT, _SEQUENCES_PER_BATCH)
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / n_steps))
        for param, grad, (avg, avg_sq) in zip(model.weights(), grads, moments):
            avg += 0.1 * (scale * grad - avg)
            avg_sq += 0.01 * ((scale * grad) ** 2 - avg_sq)
            param -= (
                lr * avg / (1 - 0.9**step) / (np.sqrt(avg_sq / (1 - 0.99**step)) + 1e-8)
            )
        model.transitions.clip(
            -_TRANSITION_LIMIT, _TRANSITION_LIMIT, out=model.transitions
        )


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss and score gradients (expected minus gold counts) via forward-backward."""
    n_steps, n_tags, batch_size = emissions.shape
    padded_tags = np.pad(tags, ((1, 1), (0, 0)), constant_values=OUTSIDE_TAG)
    gold = (padded_tags[:, None] == np.arange(n_tags)[:, None]).astype(float)
    exp_emissions = gold.copy()
    exp_transitions = np.exp(transitions, dtype=float)
    exp_emissions[1:-1] = np.exp(emissions, dtype=float)
    alpha = gold.copy()
    beta = np.ones_like(gold)
    scales = np.ones((n_steps + 2, 1, batch_size))
    for step in range(1, n_steps + 2):
        unscaled_alpha = exp_transitions.T @ alpha[step - 1] * exp_emissions[step]
        scales[step] = unscaled_alpha.sum(axis=0)
        alpha[step] = unscaled_alpha / scales[step]
    exp_emissions /= scales
    for step in reversed(range(n_steps + 1)):
        beta[step] = exp_transitions @ (beta[step + 1] * exp_emissions[step + 1])
    expected_counts = exp_transitions * (
        alpha[:-1] @ (beta * exp_emissions)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    gold_counts = (gold[:-1] @ gold[1:].swapaxes(1, 2)).sum(axis=0)
    gold_score = (emissions * gold[1:-1]).sum() + (transitions * gold_counts).sum()
    d_emissions = (alpha * beta - gold)[1:-1]
    return np.log(scales).sum() - gold_score, d_emissions, expected_counts - gold_counts
