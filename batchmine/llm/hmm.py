"""The scaled forward-backward algorithm for a hidden Markov model, vectorized across sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from batchmine.llm.batches import lengths_to_offsets

# Row layout of the expected counts matrix, which has one column per state and can be summed across tasks.
LIKELIHOOD_ROW = 0
START_ROW = 1
FIRST_TRANSITION_ROW = 2

_TRANSITION_PRIOR = 0.1


@dataclass(frozen=True)
class Hmm:
    """HMM probabilities: ``start[state]``, ``transition[state, next state]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def random(
        cls, background: np.ndarray, num_states: int, persistence: float, seed: int
    ) -> Hmm:
        """Initialize a random model whose emissions are a noisy version of ``background``.

        Each state self-transitions with probability ``persistence`` and otherwise transitions at random.
        """
        rng = np.random.default_rng(seed)
        emission_weights = background[:, None] * rng.gamma(
            2.0, size=(len(background), num_states)
        )
        transition = persistence * np.eye(num_states) + (
            1 - persistence
        ) * rng.dirichlet(np.ones(num_states), num_states)
        return cls(
            np.full(num_states, 1 / num_states),
            transition,
            emission_weights / emission_weights.sum(axis=0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: np.ndarray) -> Hmm:
        """Run the M-step, adding the ``prior`` pseudocounts to each state's emission counts."""
        first_symbol_row = FIRST_TRANSITION_ROW + counts.shape[1]
        transitions = counts[START_ROW:first_symbol_row] + _TRANSITION_PRIOR
        transitions /= transitions.sum(axis=1, keepdims=True)
        emission_counts = counts[first_symbol_row:] + prior[:, None]
        return cls(
            transitions[0],
            transitions[1:],
            emission_counts / emission_counts.sum(axis=0),
        )

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence, marginalized over all state paths."""
        packed = _PackedSequences.of(symbols, lengths)
        scales = self._forward(self.emission.take(packed.symbols, axis=0), packed)
        return np.add.reduceat(
            np.log(scales)[packed.slots], lengths_to_offsets(lengths)[:-1]
        )

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the E-step, returning rows for the log-likelihood and the start, transition and emission counts."""
        packed = _PackedSequences.of(symbols, lengths)
        num_states = len(self.start)
        backward_messages = self.emission.astype(np.float32).take(
            packed.symbols, axis=0
        )
        posterior = backward_messages.copy()
        scales = self._forward(posterior, packed)
        backward_messages /= scales[:, None]

        transition_weights = np.zeros((num_states, num_states))
        transition_t = np.ascontiguousarray(self.transition.T, np.float32)
        for prev_start, start, end in reversed(
            list(zip(packed.bounds, packed.bounds[1:], packed.bounds[2:]))
        ):
            next_messages = backward_messages[start:end]
            active_rows = slice(prev_start, prev_start + end - start)
            beta = next_messages @ transition_t
            transition_weights += posterior[active_rows].T @ next_messages
            backward_messages[active_rows] *= beta
            posterior[active_rows] *= beta

        log_likelihood = np.zeros(num_states)
        log_likelihood[0] = np.log(scales).sum(dtype=np.float64)
        start_counts = posterior[: len(lengths)].sum(axis=0, dtype=np.float64)
        emission_counts = [
            np.bincount(packed.symbols, weights, len(self.emission))
            for weights in posterior.T
        ]
        return np.vstack(
            [
                log_likelihood,
                start_counts,
                transition_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _forward(self, alpha: np.ndarray, packed: _PackedSequences) -> np.ndarray:
        """Convert emission probabilities to normalized forward variables in place and return the scaling factors."""
        transition = self.transition.astype(alpha.dtype)
        ones = np.ones((len(self.start), 1), alpha.dtype)
        state_probs = self.start.astype(alpha.dtype)[None]
        scales = np.empty((len(alpha), 1), alpha.dtype)
        for start, end in pairwise(packed.bounds):
            step_alpha = alpha[start:end]
            step_alpha *= state_probs[: end - start]
            step_alpha /= step_alpha.dot(ones, scales[start:end])
            state_probs = step_alpha.dot(transition)
        return scales[:, 0]


@dataclass(frozen=True)
class _PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is one slice of the active sequences."""

    symbols: np.ndarray
    bounds: list[int]
    slots: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> _PackedSequences:
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        bounds = lengths_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
        time_steps = np.arange(len(symbols)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        slots = bounds[time_steps] + np.repeat(length_ranks, lengths)
        interleaved = np.empty(len(symbols), np.intp)
        interleaved[slots] = symbols
        return cls(interleaved, bounds.tolist(), slots)
