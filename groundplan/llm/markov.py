"""Forward-backward recursions for a hidden Markov model (Rabiner, 1989), vectorised over a batch of sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from groundplan.functions.arrow import counts_to_offsets, expand_ranges

# Strength, in tokens, of the prior that smooths each state's emissions towards the global symbol frequencies.
_EMISSION_PRIOR = 500.0


class PackedSequences(NamedTuple):
    """Sequences in time-major order, longest first, so that the active sequences form a prefix at every time step."""

    order: np.ndarray
    symbols: np.ndarray
    steps: list[int]

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> PackedSequences:
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, sequence = expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
        return cls(
            order,
            symbols[starts[order][sequence] + step].astype(np.intp),
            counts_to_offsets(batch_sizes).tolist(),
        )


class HiddenMarkovModel(NamedTuple):
    """Initial state, transition (``[from_state, to_state]``) and emission (``[symbol, state]``) probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with strong self-transitions and randomly perturbed global frequencies as emissions."""
        rng = np.random.default_rng(seed)
        emissions = frequencies[:, None] * rng.exponential(
            size=(len(frequencies), states)
        )
        transitions = 0.9 * np.eye(states) + 0.1 * rng.dirichlet(
            np.full(states, 5.0), states
        )
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, frequencies: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a model from expected counts (M-step). Unseen symbols keep their global frequency in every state."""
        states = counts.shape[1]
        state_probs = counts[: states + 1] + 1 / states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        unseen_probs = np.where(counts[states + 1 :].any(axis=1), 0, frequencies)[
            :, None
        ]
        seen_counts = counts[states + 1 :] + _EMISSION_PRIOR * (
            frequencies[:, None] - unseen_probs
        )
        return cls(
            state_probs[0],
            state_probs[1:],
            unseen_probs
            + (1 - unseen_probs.sum())
            * seen_counts
            / np.maximum(seen_counts.sum(axis=0), 1),
        )

    def _forward(
        self, state_probs: np.ndarray, sequences: PackedSequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step's normalised forward variables and scaling factors (the conditional symbol probabilities)."""
        transitions = self.transitions.astype(state_probs.dtype)
        emissions = self.emissions.astype(state_probs.dtype)
        ones = np.ones((len(transitions), 1), state_probs.dtype)
        for start, stop in zip(sequences.steps, sequences.steps[1:]):
            forward = emissions.take(sequences.symbols[start:stop], axis=0)
            forward *= state_probs[: stop - start]
            scales = forward @ ones
            forward /= scales
            yield forward, scales
            state_probs = forward @ transitions

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each whole sequence, marginalised over all state paths."""
        sequences = PackedSequences.of(symbols, offsets[:-1], np.diff(offsets))
        totals = np.zeros((len(sequences.order), 1))
        for _, scales in self._forward(
            np.tile(self.initial, (len(totals), 1)), sequences
        ):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(sequences.order), 0]

    def expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, segment: int
    ) -> np.ndarray:
        """Compute E-step counts: one initial-state row, one transition row per state and one emission row per symbol.

        Every symbol is counted, but sequences are split into segments of at most ``segment`` symbols. Segments after
        the first start from a uniform state distribution.
        """
        states = len(self.initial)
        sequence_ids, segment_indices = expand_ranges(
            np.zeros(len(offsets) - 1, np.int64), -(-np.diff(offsets) // segment)
        )
        starts = offsets[sequence_ids] + segment_indices * segment
        sequences = PackedSequences.of(
            symbols, starts, np.minimum(offsets[sequence_ids + 1] - starts, segment)
        )
        is_first = segment_indices[sequences.order] == 0
        state_probs = np.where(is_first[:, None], self.initial, 1 / states).astype(
            np.float32
        )
        steps = list(zip(sequences.steps, self._forward(state_probs, sequences)))

        transitions_t = self.transitions.T.astype(np.float32)
        emissions = self.emissions.astype(np.float32)
        posteriors = np.empty((states, len(symbols)), np.float32)
        transition_sums = np.zeros((states, states))
        weighted_backward = np.empty((0, states), np.float32)
        while steps:
            start, (forward, scales) = steps.pop()
            step_slice = slice(start, start + len(forward))
            transition_sums += forward[: len(weighted_backward)].T @ weighted_backward
            backward = np.ones_like(forward)
            np.matmul(
                weighted_backward, transitions_t, out=backward[: len(weighted_backward)]
            )
            posteriors[:, step_slice] = (forward * backward).T
            weighted_backward = (
                backward
                * emissions.take(sequences.symbols[step_slice], axis=0)
                / scales
            )
        emission_counts = [
            np.bincount(sequences.symbols, row, len(emissions)) for row in posteriors
        ]
        initial_counts = posteriors[:, : len(is_first)] @ is_first
        return np.vstack(
            [
                initial_counts,
                transition_sums * self.transitions,
                np.transpose(emission_counts),
            ]
        )
