"""A hidden Markov model vectorized across many symbol sequences (Rabiner, 1989)."""

import itertools
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from airledger.llm import arrays

# Pseudo-counts per state: in total for transitions, and per symbol for emissions.
_TRANSITION_PRIOR, EMISSION_PRIOR = 1.0, 0.25

# A product of this many emission probabilities only underflows a double if they are below 1e-38.
_RESCALE_INTERVAL = 8


@dataclass(frozen=True)
class Batch:
    """Sequences in time-major layout, built once and reused across training iterations.

    ``codes`` index the distinct ``symbols``, which are sorted by ascending frequency. Consecutive
    ``bounds`` delimit one time step: one code per active sequence, longest sequence first.
    """

    symbols: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(symbols: np.ndarray, bounds: np.ndarray) -> "Batch":
        """Build a batch from concatenated sequences delimited by ``bounds``."""
        _, steps = _to_time_major(symbols, bounds)
        time_major = np.concatenate(steps)
        counts = np.bincount(time_major)
        vocab = np.flatnonzero(counts > 0)
        vocab = np.sort(counts[vocab] << 32 | vocab).astype(np.int32)
        ranks = np.empty(len(counts), np.min_scalar_type(len(vocab)))
        ranks[vocab] = np.arange(len(vocab))
        return Batch(
            vocab,
            ranks.take(time_major),
            arrays.lengths_to_bounds(list(map(len, steps))),
        )

    def add_by_symbol(self, totals: np.ndarray, values: np.ndarray) -> None:
        """Add each code's row of ``values`` to its symbol's row of ``totals``.

        Symbols with the same frequency are summed together, which is much faster than scatter-add.
        """
        order = np.argsort(self.codes, kind="stable")
        freq_counts = np.bincount(np.bincount(self.codes))
        num_singletons = freq_counts[1]
        width = values.shape[1]
        ones = np.ones(len(freq_counts))
        arrays.add_rows(
            totals,
            self.symbols[:num_singletons],
            values.take(order[:num_singletons], axis=0),
        )
        ends = np.cumsum(freq_counts * np.arange(len(freq_counts))).tolist()
        sums = remaining = np.empty((len(self.symbols) - num_singletons) * width)
        for freq in (np.flatnonzero(freq_counts[2:]) + 2).tolist():
            group = order[ends[freq - 1] : ends[freq]].reshape(-1, freq).T
            group = values.take(group, axis=0).reshape(freq, -1)
            ones[:freq].dot(group.astype(float), out=remaining[: group.shape[1]])
            remaining = remaining[group.shape[1] :]
        arrays.add_rows(totals, self.symbols[num_singletons:], sums.reshape(-1, width))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @staticmethod
    def guess(
        frequencies: np.ndarray, num_states: int, seed: int = 0
    ) -> "HiddenMarkovModel":
        """Initialize a model with strong self-transitions and randomly perturbed emissions."""
        noise = np.random.default_rng(seed).lognormal(
            size=(len(frequencies), num_states)
        )
        emission = frequencies[:, None] * noise
        emission /= emission.sum(axis=0)
        transition = 0.9 * np.eye(num_states) + 0.1 / num_states
        return HiddenMarkovModel(
            np.full(num_states, 1 / num_states), transition, emission
        )

    @staticmethod
    def from_counts(counts: np.ndarray, prior: np.ndarray) -> "HiddenMarkovModel":
        """Re-estimate from ``expected_counts``, adding each symbol's ``prior`` to its emissions."""
        num_states = counts.shape[1]
        state_probs = counts[: 1 + num_states] + _TRANSITION_PRIOR / num_states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emission = counts[1 + num_states :] + prior[:, None]
        return HiddenMarkovModel(
            state_probs[0], state_probs[1:], emission / emission.sum(axis=0)
        )

    def counts_shape(self) -> tuple[int, int]:
        """Return the count matrix shape: start, transition and emission rows, one column per state."""
        num_symbols, num_states = self.emission.shape
        return 1 + num_states + num_symbols, num_states

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood using the scaled forward algorithm."""
        order, steps = _to_time_major(symbols, bounds)
        log_scales = np.zeros(len(order))
        ones = np.ones(len(self.start))
        predicted = np.tile(self.start, (len(order), 1))
        for t, step in enumerate(steps, 1):
            joint = self.emission.take(step, axis=0)
            active = predicted[: len(step)]
            joint *= active
            joint.dot(self.transition, out=active)
            if t % _RESCALE_INTERVAL == 0:
                scale = active.dot(ones)
                log_scales[: len(step)] += np.log10(scale)
                active /= scale[:, None]
        return (log_scales + np.log10(predicted.dot(ones)))[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step, holding two floats per observation and state in memory."""
        return self.expected_in([Batch.of(symbols, bounds)])

    def expected_in(self, batches: Iterable[Batch]) -> np.ndarray:
        """Sum the ``expected_counts`` of all batches, holding one batch in memory at a time."""
        emission = np.asarray(self.emission, "f4")
        num_states = len(self.start)
        counts = arrays.aligned_zeros(self.counts_shape(), "f4")
        buffer = np.empty((2, 0))
        for batch in batches:
            if len(batch.codes) > buffer.shape[1]:
                buffer = arrays.aligned_zeros(
                    (2, len(batch.codes) * 9 // 8, num_states), "f4"
                )
            likelihoods, posteriors = buffer[:, : len(batch.codes)]
            # Use mode="clip" because NumPy buffers ``out`` when it must raise on invalid indices.
            batch_emission = emission.take(
                batch.symbols, 0, out=posteriors[: len(batch.symbols)], mode="clip"
            )
            batch_emission.take(batch.codes, 0, out=likelihoods, mode="clip")
            counts[1 : 1 + num_states] += self._forward_backward(
                likelihoods, posteriors, batch.bounds
            )
            counts[0] += posteriors[: batch.bounds[1]].sum(axis=0)
            batch.add_by_symbol(counts[1 + num_states :], posteriors)
        return counts

    def _forward_backward(
        self, likelihoods: np.ndarray, posteriors: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return expected transition counts. Fills ``posteriors`` and overwrites ``likelihoods``."""
        transition = self.transition.astype("f4")
        num_states = len(self.start)
        steps = [
            (posteriors[a:b], likelihoods[a:b])
            for a, b in itertools.pairwise(bounds.tolist())
        ]
        predicted = np.tile(self.start.astype("f4"), (bounds[1], 1))
        ones = np.ones(num_states, "f4")
        for posterior, likelihood in steps:
            np.multiply(predicted[: len(posterior)], likelihood, out=posterior)
            # Repeating the scales once is faster than broadcasting them twice over such short rows.
            scale = (
                np.reciprocal(posterior.dot(ones))
                .repeat(num_states)
                .reshape(posterior.shape)
            )
            posterior *= scale
            likelihood *= scale
            predicted = posterior.dot(transition)

        # Backward pass: track the likelihood of each active sequence's suffix given its next state.
        suffix_probs = likelihoods[:0]
        step_counts = []
        transition_t = transition.T
        for posterior, likelihood in reversed(steps):
            active = posterior[: len(suffix_probs)]
            beta = suffix_probs.dot(transition_t)
            step_counts.append(active.T.dot(suffix_probs))
            active *= beta
            active = likelihood[: len(suffix_probs)]
            suffix_probs = likelihood
            active *= beta
        return np.sum(step_counts, axis=0, dtype=float) * self.transition


def _to_time_major(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return sequence indices by descending length, and the active sequences' symbols per step."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = bounds[order]
    return order, [
        symbols[starts[:count] + step] for step, count in enumerate(active_counts)
    ]
