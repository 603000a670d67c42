"""Shared model utilities: batched forward-backward over linear chains and the AdaGrad optimizer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from rowtide.llm.words import lengths_to_offsets, concat_ranges

# Keeps every label's potential nonzero and prevents float32 underflow in the product of two potentials.
_LOWEST_SCORE = -30


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate label scores, scaled so that the maximum of each row is 1."""
    return np.exp(
        np.maximum(scores - reduce(np.maximum, scores.T)[:, None], _LOWEST_SCORE)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1],) * 2, matrix.dtype))


def scatter_add(indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum the rows of ``values`` into a matrix of ``n_rows`` rows, at the positions given by ``indices``."""
    return np.stack(
        [np.bincount(indices, column, n_rows) for column in values.T], axis=1
    ).astype(np.float32)


@dataclass(frozen=True)
class ForwardBackwardMessages:
    """Forward and backward messages for every position in a batch of chains."""

    emissions: np.ndarray
    moves: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        return normalize_rows(self.forward * self.backward)

    def transition_gradient(
        self, labels: np.ndarray, end_positions: np.ndarray
    ) -> np.ndarray:
        """Return expected minus observed counts of the label transitions ending at ``end_positions``."""
        left = self.forward[end_positions - 1]
        right = normalize_rows((self.emissions * self.backward)[end_positions])
        gradient = self.moves * (
            left.T @ (right / ((left @ self.moves) * right).sum(axis=1, keepdims=True))
        )
        np.subtract.at(gradient, (labels[end_positions - 1], labels[end_positions]), 1)
        return gradient


class ChainBatch:
    """A batch of variable-length chains, packed so that one matrix product advances all of them by a time step.

    The layout is time-major: all first items, then all second items and so on, with the longest chain first in each step.
    """

    def __init__(self, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.intp)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        self._slot = step_offsets[
            concat_ranges(np.zeros_like(lengths), lengths)
        ] + np.repeat(rank, lengths)
        self._item = np.empty_like(self._slot)
        self._item[self._slot] = np.arange(len(self._slot))
        self._steps = np.stack(
            [step_offsets[:-2], step_offsets[1:-1], batch_sizes[1:]], axis=1
        )

    def forward_backward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> ForwardBackwardMessages:
        """Compute messages from ``emissions`` (potentials, concatenated by chain) and ``transitions`` (label-pair scores)."""
        transition_potentials = np.exp(transitions - transitions.max())
        forward, backward = self._sweep(
            emissions.take(self._item, axis=0), transition_potentials
        )
        return ForwardBackwardMessages(
            emissions,
            transition_potentials,
            forward.take(self._slot, axis=0),
            backward.take(self._slot, axis=0),
        )

    def sweep_again(
        self, messages: ForwardBackwardMessages, positions: np.ndarray
    ) -> None:
        """Recompute ``messages`` in place at ``positions``, which make up these chains, after their emissions change."""
        packed_positions = positions[self._item]
        updated = self._sweep(
            messages.emissions.take(packed_positions, axis=0), messages.moves
        )
        messages.forward[packed_positions], messages.backward[packed_positions] = (
            updated
        )

    def _sweep(
        self, packed_emissions: np.ndarray, transition_potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages in packed order. The forward pass overwrites ``packed_emissions``."""
        ones = np.ones_like(transition_potentials)
        transposed = transition_potentials.T.copy()
        forward = packed_emissions
        backward = np.ones_like(packed_emissions)
        for prev_start, start, batch_size in zip(
            *self._steps[::-1].T.tolist(), strict=True
        ):
            message = (
                packed_emissions[start : start + batch_size]
                * backward[start : start + batch_size]
            ).dot(transposed)
            np.divide(
                message,
                message.dot(ones),
                out=backward[prev_start : prev_start + batch_size],
            )
        for prev_start, start, batch_size in zip(*self._steps.T.tolist(), strict=True):
            current = forward[start : start + batch_size]
            current *= forward[prev_start : prev_start + batch_size].dot(
                transition_potentials
            )
            current /= current.dot(ones)
        return forward, backward


class AdaGrad:
    """In-place gradient descent on ``weights``, with a learning rate that decays for frequently updated weights."""

    def __init__(
        self,
        weights: np.ndarray,
        learning_rate: float,
        initial_accumulator: float = 1.0,
    ):
        self._weights, self._rate = weights, learning_rate
        self._squares = np.full_like(weights, initial_accumulator)

    def step(
        self, gradient: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[indices] += gradient**2
        self._weights[indices] -= (
            self._rate * gradient / np.sqrt(self._squares[indices])
        )

    def sparse_step(self, indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a sparse update to the rows at ``indices``, summing the gradients of duplicate indices."""
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        self.step(scatter_add(inverse, gradients, len(unique_indices)), unique_indices)


def minibatches(
    n_examples: int, batch_size: int, n_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield ``n_steps`` batches of example indices, reshuffling each epoch. Yield nothing if there are no examples."""
    remaining = np.zeros(0, np.intp)
    for _ in range(n_steps if n_examples else 0):
        if len(remaining) < batch_size:
            remaining = rng.permutation(n_examples)
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]
