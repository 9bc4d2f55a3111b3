"""NumPy kernels for a hashed maximum-entropy model, operating on one batch of tokens.

The model predicts one of `width` x `width` outputs as P(class | history) times
P(member | class, history), and the word within the output by further `BranchChoices`. Each factor
is a softmax over a fixed prior plus one row of weights per feature. Features are hashed to rows, so
the model size is independent of the corpus and each token touches only a few rows.

Weights and gradients are fixed-point numbers, so sums do not depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Backward offsets of the context tokens in each feature: a bigram, a trigram and two skip-grams.
FEATURE_OFFSETS = ((1,), (1, 2), (2,), (3,))

# Fixed-point representations of a weight of 1 and a probability of 1.
WEIGHT_SCALE = 1 << 10
PROBABILITY_SCALE = 1 << 12

LEARNING_RATE = 0.5
# Pseudocount added to each weight's count, which damps the updates of rare features.
PRIOR_COUNT = 5

# Keeps the sum of the weights across all features within 16 bits.
_MAX_WEIGHT = (1 << 15) // len(FEATURE_OFFSETS) - 1
_TOKENS_PER_STEP = 1 << 14
# This many probabilities, plus one more chunk of tokens, can be summed without overflowing 32 bits.
_MAX_PENDING_CHOICES = 1 << 19
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_context_features(context_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return feature hashes with one row per feature and one column per token.

    `positions` are the tokens' offsets within their texts; features never cross a text boundary.
    """
    ids = context_ids.astype(np.uint64) + np.uint64(1)
    max_offset = max(map(max, FEATURE_OFFSETS))
    lagged_ids = {offset: np.roll(ids, offset) for offset in range(1, max_offset + 1)}
    near_start = np.flatnonzero(positions < max_offset)
    for offset, lagged in lagged_ids.items():
        lagged[near_start[positions[near_start] < offset]] = 0
    features = np.empty((len(FEATURE_OFFSETS), len(ids)), np.uint64)
    for feature_index, offsets in enumerate(FEATURE_OFFSETS):
        feature = np.array([feature_index + 1], np.uint64)
        for offset in offsets:
            feature = _mix_hash(feature) + lagged_ids[offset]
        features[feature_index] = _mix_hash(feature)
    return features.view(np.int64)


class BranchChoices(NamedTuple):
    """The `branches` taken from `nodes` by the tokens at indices `at`. Priors need not sum to 1."""

    at: np.ndarray
    nodes: np.ndarray
    log_priors: np.ndarray
    branches: np.ndarray


# Maps a selection of token indices to their branch choices below the outputs.
# The returned `at` indices are relative to the selection.
TreePathFn = Callable[[np.ndarray], Iterable[BranchChoices]]


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters: a `weights` table per feature, and `prior` masses by class and member."""

    weights: np.ndarray
    prior: np.ndarray

    @classmethod
    def untrained(cls, prior: np.ndarray, hash_bits: int) -> MaxEnt:
        """Create a zero-weight model, which predicts `prior` regardless of the history."""
        if len(prior) % 2:
            raise ValueError("the number of classes must be even")
        num_rows = (1 << hash_bits) // len(FEATURE_OFFSETS)
        return cls(
            np.zeros((len(FEATURE_OFFSETS), num_rows, len(prior)), np.int16), prior
        )

    def moved(self, delta: np.ndarray) -> MaxEnt:
        """Return a new model with `delta` added to the weights, clipped to the allowed range."""
        return MaxEnt(
            (self.weights + delta).clip(-_MAX_WEIGHT, _MAX_WEIGHT), self.prior
        )

    def log10_probabilities(
        self,
        features: np.ndarray,
        outputs: np.ndarray,
        path_fn: TreePathFn | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each output and its tree path, given its features."""
        log_probs = np.zeros(len(outputs))
        for indices, _, exp_logits, branches in self.softmaxes(
            features, outputs, path_fn
        ):
            chosen = exp_logits.take(
                np.arange(0, exp_logits.size, len(self.prior)) + branches
            )
            np.add.at(
                log_probs,
                indices,
                np.log(chosen / _row_sums(exp_logits)).astype(np.float64),
            )
        return log_probs / np.log(10)

    def softmaxes(
        self, features: np.ndarray, outputs: np.ndarray, path_fn: TreePathFn | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (token indices, weight rows, exp(logits), branches) per chunk and tree level."""
        class_masses = self.prior.sum(axis=1)
        class_prior = np.log(class_masses / class_masses.sum(), dtype=np.float32)
        member_prior = np.log(self.prior / class_masses[:, None], dtype=np.float32)
        for start in range(0, len(outputs), _TOKENS_PER_STEP):
            chunk = np.arange(start, min(start + _TOKENS_PER_STEP, len(outputs)))
            chunk_features = features[:, start : start + _TOKENS_PER_STEP].copy()
            classes, members = fast_divmod(outputs.take(chunk), len(self.prior))
            levels = [
                (chunk, chunk_features, class_prior, classes),
                (
                    chunk,
                    chunk_features + 1 + classes,
                    member_prior.take(classes, axis=0),
                    members,
                ),
            ]
            for indices, nodes, log_priors, branches in (
                path_fn(chunk) if path_fn else ()
            ):
                node_hashes = _mix_hash(nodes.view(np.uint64) + _GOLDEN_RATIO).view(
                    np.int64
                )
                levels.append(
                    (
                        start + indices,
                        chunk_features.take(indices, axis=1) + node_hashes,
                        log_priors,
                        branches,
                    )
                )
            for indices, hashes, log_priors, branches in levels:
                rows = hashes & (self.weights.shape[1] - 1)
                sums = self.weights[0].take(rows[0], axis=0)
                for table, row in zip(self.weights[1:], rows[1:]):
                    sums += table.take(row, axis=0)
                logits = sums.astype(np.float32)
                logits *= 1 / WEIGHT_SCALE
                logits += log_priors
                yield indices, rows, np.exp(logits, out=logits), branches


class Gradient:
    """Accumulates the `observed` and `expected` (under `model`) branch counts for each weight.

    Their difference is the gradient of the log-likelihood.
    """

    def __init__(self, model: MaxEnt) -> None:
        self._model = model
        self.observed = np.zeros(model.weights.shape, np.uint32)
        self.expected = np.zeros(model.weights.shape, np.uint64)

    def add(
        self,
        features: np.ndarray,
        outputs: np.ndarray,
        path_fn: TreePathFn | None = None,
    ) -> None:
        """Accumulate the counts for one batch of tokens."""
        width = len(self._model.prior)
        capacity = _MAX_PENDING_CHOICES + _TOKENS_PER_STEP
        rows = np.empty((len(FEATURE_OFFSETS), capacity), np.int64)
        branches = np.empty(capacity, np.int64)
        # Scatter-add cost is per element, so pack two 32-bit probabilities into each uint64.
        packed_probs = np.empty((width // 2, capacity), np.uint64)
        filled = 0
        for _, level_rows, probs, level_branches in self._model.softmaxes(
            features, outputs, path_fn
        ):
            probs *= (PROBABILITY_SCALE / _row_sums(probs))[:, None]
            probs += 0.5
            dest = slice(filled, filled := filled + len(probs))
            rows[:, dest], branches[dest] = level_rows, level_branches
            packed_probs[:, dest] = probs.astype(np.int32).view(np.uint64).T
            if filled >= _MAX_PENDING_CHOICES:
                self._scatter(
                    rows[:, :filled], branches[:filled], packed_probs[:, :filled]
                )
                filled = 0
        self._scatter(rows[:, :filled], branches[:filled], packed_probs[:, :filled])

    def _scatter(
        self, rows: np.ndarray, branches: np.ndarray, packed_probs: np.ndarray
    ) -> None:
        """Scatter-add the buffered counts one table column at a time, to fit the CPU cache."""
        ones = np.ones(len(branches), np.uint32)
        for observed, expected, feature_rows in zip(self.observed, self.expected, rows):
            np.add.at(
                observed.reshape(-1), feature_rows * observed.shape[1] + branches, ones
            )
            sums = np.zeros((len(packed_probs), len(expected)), np.uint64)
            for column, values in zip(sums, packed_probs):
                np.add.at(column, feature_rows, values)
            expected += np.ascontiguousarray(sums.T).view(np.uint32)


def compute_weight_delta(
    observed: np.ndarray, expected: np.ndarray, step_no: int
) -> np.ndarray:
    """Compute an Adagrad-style update from the summed gradient, scaled by each weight's count.

    `step_no` is 1-based. Earlier steps are assumed to have had the same counts as this one.
    """
    expected = expected / PROBABILITY_SCALE
    count = (observed + expected) / 2
    scale = np.sqrt((count + PRIOR_COUNT) * (step_no * count + PRIOR_COUNT))
    return np.rint(WEIGHT_SCALE * LEARNING_RATE * (observed - expected) / scale).astype(
        np.int16
    )


def fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders like `np.divmod`, which has no fast path for a scalar."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", matrix)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed
