"""A generalised additive model with pairwise interactions for binary classification.

The log odds are a sum of lookup tables, one per feature and one per selected feature pair, so
every table can be plotted and audited. Training uses cyclic gradient boosting: each table in turn
adds a shallow tree fitted to the current gradients over its own bins (Lou et al., "Accurate
Intelligible Models with Pairwise Interactions", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 64
_PAIR_BINS = 16
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
# Added to the curvature (Hessian) of every leaf to shrink leaves with little data towards zero.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup `table` of log odds with one axis per entry in `features`, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose log odds are the `intercept` plus one table lookup per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return _sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, num_rounds: int, max_interactions: int
) -> AdditiveModel:
    """Boost the main effects, then the interactions that best explain the residuals.

    Each stage runs for `num_rounds`. With no samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    fine_edges = [_compute_bin_edges(column, _FEATURE_BINS) for column in samples.T]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, num_rounds)

    coarse_edges = [_compute_bin_edges(column, _PAIR_BINS) for column in samples.T]
    derivatives = _compute_derivatives(labels, log_odds)

    def max_split_gain(term: Term) -> float:
        return _pair_split_gains(
            *_build_histograms(term, term.cells(samples), derivatives)
        ).max()

    candidates = (_init_term(pair, coarse_edges) for pair in combinations(features, 2))
    splittable = (term for term in candidates if min(term.table.shape) > 1)
    interactions = sorted(splittable, key=max_split_gain, reverse=True)[
        :max_interactions
    ]
    _boost(interactions, samples, labels, log_odds, num_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and at the widest gaps."""
    unique_values, counts = np.unique(values.astype(np.float64), return_counts=True)
    quantile = np.cumsum(counts) * num_bins // (len(values) + 1)
    quantile_indices = np.flatnonzero(np.diff(quantile))
    gap_indices = np.argsort(np.diff(unique_values), kind="stable")[-(num_bins // 8) :]
    lower_indices = np.union1d(quantile_indices, gap_indices)
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], all_edges: list[np.ndarray]) -> Term:
    edges = tuple(all_edges[feature] for feature in features)
    return Term(
        features, edges, np.zeros([len(axis_edges) + 1 for axis_edges in edges])
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Add one tree per term in each round, updating the tables and `log_odds` in place."""
    term_cells = [(term, term.cells(samples)) for term in terms]
    for term, cells in term_cells * num_rounds:
        fit_tree = _fit_feature_tree if len(term.features) == 1 else _fit_pair_tree
        step = _LEARNING_RATE * fit_tree(
            *_build_histograms(term, cells, _compute_derivatives(labels, log_odds))
        )
        term.table[...] += step
        log_odds += step.take(cells)


def _compute_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and curvature (negative Hessian) of each sample's log-likelihood."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histograms(
    term: Term, cells: np.ndarray, weights: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    return [
        np.bincount(cells, w, term.table.size).reshape(term.table.shape)
        for w in weights
    ]


def _fit_feature_tree(
    gradient: np.ndarray, curvature: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Fit a greedy tree of the given `depth` on one feature and return each bin's Newton step."""
    if depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), _newton_step(gradient.sum(), curvature.sum()))
    grad_sums = _split_sums(gradient, 0)
    curv_sums = _split_sums(curvature, 0)
    best_split = 1 + np.argmax(
        (grad_sums * _newton_step(grad_sums, curv_sums)).sum(axis=0)
    )
    children = zip(np.split(gradient, [best_split]), np.split(curvature, [best_split]))
    return np.concatenate([_fit_feature_tree(*child, depth - 1) for child in children])


def _fit_pair_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits each of two features once; return each cell's Newton step."""
    gains = _pair_split_gains(gradient, curvature)
    row_split, column_split = np.unravel_index(np.argmax(gains), gains.shape)
    rows, columns = np.indices(gradient.shape)
    leaf_ids = 2 * (rows > row_split) + (columns > column_split)
    leaf_sums = (
        np.bincount(leaf_ids.ravel(), hist.ravel()) for hist in (gradient, curvature)
    )
    return _newton_step(*leaf_sums)[leaf_ids]


def _pair_split_gains(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Return the total gain of the four leaves for every pair of split points."""
    grad_sums, curv_sums = (
        _split_sums(_split_sums(hist, -1), -2) for hist in (gradient, curvature)
    )
    return (grad_sums * _newton_step(grad_sums, curv_sums)).sum(axis=(0, 1))


def _split_sums(histogram: np.ndarray, axis: int) -> np.ndarray:
    """Return the left and right sums of every split along `axis`, stacked on a new first axis."""
    left_sums = np.delete(histogram.cumsum(axis), -1, axis)
    return np.stack([left_sums, histogram.sum(axis, keepdims=True) - left_sums])


def _newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return gradient / (curvature + _L2_PENALTY)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
