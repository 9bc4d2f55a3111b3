"""Prune score computations by propagating bounds along a minimum spanning tree of anchors.

For two anchors at distance d, the scores of a candidate with norm n differ by at most d * n. A
parent's bounds, widened by that amount, therefore hold for its child, which needs exact scores only
for candidates whose bounds overlap one of its windows. Those scores become its own tight bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

ROOT = -1

# Relative to the largest anchor norm. Exceeds any rounding error in an edge length and its bounds.
_FLOAT_TOLERANCE = 1e-9

# Maps (anchor index, lower bounds, upper bounds) to a mask of candidates that need an exact score.
OverlapFn = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def build_spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a traversal order for `anchors` and the position of each one's parent in that order.

    The traversal is depth-first with the largest subtree last, so only O(log n) visited anchors
    have unvisited children at any time.
    """
    insertion_order, parents = _minimum_spanning_tree(anchors.astype(np.float64))
    subtree_sizes = [1] * len(anchors)
    children = [[] for _ in anchors]
    for anchor in reversed(insertion_order[1:]):
        subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
        children[parents[anchor]].append(anchor)
    traversal = []
    stack = [(insertion_order[0], ROOT)]
    while stack:
        traversal.append(stack.pop())
        subtrees = sorted(
            children[traversal[-1][0]], key=subtree_sizes.__getitem__, reverse=True
        )
        stack += [(child, len(traversal) - 1) for child in subtrees]
    return tuple(np.array(traversal).T)


def traverse_anchors(
    anchors: np.ndarray,
    parents: np.ndarray,
    candidates: np.ndarray,
    overlap_fn: OverlapFn,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and exact scores of candidates `overlap_fn` selects, per anchor in order."""
    points = anchors.astype(np.float64)
    norms = np.linalg.norm(candidates, axis=1)
    edge_lengths = np.linalg.norm(points - points[parents], axis=1)
    edge_lengths += _FLOAT_TOLERANCE * np.linalg.norm(points, axis=1).max()
    last_child_by_parent = {parent: child for child, parent in enumerate(parents)}
    bounds = {ROOT: (-np.inf, np.inf)}
    for anchor, parent in enumerate(parents):
        low, high = (
            bounds.pop(parent)
            if last_child_by_parent[parent] == anchor
            else bounds[parent]
        )
        slack = edge_lengths[anchor] * norms
        low, high = low - slack, high + slack
        rescored_indices = np.flatnonzero(overlap_fn(anchor, low, high))
        scores = candidates.take(rescored_indices, axis=0) @ anchors[anchor]
        if anchor in last_child_by_parent:
            low[rescored_indices] = high[rescored_indices] = scores
            bounds[anchor] = low, high
        yield rescored_indices, scores.astype(np.int64)


def _minimum_spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Run Prim's algorithm and return the insertion order and the parent of each point."""
    squared_norms = np.einsum("ij,ij->i", points, points)
    min_distances = np.full(len(points), np.inf)
    parents = np.full(len(points), ROOT)
    is_unvisited = np.ones(len(points), bool)
    insertion_order = []
    for _ in points:
        current = int(min_distances.argmin())
        insertion_order.append(current)
        is_unvisited[current], min_distances[current] = False, np.inf
        distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = is_unvisited & (distances < min_distances)
        min_distances[is_closer], parents[is_closer] = distances[is_closer], current
    return insertion_order, parents
