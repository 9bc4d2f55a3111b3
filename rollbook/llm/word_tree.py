"""The hierarchical softmax tree that leads from each language model output to its words.

Each output is the root of a Huffman tree of its frequent tokens, so common words have short paths.
One leaf leads to the rare tokens, which tasks do not hold in memory. These are hashed into as many
buckets (cells) as there are rare tokens, and the digits of the bucket index form the rest of the
path. The tree therefore grows with the vocabulary while its memory use stays bounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rollbook.llm.batches import sizes_to_offsets
from rollbook.llm.maxent import BranchChoices, fast_divmod
from rollbook.llm.vocabulary import SMOOTHING, Vocabulary

_ROOT = -1


@dataclass(frozen=True)
class WordTree:
    """A tree whose leaf ids are either frequent token ranks or hash buckets of rare tokens.

    `first_cells` holds the id of each output's first bucket. `places` holds parent pointers,
    encoded as node * width + branch, for the frequent tokens, then each output's rare-token
    subtree, then the internal nodes. `log_priors` holds each node's log branch probabilities.
    """

    places: np.ndarray
    log_priors: np.ndarray
    first_cells: np.ndarray

    def leaves(
        self, ranks: np.ndarray, outputs: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf id of each token."""
        buckets = hashes.view(np.int64) % np.diff(self.first_cells)[outputs]
        return np.where(
            ranks < self.first_cells[0], ranks, self.first_cells[outputs] + buckets
        )

    def choices(
        self, outputs: np.ndarray, leaves: np.ndarray
    ) -> Iterator[BranchChoices]:
        """Yield the branch choices on the paths between `outputs` and `leaves`, one level at a time."""
        n_frequent = self.first_cells[0]
        width = self.log_priors.shape[1]
        node_offset = len(self.places) - len(self.log_priors)
        parent_slots = self.places.take(
            np.where(leaves < n_frequent, leaves, n_frequent + outputs)
        )
        token_idx = np.arange(len(leaves))
        while len(active_idx := np.flatnonzero(parent_slots != _ROOT)):
            token_idx, (nodes, branches) = token_idx.take(active_idx), fast_divmod(
                parent_slots.take(active_idx), width
            )
            yield BranchChoices(
                token_idx, nodes, self.log_priors.take(nodes, axis=0), branches
            )
            parent_slots = self.places[node_offset:].take(nodes)
        yield from self._digits(outputs, leaves)

    def _digits(
        self, outputs: np.ndarray, leaves: np.ndarray
    ) -> Iterator[BranchChoices]:
        """Yield the branch choices for rare tokens, with a uniform prior over each output's buckets."""
        width = self.log_priors.shape[1]
        token_idx = np.flatnonzero(leaves >= self.first_cells[0])
        stride = 1
        offsets = self.first_cells[outputs[token_idx]]
        sizes = np.diff(self.first_cells)[outputs[token_idx]]
        rare_tokens = np.stack([token_idx, offsets, sizes, leaves[token_idx] - offsets])
        while (
            rare_tokens := rare_tokens.compress(rare_tokens[2] > stride, axis=1)
        ).size:
            token_idx, offsets, sizes, buckets = rare_tokens
            starts = buckets // (stride * width) * (stride * width)
            # Only the last node of a level can have branches with unequal bucket counts.
            is_last = sizes - starts < stride * width
            remaining_buckets = (sizes - starts)[is_last, None] - stride * np.arange(
                width
            )
            log_priors = np.zeros((len(token_idx), width), np.float32)
            log_priors[is_last] = _log_normalize(remaining_buckets.clip(0, stride))
            nodes = -((offsets + starts) * 64 + stride.bit_length())
            yield BranchChoices(
                token_idx, nodes, log_priors, (buckets - starts) // stride
            )
            stride *= width


def build_word_tree(vocabulary: Vocabulary, width: int) -> WordTree:
    """Build the tree for all tokens counted in `vocabulary`, with branching factor `width`."""
    n_frequent = len(vocabulary.frequent)
    n_outputs = len(vocabulary.masses)
    outputs = vocabulary.outputs(vocabulary.frequent, np.arange(n_frequent))
    masses = vocabulary.counts + SMOOTHING
    masses = np.r_[masses, vocabulary.masses - np.bincount(outputs, masses, n_outputs)]
    bucket_counts = np.maximum(
        vocabulary.sizes - np.bincount(outputs, minlength=n_outputs), 1
    )
    outputs = np.r_[outputs, np.arange(n_outputs)]

    parent_slots, nodes = [_ROOT] * len(masses), []
    for output in range(vocabulary.own_outputs, n_outputs):
        members = np.flatnonzero(outputs == output)
        heap = sorted(zip(masses[members].tolist(), members.tolist()))
        while len(heap) > 1:
            # Only the first (deepest) node can have unused branches.
            branch_masses = np.zeros(width)
            for branch in range(2 + (len(heap) - 2) % (width - 1)):
                branch_masses[branch], child = heapq.heappop(heap)
                parent_slots[child] = len(nodes) * width + branch
            heapq.heappush(heap, (float(branch_masses.sum()), len(parent_slots)))
            parent_slots.append(_ROOT)
            nodes.append(branch_masses)
    log_priors = _log_normalize(np.reshape(nodes, (-1, width)))
    return WordTree(
        np.array(parent_slots), log_priors, n_frequent + sizes_to_offsets(bucket_counts)
    )


def _log_normalize(masses: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(masses / masses.sum(axis=1, keepdims=True), dtype=np.float32)
