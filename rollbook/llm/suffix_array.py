"""Suffix array construction and repeated substring search over integer tokens."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied, which keeps long repeats cheap.
    """
    n_tokens = len(tokens)
    suffix_array = np.argsort(tokens)
    keys = tokens[suffix_array]
    tied_idx = np.arange(n_tokens)
    rank = np.zeros(n_tokens + 1, np.int64)
    prefix_length = 1
    while len(tied_idx):
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffix_array[tied_idx]] = 1 + np.maximum.accumulate(
            tied_idx * is_group_start
        )
        tied_idx = tied_idx[~(is_group_start & np.r_[is_group_start[1:], True])]
        starts = suffix_array[tied_idx]
        keys = (
            rank[starts] * (n_tokens + 1)
            + rank[np.minimum(starts + prefix_length, n_tokens)]
        )
        sort_idx = np.argsort(keys)
        suffix_array[tied_idx], keys = starts[sort_idx], keys[sort_idx]
        prefix_length *= 2
    return suffix_array


def find_repeated_substrings(
    tokens: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and group ids of all repeated substrings of `length` tokens.

    Identical substrings are adjacent in the suffix array and share a group id. The last token
    must be a unique sentinel.
    """
    suffix_array = build_suffix_array(tokens)
    match_idx = np.arange(1, len(suffix_array))
    for offset in range(length):
        match_idx = match_idx[
            tokens[suffix_array[match_idx] + offset]
            == tokens[suffix_array[match_idx - 1] + offset]
        ]
    matches_previous = np.zeros(len(suffix_array) + 1, bool)
    matches_previous[match_idx] = True
    is_repeated = matches_previous[:-1] | matches_previous[1:]
    return suffix_array[is_repeated], np.cumsum(~matches_previous[:-1][is_repeated]) - 1
