"""Detect and remove a host's boilerplate: the template text shared by its distinct pages.

The token streams of a shard's pages are concatenated, and a suffix array finds the *windows*
(fixed-length token n-grams) that occur on multiple pages. The shards of a large host also exchange
a sample of short fingerprints to find candidate windows shared across shards. Counts are aggregated
per host for those windows only, and the result does not depend on how pages are partitioned.

Only *witnesses* are counted: distinct pages with at least one mostly unique content block.
Otherwise, near-duplicates of a page would cause its article to be classified as boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.batches import (
    list_sizes,
    sizes_to_offsets,
    sizes_to_parent_indices,
    split_words,
    hash_texts,
)
from rollbook.llm.html_blocks import ARTICLE, FURNITURE, unpack_pages
from rollbook.llm.suffix_array import find_repeated_substrings

# The fraction of a block, a slot or a host's pages that counts as a majority.
MAJORITY_THRESHOLD = 0.75

# Shards and buckets exchange whole arrays, which are far more compact than one row per entry.
FINGERPRINT_SCHEMA = "bucket bigint, prints binary"
BUCKET_MESSAGE_SCHEMA = "bucket bigint, keys array<bigint>, amounts array<bigint>"
SHARD_MESSAGE_SCHEMA = "shard bigint, keys array<bigint>, amounts array<bigint>"

# Two articles may quote the same source, so overriding article markup requires a third page.
_MIN_PAGES_TO_OVERRIDE_MARKUP = 3
# Keys for non-window counts. The slot constants are offsets added to the slot's 32-bit hash.
_WITNESSES = -1
_SLOT_PAGES = 0
_SLOT_SURPLUS = 1 << 32
_FINGERPRINT_MASK = (1 << 26) - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShardText:
    """The blocks of a shard's parsed pages and the windows over their slot and word tokens."""

    def __init__(self, shard: pa.Table, repeat_tokens: int) -> None:
        self._repeat_tokens = repeat_tokens
        self._shards = shard["shards"][0].as_py()
        # Deduplicate rows with identical HTML into variants. Variants with equal content are one page.
        self._variants, first_rows, self._variant_of_row = np.unique(
            shard["variant"].to_numpy(), return_index=True, return_inverse=True
        )
        self._parsed = unpack_pages(shard["blocks"].take(first_rows))
        blocks = self._parsed.flatten()
        self._owners = sizes_to_parent_indices(list_sizes(self._parsed))
        self._words, self._sizes = split_words(blocks.field("text"))
        self._zones, self._slots = (
            blocks.field(name).to_numpy() for name in ("zone", "slot")
        )
        is_content = self._zones != FURNITURE
        content_offsets = sizes_to_offsets(
            np.bincount(self._owners[is_content], minlength=len(first_rows))
        )
        contents = pa.ListArray.from_arrays(
            content_offsets, blocks.field("text").filter(is_content)
        )
        self._pages = hash_texts(pc.binary_join(contents, "\n")).view(np.int64)

        # End each page with a unique sentinel token so that no repeat spans two pages.
        is_last_block = np.diff(self._owners, append=-1) != 0
        token_counts = 1 + self._sizes + is_last_block
        token_offsets = sizes_to_offsets(token_counts)
        slot_positions = token_offsets[:-1]
        page_ends = token_offsets[1:][is_last_block] - 1
        self._token_owners = np.repeat(self._owners, token_counts)
        self._is_word = np.ones(token_offsets[-1], bool)
        self._is_word[np.r_[slot_positions, page_ends]] = False
        encoded_words = self._words.dictionary_encode()
        unique_slots, slot_codes = np.unique(self._slots, return_inverse=True)
        self._stream = np.empty(token_offsets[-1], np.int32)
        self._stream[self._is_word] = encoded_words.indices.to_numpy()
        self._stream[slot_positions] = len(encoded_words.dictionary) + slot_codes
        self._stream[page_ends] = -1 - np.arange(len(page_ends))

        hash_by_code = np.r_[
            hash_texts(encoded_words.dictionary), unique_slots.view(np.uint64)
        ]
        self._tokens = hash_by_code[np.maximum(self._stream, 0)]
        self._hashes = self._run_hashes(repeat_tokens)
        self._starts_window = self._fill_window(self._stream >= 0)

    def fingerprints(self) -> pa.Table:
        """Return distinct window fingerprints as `FINGERPRINT_SCHEMA`, using one bucket per shard."""
        fingerprints = np.sort(self._prints()[self._starts_window])
        fingerprints = fingerprints[np.diff(fingerprints, prepend=-1) > 0]
        starts = np.flatnonzero(np.diff(fingerprints >> 32, prepend=-1))
        packed = [
            _delta_encode(chunk)
            for chunk in np.split(fingerprints & _FINGERPRINT_MASK, starts)[1:]
        ]
        return pa.table(
            {
                "bucket": fingerprints[starts] >> 32,
                "prints": pa.array(packed, pa.binary()),
            }
        )

    def sightings(self, shared_fingerprints: pa.Table) -> pa.Table:
        """Return candidate windows with up to two pages each, and page variants in negative buckets.

        A candidate occurs on multiple pages in this shard or matches `shared_fingerprints`.
        """
        pages = self._pages[self._token_owners]
        starts, group_ids = find_repeated_substrings(self._stream, self._repeat_tokens)
        first_starts = starts[np.diff(group_ids, prepend=-1) != 0][group_ids]
        on_other_page = pages[starts] != pages[first_starts]
        is_candidate = np.zeros(len(pages), bool)
        if len(shared_fingerprints):
            is_candidate = (
                _lookup_amounts(shared_fingerprints, self._prints()) > 0
            ) & self._starts_window
        is_candidate[starts[on_other_page]] = is_candidate[
            first_starts[on_other_page]
        ] = True

        occurrences = pa.table(
            {"key": self._hashes[is_candidate], "page": pages[is_candidate]}
        )
        page_ranges = occurrences.group_by("key", use_threads=False).aggregate(
            [("page", "min"), ("page", "max")]
        )
        keys, min_pages, max_pages = (
            page_ranges[name].to_numpy() for name in ("key", "page_min", "page_max")
        )
        is_multi_page = min_pages != max_pages
        windows = np.r_[keys, keys[is_multi_page]]
        buckets = np.r_[windows % self._shards, ~(self._pages % self._shards)]
        amounts = np.r_[min_pages, max_pages[is_multi_page], self._variants]
        return _build_messages("bucket", buckets, np.r_[windows, self._pages], amounts)

    def tallies(self, flagged_keys: pa.Table) -> pa.Table:
        """Return partial counts of shared windows and slots over this shard's witness pages.

        `flagged_keys` identifies the multi-page windows and the canonical variant of each page.
        A slot's surplus is positive if its fraction of shared words exceeds `MAJORITY_THRESHOLD`.
        """
        is_shared = (
            _lookup_amounts(flagged_keys, self._hashes) > 0
        ) & self._starts_window
        shared_counts = self._count_by_block(self._around_words(is_shared))
        is_mostly_unique = self._sizes - shared_counts >= np.maximum(
            self._repeat_tokens, self._sizes / 2
        )
        weights = np.zeros(len(self._variants), np.int64)
        weights[self._owners[is_mostly_unique & (self._zones != FURNITURE)]] = 1
        weights *= _lookup_amounts(flagged_keys, self._variants)

        keys = np.r_[self._hashes[is_shared], self._slots + _SLOT_PAGES]
        pairs = pa.table(
            {"key": keys, "on": np.r_[self._token_owners[is_shared], self._owners]}
        )
        pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
        surplus = weights[self._owners] * (
            100 * shared_counts - round(100 * MAJORITY_THRESHOLD) * self._sizes
        )
        columns = {
            "key": np.r_[
                pairs["key"].to_numpy(), self._slots + _SLOT_SURPLUS, _WITNESSES
            ],
            "amount": np.r_[weights[pairs["on"].to_numpy()], surplus, weights.sum()],
        }
        sums = (
            pa.table(columns)
            .group_by("key", use_threads=False)
            .aggregate([("amount", "sum")])
        )
        keys, amounts = (sums[name].to_numpy() for name in ("key", "amount_sum"))
        return _build_messages("bucket", keys % self._shards, keys, amounts)

    def without_template(self, totals: pa.Table) -> tuple[pa.ListArray, np.ndarray]:
        """Return each row's cleaned blocks and removed character count, given the host's `totals`.

        Template blocks keep only unique spans at least one window long. Other blocks lose the
        spans that occur on a majority of witness pages.
        """
        sizes = self._sizes
        majority_count = (
            MAJORITY_THRESHOLD * _lookup_amounts(totals, np.array([_WITNESSES]))[0]
        )
        pages_per_window = _lookup_amounts(totals, self._hashes) * self._starts_window
        pages_per_word = self._around_words(pages_per_window)
        min_pages = np.where(self._zones == ARTICLE, _MIN_PAGES_TO_OVERRIDE_MARKUP, 2)
        is_common_slot = (
            _lookup_amounts(totals, self._slots + _SLOT_PAGES) >= majority_count
        )
        is_template_slot = is_common_slot & (
            _lookup_amounts(totals, self._slots + _SLOT_SURPLUS) > 0
        )
        majority_pages = np.maximum(min_pages, majority_count)
        required_pages = np.repeat(
            np.where(is_template_slot, min_pages, majority_pages), sizes
        )
        is_template = (
            self._count_by_block(pages_per_word >= required_pages)
            >= MAJORITY_THRESHOLD * sizes
        )

        is_unique = self._is_word.copy()
        is_unique[self._is_word] = pages_per_word <= 1
        in_unique_span = self._around_words(self._fill_window(is_unique))
        # Ignore windows that cross blocks, which would strip a common first word from an article.
        in_block_pages = self._around_words(
            pages_per_window * self._fill_window(self._is_word)
        )
        is_below_majority = in_block_pages < np.repeat(majority_pages, sizes)
        return self._keeping(
            np.where(np.repeat(is_template, sizes), in_unique_span, is_below_majority)
        )

    def _keeping(self, word_mask: np.ndarray) -> tuple[pa.ListArray, np.ndarray]:
        blocks = self._parsed.flatten()
        block_offsets = sizes_to_offsets(list_sizes(self._parsed))
        word_offsets = sizes_to_offsets(self._count_by_block(word_mask))
        words = self._words.filter(word_mask)
        texts = pc.binary_join(pa.ListArray.from_arrays(word_offsets, words), " ")
        removed_chars = pc.subtract(
            pc.utf8_length(blocks.field("text")), pc.utf8_length(texts)
        ).to_numpy()
        cleaned_blocks = pa.StructArray.from_arrays(
            [texts, *blocks.flatten()[1:]], fields=list(blocks.type)
        )
        by_variant = pa.ListArray.from_arrays(block_offsets, cleaned_blocks), np.diff(
            sizes_to_offsets(removed_chars)[block_offsets]
        )
        return tuple(values.take(self._variant_of_row) for values in by_variant)

    def _prints(self) -> np.ndarray:
        """Return each window's minimizer (lowest shorter n-gram hash), often shared by neighbours.

        The upper 32 bits hold the bucket, and the lower 32 hold the masked low bits of the hash.
        """
        ngram_size = self._repeat_tokens - self._repeat_tokens // 4
        ngram_hashes = self._run_hashes(ngram_size)
        min_hashes = ngram_hashes.copy()
        for shift in range(1, self._repeat_tokens - ngram_size + 1):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        return (min_hashes >> 32) % self._shards << 32 | min_hashes & _FINGERPRINT_MASK

    def _run_hashes(self, ngram_size: int) -> np.ndarray:
        hashes = self._tokens.copy()
        for shift in range(1, ngram_size):
            hashes *= _HASH_MULTIPLIER
            hashes[:-shift] += self._tokens[shift:]
        return hashes.view(np.int64)

    def _fill_window(self, token_mask: np.ndarray) -> np.ndarray:
        """Return, per token, whether `token_mask` is true for the whole window starting there."""
        window_mask = token_mask.copy()
        for shift in range(1, self._repeat_tokens):
            window_mask[:-shift] &= token_mask[shift:]
        return window_mask

    def _around_words(self, window_values: np.ndarray) -> np.ndarray:
        """Return, per word, the maximum value over the windows that contain it."""
        rolling_max = window_values.copy()
        for shift in range(1, self._repeat_tokens):
            np.maximum(
                rolling_max[shift:], window_values[:-shift], out=rolling_max[shift:]
            )
        return rolling_max[self._is_word]

    def _count_by_block(self, word_mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_mask)[sizes_to_offsets(self._sizes)])


def seen_elsewhere(bucket: pa.Table) -> pa.Table:
    """Return each shard's fingerprints in this bucket that also occur in another shard."""
    per_shard = [_delta_decode(data) for data in bucket["prints"].to_pylist()]
    fingerprints = np.concatenate(per_shard) | bucket["bucket"][0].as_py() << 32
    shards = np.repeat(bucket["shard"].to_numpy(), [len(chunk) for chunk in per_shard])
    group_ids = _factorize(fingerprints)
    return _build_replies(shards, fingerprints, np.bincount(group_ids)[group_ids] > 1)


def marked(bucket: pa.Table) -> pa.Table:
    """Flag each shard's multi-page candidate windows or, in negative buckets, canonical variants.

    The canonical variant of a page is the one with the lowest value.
    """
    shards, keys, amounts = _unpack_messages(bucket)
    group_ids = _factorize(keys)
    if bucket["bucket"][0].as_py() < 0:
        order = np.lexsort((shards, amounts, group_ids))
        return _build_replies(
            shards[order], amounts[order], np.diff(group_ids[order], prepend=-1)
        )
    reference_pages = np.empty_like(amounts)
    reference_pages[group_ids] = amounts
    return _build_replies(
        shards,
        keys,
        np.bincount(group_ids, amounts != reference_pages[group_ids])[group_ids] > 0,
    )


def summed(bucket: pa.Table) -> pa.Table:
    """Sum the partial counts by key and return the host totals to each contributing shard."""
    shards, keys, amounts = _unpack_messages(bucket)
    group_ids = _factorize(keys)
    totals = np.zeros_like(amounts)
    np.add.at(totals, group_ids, amounts)
    return _build_replies(shards, keys, totals[group_ids])


def _build_replies(
    shards: np.ndarray, keys: np.ndarray, amounts: np.ndarray
) -> pa.Table:
    is_positive = amounts > 0
    return _build_messages(
        "shard",
        shards[is_positive],
        keys[is_positive],
        amounts[is_positive].astype(np.int64),
    )


def _build_messages(
    destination_col: str, destinations: np.ndarray, *keys_and_amounts: np.ndarray
) -> pa.Table:
    order = np.argsort(destinations, kind="stable")
    unique_destinations, sizes = np.unique(destinations, return_counts=True)
    lists = (
        pa.ListArray.from_arrays(sizes_to_offsets(sizes), values[order])
        for values in keys_and_amounts
    )
    return pa.table(
        [unique_destinations, *lists], names=[destination_col, "keys", "amounts"]
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, ...]:
    keys, amounts = (messages[name].combine_chunks() for name in ("keys", "amounts"))
    shards = np.repeat(messages["shard"].to_numpy(), list_sizes(keys))
    return shards, keys.flatten().to_numpy(), amounts.flatten().to_numpy()


def _lookup_amounts(replies: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Look up the amount for each key in `replies`, defaulting to 0."""
    _, reply_keys, amounts = _unpack_messages(replies)
    return np.r_[amounts, 0][
        pc.index_in(keys, pa.array(reply_keys)).fill_null(len(reply_keys)).to_numpy()
    ]


def _factorize(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    """Delta-encode the values and split the byte streams so the shuffle compresses the high bytes."""
    return (
        np.diff(sorted_values, prepend=0)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )


def _delta_decode(data: bytes) -> np.ndarray:
    deltas = np.frombuffer(data, np.uint8).reshape(4, -1).T.tobytes()
    return np.frombuffer(deltas, "<u4").cumsum(dtype=np.int64)
