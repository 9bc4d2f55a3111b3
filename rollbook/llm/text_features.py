"""Surface-level text features that are independent of language and topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.batches import (
    concat_bytes,
    list_sizes,
    sizes_to_parent_indices,
    split_words,
)

_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "line_break_share": b"\n",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "bracket_share": b"()[]{}",
    "symbol_share": b"#$%&*+<=>@\\^_|~",
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "vocabulary_growth",
    "top_word_share",
    "repeated_triple_share",
    "repeated_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text, without truncation. Nulls are treated as empty."""
    texts = texts.fill_null("")
    features = {
        **_compute_byte_features(texts),
        **_compute_word_features(texts),
        **_compute_line_features(texts),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
        np.float32
    )


def _compute_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_lengths = pc.binary_length(texts).to_numpy()
    bins = np.repeat(np.arange(len(texts)) * 256, byte_lengths)
    bins += np.frombuffer(concat_bytes(texts), np.uint8)
    counts = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
    frequencies = counts / np.maximum(byte_lengths, 1)[:, None]
    features = {
        name: frequencies[:, list(byte_class)].sum(axis=1)
        for name, byte_class in _BYTE_CLASSES.items()
    }
    surprisal = -np.log2(frequencies, out=np.zeros_like(frequencies), where=counts > 0)
    return {**features, "byte_entropy": (frequencies * surprisal).sum(axis=1)}


def _compute_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words, word_counts = split_words(pc.ascii_lower(texts))
    text_idx = sizes_to_parent_indices(word_counts)
    lengths = pc.utf8_length(words).to_numpy()
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint32)
    n_distinct, max_frequency = _count_distinct_and_max_frequency(
        text_idx, codes, len(texts)
    )

    is_same_text = text_idx[2:] == text_idx[:-2]
    trigram_hashes = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(
        0x85EBCA77
    ) + codes[2:]
    n_distinct_trigrams, _ = _count_distinct_and_max_frequency(
        text_idx[2:][is_same_text], trigram_hashes[is_same_text], len(texts)
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) / np.maximum(word_counts, 1)

    return {
        "words": word_counts,
        "mean_word_length": average_over_words(lengths),
        "short_word_share": average_over_words((lengths >= 2) & (lengths <= 3)),
        "long_word_share": average_over_words(lengths >= 15),
        "vocabulary_growth": np.log1p(n_distinct) / np.log(word_counts + 2),
        "top_word_share": max_frequency / np.maximum(word_counts, 1),
        "repeated_triple_share": (np.maximum(word_counts - 2, 0) - n_distinct_trigrams)
        / (word_counts + 1),
    }


def _compute_line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_per_text.flatten())
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    text_idx = sizes_to_parent_indices(list_sizes(lines_per_text))[is_nonempty]
    codes = lines.dictionary_encode().indices.to_numpy()[is_nonempty]
    n_distinct, _ = _count_distinct_and_max_frequency(text_idx, codes, len(texts))
    line_counts = np.bincount(text_idx, minlength=len(texts))
    return {
        "repeated_line_share": (line_counts - n_distinct) / np.maximum(line_counts, 1)
    }


def _count_distinct_and_max_frequency(
    text_idx: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of distinct 32-bit `codes` and the count of the most frequent."""
    packed_keys, counts = np.unique(text_idx << 32 | codes, return_counts=True)
    max_frequency = np.zeros(n_texts, np.int64)
    np.maximum.at(max_frequency, packed_keys >> 32, counts)
    return np.bincount(packed_keys >> 32, minlength=n_texts), max_frequency
