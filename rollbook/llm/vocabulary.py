"""Exact corpus token counts and the size-bounded vocabulary that tasks hold in memory."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    limit_arrow_batch_size,
    concat_bytes,
    split_words,
    hash_texts,
)
from rollbook.storage.scratch import materialize

# Additive smoothing applied to every count, so unseen tokens have nonzero probability.
SMOOTHING = 0.5

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_NUM_SUFFIXES = 1 << 16
_MAX_FREQUENT_TOKEN_LENGTH = 64


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded tokens: `codes` index into `distinct`, and `sizes` counts tokens per text."""

    distinct: pa.Array
    codes: np.ndarray
    sizes: np.ndarray


def tokenize(texts: pa.Array) -> TokenizedBatch:
    """Split each text into ASCII-lowercased words and append an end-of-text token."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    distinct = pa.concat_arrays(
        [encoded.dictionary, pa.array([_END_TOKEN], words.type)]
    )
    codes = np.insert(
        encoded.indices.to_numpy(), np.cumsum(word_counts), len(encoded.dictionary)
    )
    return TokenizedBatch(distinct, codes, word_counts + 1)


def count_tokens(docs_df: DataFrame) -> DataFrame:
    """Return each distinct `token` in the `text` column with its two-byte `ending` and `count`."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = tokenize(batch["text"])
            counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
            suffixes = _encode_suffixes(tokens.distinct)
            yield pa.record_batch(
                {"token": tokens.distinct, "ending": suffixes, "count": counts}
            )

    limit_arrow_batch_size(docs_df.sparkSession)
    partial_counts_df = docs_df.select("text").mapInArrow(
        count_per_batch, "token string, ending int, count bigint"
    )
    counts_df = partial_counts_df.groupBy("token", "ending").agg(
        F.sum("count").alias("count")
    )
    return materialize(counts_df, "token-counts")


@dataclass(frozen=True)
class Vocabulary:
    """The `frequent` tokens by descending count, and a mapping from any token to a model output.

    The first `own_outputs` tokens each have a dedicated output. All other tokens, seen or unseen,
    share the remaining outputs by suffix, which is a proxy for language, part of speech and
    punctuation. `masses` holds each output's smoothed count, including one unseen token per shared
    output, and `sizes` holds its number of distinct seen tokens.
    """

    frequent: pa.Array
    counts: np.ndarray
    own_outputs: int
    output_by_ending: np.ndarray
    masses: np.ndarray
    sizes: np.ndarray

    def ranks(self, tokens: pa.Array, hashes: np.ndarray | None = None) -> np.ndarray:
        """Return each token's index in `frequent`, or `len(frequent)` for rare tokens."""
        hashes = hash_texts(tokens) if hashes is None else hashes
        known_hashes, ranks = self._by_hash
        # Search in ascending order for better CPU cache locality.
        sort_idx = np.argsort(hashes)
        positions = np.searchsorted(known_hashes, hashes[sort_idx])
        is_hash_match = known_hashes[positions] == hashes[sort_idx]
        candidate_idx = sort_idx[is_hash_match]
        ranks = ranks[positions[is_hash_match]]
        is_equal = pc.equal(tokens.take(candidate_idx), self.frequent.take(ranks))
        token_ranks = np.full(len(tokens), len(self.frequent))
        token_ranks[candidate_idx] = pc.if_else(is_equal, ranks, len(self.frequent))
        return token_ranks

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of the frequent tokens, ending in a max-value sentinel, and their ranks."""
        hashes = hash_texts(self.frequent)
        ranks = np.argsort(hashes)
        return np.append(hashes[ranks], ~np.uint64(0)), ranks

    def outputs(self, tokens: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return the model output index for each token."""
        return np.where(
            ranks < self.own_outputs,
            ranks,
            self.output_by_ending[_encode_suffixes(tokens)],
        )


def build_vocabulary(
    counts_df: DataFrame, n_outputs: int, max_frequent: int
) -> Vocabulary:
    """Build a vocabulary, collecting at most `max_frequent` short tokens and one total per suffix."""
    frequent = _select_frequent_tokens(counts_df, max_frequent).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    dedicated = frequent.slice(0, n_outputs // 2)
    dedicated_masses = dedicated["count"].to_numpy() + SMOOTHING

    mass = F.sum(F.col("count") + SMOOTHING).alias("mass")
    totals = counts_df.groupBy("ending").agg(mass, F.count("*").alias("size")).toArrow()
    suffix_masses = np.zeros(_NUM_SUFFIXES)
    suffix_sizes = np.zeros(_NUM_SUFFIXES)
    suffix_masses[totals["ending"].to_numpy()] = totals["mass"].to_numpy()
    np.subtract.at(suffix_masses, dedicated["ending"].to_numpy(), dedicated_masses)
    suffix_sizes[totals["ending"].to_numpy()] = totals["size"].to_numpy()
    np.subtract.at(suffix_sizes, dedicated["ending"].to_numpy(), 1)

    # Assign suffixes round-robin by descending mass so that common ones get different outputs.
    n_shared = n_outputs - len(dedicated)
    assignments = np.argsort(np.argsort(-suffix_masses, kind="stable")) % n_shared
    shared_masses = np.bincount(assignments, suffix_masses, n_shared) + SMOOTHING
    return Vocabulary(
        frequent["token"].combine_chunks(),
        frequent["count"].to_numpy(),
        len(dedicated),
        len(dedicated) + assignments,
        np.r_[dedicated_masses, shared_masses],
        np.r_[
            np.ones(len(dedicated)), np.bincount(assignments, suffix_sizes, n_shared)
        ].astype(np.int64),
    )


def _select_frequent_tokens(counts_df: DataFrame, limit: int) -> DataFrame:
    """Select short tokens in the highest log-count buckets that fit in `limit`, without a global sort."""
    count_bucket = F.floor(4 * F.log2("count"))
    short_tokens_df = counts_df.filter(
        F.octet_length("token") <= _MAX_FREQUENT_TOKEN_LENGTH
    )
    remaining = limit
    for bucket, size in sorted(
        short_tokens_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        remaining -= size
        if remaining < 0:
            return short_tokens_df.filter(count_bucket > bucket)
    return short_tokens_df


def _encode_suffixes(tokens: pa.Array) -> np.ndarray:
    """Encode the last two bytes of each token as an integer."""
    padded = pc.binary_join_element_wise(b"  ", tokens.cast(pa.binary()), b"")
    data = np.frombuffer(concat_bytes(padded), np.uint8)
    ends = np.cumsum(pc.binary_length(padded).to_numpy())
    return data[ends - 2].astype(np.int32) << 8 | data[ends - 1]
