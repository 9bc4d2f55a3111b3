"""Byte-level byte-pair encoding and decoding with the vocabulary of a `tokenizer.json` file."""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from rollbook.llm.batches import (
    limit_arrow_batch_size,
    apply_arrow_udf,
    list_sizes,
    sizes_to_offsets,
)

# Splits text into pieces that merges never cross: contractions, letters, numbers, symbols, whitespace.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_PROBE_SYMBOL = "\ufffd"
_ID_BYTES = 4
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32


@dataclass(frozen=True)
class BpeVocabulary:
    """The lookup tables of a BPE tokenizer. `spellings[id]` holds a token's bytes.

    `ranks[left][right]` is the merge rank of two ids, and `merged[rank]` is the resulting token id.
    The last entry of `ranks` is an empty sentinel. `unknown_letters` holds the letters and digits
    that are newer than the tokenizer's Unicode tables, which it pre-tokenizes as symbols.
    """

    spellings: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    special_ids: dict[str, int]
    unknown_letters: str

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece and return its token ids, in O(n log n) for n bytes.

        The symbols form a doubly linked list, and a heap holds the (rank, position) of mergeable
        pairs. Entries invalidated by a merge stay in the heap and are skipped when popped.
        """
        ranks, sentinel = self.ranks, len(self.spellings)
        # The sentinel follows the last symbol and, as index -1, also precedes the first.
        symbols = [*map(self.byte_ids.__getitem__, piece), sentinel]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))
        heap = [
            (rank, pos)
            for pos in range(len(piece) - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            removed_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[removed_pos]) != rank:
                continue
            symbols[pos] = token_id = self.merged[rank]
            symbols[removed_pos] = sentinel
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(token_id)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[token_id].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != sentinel]


class Encoder:
    """Encodes batches of texts using a bounded cache of token ids per piece."""

    def __init__(self, vocabulary: BpeVocabulary, match_special: bool) -> None:
        self._special_ids = vocabulary.special_ids if match_special else {}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")
        self._pieces = _PieceCache(vocabulary)
        self._as_signs = dict.fromkeys(
            map(ord, vocabulary.unknown_letters), _PROBE_SYMBOL
        )
        self._may_be_unknown = f"[{_PROBE_SYMBOL}{vocabulary.unknown_letters}]"

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        unsupported_mask = pc.match_substring_regex(
            texts, self._may_be_unknown
        ).to_pylist()
        packed = [
            b"".join(
                self._packed_parts(raw.decode(errors="replace"), may_have_unsupported)
            )
            for raw, may_have_unsupported in zip(raw_texts, unsupported_mask)
        ]
        sizes = np.fromiter(map(len, packed), np.int64) // _ID_BYTES
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.frombuffer(b"".join(packed), np.int32)
        )

    def _packed_parts(self, text: str, may_have_unsupported: bool) -> Iterator[bytes]:
        for index, part in enumerate(
            self._special.split(text) if self._special_ids else [text]
        ):
            if index % 2:
                yield array("i", [self._special_ids[part]]).tobytes()
            else:
                yield b"".join(
                    map(
                        self._pieces.__getitem__,
                        self._split(part, may_have_unsupported),
                    )
                )

    def _split(self, text: str, may_have_unsupported: bool) -> list[str]:
        if not may_have_unsupported:
            return _PRETOKENIZE_PATTERN.findall(text, concurrent=False)
        matches = _PRETOKENIZE_PATTERN.finditer(text.translate(self._as_signs))
        return [text[match.start() : match.end()] for match in matches]


def load_vocabulary(path: str | None = None) -> BpeVocabulary:
    """Read a local tokenizer file, by default `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`.

    Only plain byte-level BPE is accepted, since anything else would be encoded wrongly.
    """
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    config = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")

    token_to_id = config["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    token_bytes = [b""] * (max([*token_to_id.values(), *special_ids.values()]) + 1)
    for token, token_id in (token_to_id | special_ids).items():
        is_special = token in special_ids
        token_bytes[token_id] = (
            token.encode() if is_special else bytes(map(char_to_byte.get, token))
        )

    ranks = [{} for _ in range(len(token_bytes) + 1)]
    merged_ids = []
    for rank, pair in enumerate(config["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks[token_to_id[left]][token_to_id[right]] = rank
        merged_ids.append(token_to_id[left + right])
    byte_ids = [token_to_id[char] for char in char_to_byte]
    return BpeVocabulary(
        token_bytes, byte_ids, ranks, merged_ids, special_ids, _find_unsupported_chars()
    )


def encode(
    text: Column | str, vocabulary: BpeVocabulary, match_special: bool = True
) -> Column:
    """Encode the full `text` as token ids. Null or empty text yields an empty array.

    Special tokens map to their ids, or are encoded as ordinary text if `match_special` is false.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(vocabulary, match_special).encode, batches)

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(encode_batches, "array<int>")(text)


def decode(token_ids: Column | str, vocabulary: BpeVocabulary) -> Column:
    """Decode `token_ids` to text, including special tokens. A null array yields an empty string.

    Null and unknown ids are skipped, and an incomplete UTF-8 sequence becomes U+FFFD.
    """
    token_bytes = pa.array([*vocabulary.spellings, b""], pa.binary())
    unknown_id = len(token_bytes) - 1

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        parts = token_bytes.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_offsets(list_sizes(id_lists)), parts), b""
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.to_pylist()], pa.string()
        )

    return apply_arrow_udf(decode_batch, "string", token_ids)


class _PieceCache(dict):
    """A cache of packed token ids per piece. When full, it evicts the newer, likely rarer, half."""

    def __init__(self, vocabulary: BpeVocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._vocabulary.merge(piece.encode())).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a substitute from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


@cache
def _find_unsupported_chars() -> str:
    """Return the letters and digits known to `regex` but not to the Unicode tables of `tokenizers`.

    Such a character is not split from a preceding symbol. Only recently added ones need testing.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = (
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    )
    return "".join(
        char
        for char in recent_chars
        if len(pre_tokenizer.pre_tokenize_str(f"!{char}")) == 1
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(key) for token in config["added_tokens"] for key in token_options
        )
    )
