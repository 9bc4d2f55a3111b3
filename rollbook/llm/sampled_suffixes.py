"""Build the sparse suffix array of a block of texts using minimizer sampling.

A *window* is a substring of the minimum length that counts as a repeat. Each window selects one
position, its *anchor* (minimizer), based only on its own bytes. The suffixes at the anchors of
equal windows therefore share a prefix, so indexing only those suffixes misses no repeat. Adjacent
windows usually share an anchor; together they form its *run*, and their bytes are its *context*.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.batches import concat_bytes, sizes_to_offsets

# Key columns that identify a text, even if its id is null or duplicated.
TEXT_KEY = ["id", "digest"]
# A run is `windows` consecutive windows beginning at byte `start` of a text. `lead` is the anchor's
# byte offset within the first window, and is null for windows already known to be duplicates.
RUN_SCHEMA = "id bigint, digest bigint, start bigint, windows bigint, lead bigint"

_BLOCK_WINDOWS = 1 << 22
# Anchors are selected in chunks small enough for the arrays to fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling parameters: the `window` size and the suffix sort prefix length `head`, in bytes."""

    window: int
    head: int

    def __post_init__(self) -> None:
        if not 0 < self.head < self.window <= _WINDOWS_PER_STEP:
            raise ValueError(
                f"0 < head < window <= {_WINDOWS_PER_STEP} does not hold for {self}"
            )

    @property
    def leads(self) -> int:
        """The number of candidate anchor positions: those whose head fits inside the window."""
        return self.window - self.head + 1

    def suffixes(self, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each block's distinct `head`s in ascending order, with the `run` if it is unique.

        Runs follow `RUN_SCHEMA`. Those that share a head are emitted separately, with a null head.
        Those that also share their context are merged, so a text of one repeated character does
        not produce a row per character.
        """
        data = np.frombuffer(concat_bytes(texts["data"]), np.uint8)
        text_offsets = sizes_to_offsets(pc.binary_length(texts["data"]).to_numpy())

        def build_runs(
            starts: np.ndarray, windows: np.ndarray, leads: np.ndarray | None
        ) -> pa.Array:
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            return build_run_batch(
                texts, text_indices, starts - text_offsets[text_indices], windows, leads
            ).to_struct_array()

        for block_start in range(0, len(data) - self.window + 1, _BLOCK_WINDOWS):
            block = data[block_start : block_start + _BLOCK_WINDOWS + self.window - 1]
            starts, windows, leads = self._runs(block, text_offsets - block_start)
            starts += block_start
            heads = extract_byte_slices(data, starts + leads, self.head)
            order = pc.sort_indices(heads).to_numpy()
            heads = heads.take(order)
            is_new_head = np.ones(len(order) + 1, bool)
            is_new_head[1:-1] = pc.not_equal(heads[1:], heads[:-1]).to_numpy(
                zero_copy_only=False
            )
            is_unique = is_new_head[:-1] & is_new_head[1:]
            unique_runs = pc.if_else(
                is_unique, build_runs(starts, windows, leads).take(order), None
            )
            yield pa.record_batch(
                {"head": heads.cast(pa.binary()), "run": unique_runs}
            ).filter(is_new_head[:-1])

            shared_indices = np.sort(order[~is_unique])
            starts, windows, leads = (
                starts[shared_indices],
                windows[shared_indices],
                leads[shared_indices],
            )
            distinct, is_duplicate = find_distinct_and_duplicates(
                self.contexts(data, starts, windows)
            )
            duplicate_ranges = merge_ranges(
                starts[is_duplicate], (starts + windows)[is_duplicate]
            )
            for runs in (
                build_runs(starts[distinct], windows[distinct], leads[distinct]),
                build_runs(*duplicate_ranges, None),
            ):
                yield pa.record_batch(
                    {"head": pa.nulls(len(runs), pa.binary()), "run": runs}
                )

    def contexts(
        self, data: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> pa.Array:
        """Return the bytes of `data` covered by each run, given its start and window count."""
        stops = starts + windows + self.window - 1
        slices = (data[start:stop].tobytes() for start, stop in zip(starts, stops))
        return pa.array(slices, pa.binary(), size=len(starts))

    def _runs(
        self, block: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each run's start, size and lead, excluding windows that cross a text boundary."""
        anchors = np.concatenate(list(self._anchors(block)))
        boundaries = text_offsets[(text_offsets > 0) & (text_offsets < len(block))]
        for start, size in zip(
            *merge_ranges(np.maximum(boundaries - self.window + 1, 0), boundaries)
        ):
            anchors[start : start + size] = -1
        starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        sizes = np.diff(starts, append=len(anchors))
        is_run = anchors[starts] >= 0
        return starts[is_run], sizes[is_run], (anchors[starts] - starts)[is_run]

    def _anchors(self, block: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each window's anchor: the leftmost position whose next few bytes hash lowest."""
        padded = np.concatenate([block, np.zeros(8, np.uint8)])
        prefixes = np.ndarray(len(block) - self.head + 1, "<u8", padded, strides=(1,))
        head_mask = np.uint64((1 << 8 * min(self.head, 8)) - 1)
        positions = np.arange(_WINDOWS_PER_STEP + self.leads - 1, dtype=np.uint64)
        for chunk_start in range(0, len(block) - self.window + 1, _WINDOWS_PER_STEP):
            min_hashes = (
                ~prefixes[chunk_start : chunk_start + len(positions)] & head_mask
            )
            min_hashes *= _GOLDEN_RATIO
            min_hashes &= ~_POSITION_MASK
            min_hashes |= positions[: len(min_hashes)]
            span = 1
            while step := min(span, self.leads - span):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                span += step
            yield (min_hashes & _POSITION_MASK).astype(np.int32) + chunk_start


def build_run_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    leads: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build `RUN_SCHEMA` rows, taking each run's text key from `batch` at `row_indices`."""
    lead = pa.nulls(len(row_indices), pa.int64()) if leads is None else leads
    key_columns = {name: batch[name].take(row_indices) for name in TEXT_KEY}
    return pa.record_batch(
        key_columns | {"start": starts, "windows": windows, "lead": lead}
    )


def extract_byte_slices(data: np.ndarray, starts: np.ndarray, length: int) -> pa.Array:
    """Extract `length` bytes of `data` at each offset in `starts`."""
    buffer = pa.py_buffer(sliding_window_view(data, length)[starts].reshape(-1))
    return pa.Array.from_buffers(pa.binary(length), len(starts), [None, buffer])


def find_distinct_and_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value and a mask of values that are not unique."""
    codes = values.dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    return first_indices, np.bincount(codes)[codes] > 1


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into (starts, sizes). `starts` must be ascending."""
    max_stops = np.maximum.accumulate(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_stops[:-1]
    return (
        starts[is_boundary[:-1]],
        max_stops[is_boundary[1:]] - starts[is_boundary[:-1]],
    )
