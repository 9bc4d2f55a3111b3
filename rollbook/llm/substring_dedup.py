"""Exact substring deduplication: remove every long byte sequence that is repeated in a corpus.

Documents are added to a `SuffixIndex` in batches, which reports the sampled suffixes that share a
prefix. Only the bytes around those candidates are then shuffled to find the extent of each match.
Hashes are used only for partitioning: a window is removed only after an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    concat_bytes,
    list_sizes,
    sizes_to_offsets,
    sizes_to_parent_indices,
)
from rollbook.llm.columns import coalesce_empty_string
from rollbook.llm.sampled_suffixes import (
    RUN_SCHEMA,
    TEXT_KEY,
    SamplingConfig,
    extract_byte_slices,
    find_distinct_and_duplicates,
    merge_ranges,
    build_run_batch,
)
from rollbook.llm.suffix_index import SuffixIndex
from rollbook.operators.grouping import union_by_name
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import estimate_sort_partitions, get_parallelism

_HEAD_BYTES = 32
_FRAGMENT_SCHEMA = f"{RUN_SCHEMA}, context binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: bigint, size: bigint>>, kept binary"
)


def remove_duplicate_substrings(
    docs_df: DataFrame, min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Remove from each `text` all bytes covered by a duplicated substring of length `min_bytes`.

    Texts are read as UTF-8. Every occurrence is removed, including the first one, repeats within a
    text and overlapping repeats. Substrings never cross text boundaries. For each input row, the
    result has its integer `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans` and the
    `kept` bytes, which may start or end mid-character. The result does not depend on `batches`.

    Null texts are treated as empty, and long texts are never truncated. Null and duplicate ids are
    passed through, and the entire text of a duplicate row counts as repeated. Other columns are
    ignored. Empty input produces empty output.
    """
    batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    batch_dfs = (docs_df.filter(batch_id == i) for i in range(batches))
    return remove_matches(
        docs_df, find_matches(batch_dfs, _buckets(docs_df), min_bytes), min_bytes
    )


def find_matches(
    batches: Iterable[DataFrame], num_buckets: int, min_bytes: int = 200
) -> DataFrame:
    """Incrementally index one or more `batches` of documents and return candidate duplicate runs."""
    with SuffixIndex(SparkSession.active(), _sampling(min_bytes), num_buckets) as index:
        return union_by_name([index.add(_prepare_texts(batch)) for batch in batches])


def remove_matches(
    docs_df: DataFrame, matches_df: DataFrame, min_bytes: int = 200
) -> DataFrame:
    """Verify the candidates in `matches_df` and remove the confirmed duplicates.

    The matches must come from indexing all of `docs_df`. See `remove_duplicate_substrings` for the
    output columns.
    """
    sampling = _sampling(min_bytes)
    texts_df = _prepare_texts(docs_df)
    duplicates_df = _find_duplicate_windows(
        _build_fragments(texts_df, matches_df, sampling), sampling
    )
    runs_df = duplicates_df.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("runs")
    )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_runs(batch, sampling) for batch in batches)

    # This join reuses the shuffle of the texts from the join that fetched the contexts.
    return lookup_join(texts_df, runs_df, TEXT_KEY, "left").mapInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def _sampling(min_bytes: int) -> SamplingConfig:
    return SamplingConfig(min_bytes, min(_HEAD_BYTES, min_bytes // 2))


def _buckets(docs_df: DataFrame) -> int:
    return max(get_parallelism(docs_df), estimate_sort_partitions(docs_df) // 4)


def _prepare_texts(docs_df: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("bigint")
    data = coalesce_empty_string("text").cast("binary")
    key_cols = (
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(data).alias("digest"),
    )
    return docs_df.select(*key_cols, doc_id.alias("doc_id"), data.alias("data"))


def _build_fragments(
    texts_df: DataFrame, matches_df: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Return one fragment per matched run, with its context bytes unless it is already confirmed."""

    def fetch_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _flatten_bytes(batch["data"])
            parent_idx, runs = (
                sizes_to_parent_indices(list_sizes(batch["runs"])),
                batch["runs"].flatten(),
            )
            starts, windows = (
                runs.field(name).to_numpy() for name in ("start", "windows")
            )
            run_batch = build_run_batch(
                batch, parent_idx, starts, windows, runs.field("lead")
            )
            is_pending = run_batch["lead"].is_valid().to_numpy(zero_copy_only=False)
            contexts = sampling.contexts(
                data, (offsets[parent_idx] + starts)[is_pending], windows[is_pending]
            )
            yield run_batch.filter(is_pending).append_column("context", contexts)
            yield _to_confirmed_fragments(run_batch.filter(~is_pending))

    runs = F.collect_set(F.struct("start", "windows", "lead")).alias("runs")
    return lookup_join(
        texts_df, matches_df.groupBy(*TEXT_KEY).agg(runs), TEXT_KEY
    ).mapInArrow(fetch_contexts, _FRAGMENT_SCHEMA)


def _find_duplicate_windows(
    fragments_df: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Return the runs of windows in `fragments_df` that occur more than once.

    Fragments are sorted by a hash of the bytes common to all their windows and compared one Arrow
    batch at a time. A group at a batch boundary may continue in another batch, so it is compared
    again in narrower slices. These share more bytes, so even a very large group gets split up.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_pending = batch["context"].is_valid()
            yield batch.filter(pc.invert(is_pending)).drop_columns("core")
            if is_pending.true_count:
                yield from _compare_fragments(batch.filter(is_pending), sampling)

    # These columns define a total order, so a retried task produces the same batch boundaries.
    sort_cols = ["core", "variant", *TEXT_KEY, "start", "windows"]
    for width in sorted({sampling.leads, isqrt(sampling.leads), 1}, reverse=True):
        split_df = _split_fragments(fragments_df, sampling, width).withColumn(
            "variant", F.xxhash64("context")
        )
        sorted_df = split_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        fragments_df = sorted_df.drop("variant").mapInArrow(
            compare_batches, _FRAGMENT_SCHEMA
        )

    # At most two windows per batch are still pending.
    null_salt = F.when(F.isnull("context"), F.xxhash64(*TEXT_KEY))
    copy_count = F.count("*").over(Window.partitionBy("context", null_salt))
    return fragments_df.withColumn("copies", copy_count).filter(
        "context IS NULL OR copies > 1"
    )


def _split_fragments(
    fragments_df: DataFrame, sampling: SamplingConfig, width: int
) -> DataFrame:
    """Split fragments wherever the lead of their windows crosses a multiple of `width`.

    Identical windows have the same lead, so their slices share the bytes hashed into `core`.
    """
    min_lead_expr = f"explode_outer(sequence((lead - windows + 1) DIV {width} * {width}, lead, {width}))"
    core_expr = f"substring(context, lead - lowest + 1, {sampling.window - width + 1})"
    return (
        fragments_df.withColumn("lowest", F.expr(min_lead_expr))
        .withColumn("skipped", F.expr(f"greatest(lead - lowest - {width - 1}, 0)"))
        .withColumn("taken", F.expr("least(lead - lowest + 1, windows) - skipped"))
        .selectExpr(
            *TEXT_KEY,
            "start + skipped AS start",
            "taken AS windows",
            "lead - skipped AS lead",
            f"substring(context, skipped + 1, taken + {sampling.window - 1}) AS context",
            f"if(context IS NULL, xxhash64(id, digest, start), xxhash64(lowest, {core_expr})) AS core",
        )
    )


def _compare_fragments(
    fragments: pa.RecordBatch, sampling: SamplingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a batch's duplicate windows and the distinct fragments of its first and last groups."""
    distinct_idx, is_duplicate = find_distinct_and_duplicates(fragments["context"])
    yield _to_confirmed_fragments(fragments.filter(is_duplicate))

    fragments = fragments.take(distinct_idx)
    core_hashes = fragments["core"].to_numpy()
    yield fragments.filter(
        (core_hashes == core_hashes[0]) | (core_hashes == core_hashes[-1])
    ).drop_columns("core")

    candidates = fragments.filter(find_distinct_and_duplicates(fragments["core"])[1])
    if not len(candidates):
        return
    data, offsets = _flatten_bytes(candidates["context"])
    starts, windows, leads = (
        candidates[name].to_numpy() for name in ("start", "windows", "lead")
    )
    is_duplicate_start = np.zeros(len(data), bool)
    for lead in range(sampling.leads):
        positions = (offsets[:-1] + leads - lead)[
            (leads >= lead) & (leads - windows < lead)
        ]
        is_duplicate_start[positions] = find_distinct_and_duplicates(
            extract_byte_slices(data, positions, sampling.window)
        )[1]
    positions = np.flatnonzero(is_duplicate_start)
    positions, sizes = merge_ranges(positions, positions + 1)
    parent_idx = np.searchsorted(offsets, positions, "right") - 1
    yield _to_confirmed_fragments(
        build_run_batch(
            candidates,
            parent_idx,
            starts[parent_idx] + positions - offsets[parent_idx],
            sizes,
        )
    )


def _to_confirmed_fragments(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Convert `runs` to fragments whose null lead and context mark all windows as duplicates."""
    run_cols = {name: runs[name] for name in (*TEXT_KEY, "start", "windows")}
    null_cols = {
        "lead": pa.nulls(len(runs), pa.int64()),
        "context": pa.nulls(len(runs), pa.binary()),
    }
    return pa.record_batch(run_cols | null_cols)


def _remove_runs(texts: pa.RecordBatch, sampling: SamplingConfig) -> pa.RecordBatch:
    """Remove each text's sorted `runs` of duplicate windows and return a `_RESULT_SCHEMA` batch."""
    data, offsets = _flatten_bytes(texts["data"])
    parent_idx = sizes_to_parent_indices(list_sizes(texts["runs"]))
    runs = texts["runs"].flatten()
    # Leave a gap after each text so that spans from adjacent texts cannot merge.
    padded_offsets = offsets + np.arange(len(offsets))
    starts = padded_offsets[parent_idx] + runs.field("start").to_numpy()
    stops = starts + runs.field("windows").to_numpy() + sampling.window - 1
    starts, sizes = merge_ranges(starts, stops)
    parent_idx = np.searchsorted(padded_offsets, starts, "right") - 1

    keep_mask = np.ones(len(data), bool)
    for start, size in zip(starts - parent_idx, sizes):
        keep_mask[start : start + size] = False
    span_offsets = sizes_to_offsets(np.bincount(parent_idx, minlength=len(texts)))
    cumulative_removed = sizes_to_offsets(sizes)[span_offsets]
    buffers = [
        None,
        pa.py_buffer(offsets - cumulative_removed),
        pa.py_buffer(data[keep_mask]),
    ]
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[parent_idx], sizes], ["start", "size"]
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
                pa.binary()
            ),
        }
    )


def _flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and the offset of each value."""
    sizes = pc.binary_length(values).to_numpy()
    return np.frombuffer(concat_bytes(values), np.uint8), sizes_to_offsets(sizes)
