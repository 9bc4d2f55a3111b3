"""Detect near-duplicate documents by the Hamming distance of their SimHash fingerprints.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, one segment
differs in at most one bit. Replacing that bit with a wildcard makes the two segments equal, so an
equi-join on all single-wildcard variants finds every pair. For k = 4 the join keys have 20 or 21
bits, whereas five exact-match segments would have only 12 or 13.

Exact duplicates add no search cost, because only distinct fingerprints are compared. Fingerprints
that share a segment are grouped into buckets (cells) of bounded size, and each pair of buckets
yields a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    limit_arrow_batch_size,
    apply_arrow_udf,
    concat_bytes,
    sizes_to_offsets,
    sizes_to_parent_indices,
    split_words,
)
from rollbook.llm.rows import fetch_rows, row_key
from rollbook.operators.graphs import connected_components, label_components
from rollbook.operators.joins import lookup_join
from rollbook.storage.scratch import materialize

_HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes.

    ASCII letters are lower-cased, and repeated shingles count every time. A text shorter than
    `shingle_words` forms a single shingle, and long texts are never truncated. A null text or one
    without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, shingle_counts = _hash_shingles(pc.ascii_lower(texts), shingle_words)
        bin_offsets = sizes_to_parent_indices(shingle_counts) * 256
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        )
        bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
        return pa.array(
            np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)
        )

    return apply_arrow_udf(compute_fingerprints, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, the `fingerprint` of `text` and the `component_id` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the connected component formed by linking
    fingerprints at most `max_distance` bits apart. It is null only if all ids in the group are
    null. Null and empty texts are duplicates of each other. Duplicate rows are preserved, other
    columns are ignored, and empty input gives an empty result.
    """
    members = materialize(
        _with_components(docs, shingle_words, max_distance), "near-copies"
    )
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, ["component"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each group of `find_near_duplicate_groups`.

    Null ids sort last, and a row digest breaks ties between equal ids. All columns are preserved,
    regardless of their names, and empty input gives an empty result.
    """
    groups = _with_components(docs, shingle_words, max_distance).groupBy("component")
    return fetch_rows(docs, groups.agg(F.min("key").alias("key"))).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 1024
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values at most `max_distance` bits apart.

    The edges form the same connected components as the full set of such pairs.
    """
    masks = _build_segment_masks(max_distance // 2 + 1)
    buckets = materialize(
        _bucket_by_segment(fingerprints, masks, bucket_size), "simhash-cells"
    )

    # If two segments differ in one bit, one has a 0 there and the other a 1, so each side of the
    # join only needs to mask one bit value.
    a, b = (_variants(buckets, masks, bit).alias(side) for bit, side in enumerate("ab"))
    is_canonical_pair = F.expr("a.wildcard != 0 OR a.cell <= b.cell")
    distance = F.expr("bit_count(a.cell.least ^ b.cell.least)")
    may_match = ~F.expr("a.lone AND b.lone") | distance.between(1, max_distance)
    candidates = a.join(
        b, F.expr("a.signature = b.signature") & is_canonical_pair & may_match
    ).selectExpr("a.cell AS cell_a", "b.cell AS cell_b")
    for side in "ab":
        members = buckets.selectExpr(f"cell AS cell_{side}", f"members AS {side}")
        candidates = lookup_join(candidates, members, [f"cell_{side}"])
    return _verify_candidates(candidates.select("a", "b"), max_distance)


def _with_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component` (a representative fingerprint)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(row_key(docs).alias("key"), fingerprint), "fingerprints"
    )
    distinct = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    components = connected_components(find_near_duplicate_edges(distinct, max_distance))
    joined = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles in order, and the shingle count of each text."""
    words, n_words = split_words(texts)
    buffer = concat_bytes(words, b" ")
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)

    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first_word = np.arange(counts.sum()) + np.repeat(
        sizes_to_offsets(n_words - counts)[:-1], counts
    )
    starts = word_starts[first_word]
    ends = word_starts[first_word + np.repeat(widths, counts)] - 1
    spans = zip(starts.data, ends.data)
    hashes = (
        xxhash.xxh64_intdigest(buffer[start:end], _HASH_SEED) for start, end in spans
    )
    return np.fromiter(hashes, np.uint64, len(first_word)), counts


def _build_segment_masks(num_segments: int) -> list[list[int]]:
    """Return the single-bit masks of each segment as signed 64-bit integers."""
    bits = (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()
    boundaries = (64 * i // num_segments for i in range(num_segments + 1))
    return [bits[low:high] for low, high in pairwise(boundaries)]


def _bucket_by_segment(
    fingerprints: DataFrame, masks: list[list[int]], bucket_size: int
) -> DataFrame:
    """Group fingerprints by segment `value`, salted into lists of about `bucket_size` `members`."""
    keys = ["segment", "value"]
    values = F.array(*(F.col("fingerprint").bitwiseAND(sum(bits)) for bits in masks))
    segments = fingerprints.select("fingerprint", F.posexplode(values).alias(*keys))
    bucket_counts = segments.groupBy(*keys).agg(
        F.ceil(F.count("*") / bucket_size).alias("cells")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("cells"))
    return (
        lookup_join(segments, bucket_counts.filter("cells > 1"), keys, "left")
        .groupBy(*keys, salt)
        .agg(
            F.min("fingerprint").alias("least"),
            F.collect_list("fingerprint").alias("members"),
        )
        .select(F.struct("segment", "least").alias("cell"), "value", "members")
    )


def _variants(buckets: DataFrame, masks: list[list[int]], bit_value: int) -> DataFrame:
    """Build each bucket's exact `signature`, plus a wildcard one per bit equal to `bit_value`."""
    wildcards = F.array(*(F.lit([0, *bits]).cast("array<bigint>") for bits in masks))
    return (
        buckets.withColumn("lone", F.size("members") == 1)
        .withColumn("wildcard", F.explode(wildcards[F.col("cell.segment")]))
        .filter(f"value & wildcard = wildcard * {bit_value}")
        .selectExpr(
            "cell",
            "lone",
            "wildcard",
            "xxhash64(cell.segment, wildcard, value & ~wildcard) AS signature",
        )
    )


def _verify_candidates(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Compare paired fingerprint lists and return a spanning forest of the matches per batch."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [np.empty((2, 0), np.int64)]
            for bucket_pair in zip(batch["a"], batch["b"]):
                a, b = (members.values.to_numpy() for members in bucket_pair)
                distances = np.bitwise_count((a[:, None] ^ b).view(np.uint64))
                a_indices, b_indices = np.nonzero(distances <= max_distance)
                if len(a_indices):
                    forests.append(
                        _build_spanning_forest(
                            np.r_[a, b], np.stack([a_indices, len(a) + b_indices])
                        )
                    )
            endpoints = np.hstack(forests).ravel()
            roots, nodes = _build_spanning_forest(
                endpoints, np.arange(len(endpoints)).reshape(2, -1)
            )
            yield pa.record_batch({"a": roots, "b": nodes})

    limit_arrow_batch_size(candidates.sparkSession)
    return candidates.mapInArrow(verify_batches, "a bigint, b bigint")


def _build_spanning_forest(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the fewest edges with the same connectivity as `edges` (2 x n `values` indices)."""
    nodes, node_indices = np.unique(values, return_inverse=True)
    roots = nodes[label_components(len(nodes), node_indices[edges])]
    return np.stack([roots, nodes])[:, roots != nodes]
