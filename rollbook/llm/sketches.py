"""Document fingerprints as bottom-k sketches: the k smallest hashes of a text's word shingles.

The k smallest hashes across two sketches form the sketch of the union of their shingles, and are a
uniform sample of that union. Sketches can therefore be merged across chunks of a text or across a
group of texts, and the shared hashes in the sample estimate overlap. With fewer than k shingles,
all results are exact. Sketches that are compared or merged must use the same k. Everything runs in
the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.columns import bind_once, words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Long texts are sketched in chunks of this many shingles to bound the size of each sort.
_SHINGLES_PER_CHUNK = 2048


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the `k` smallest distinct shingle hashes of the full lower-cased `text`, ascending.

    A text shorter than `shingle_words` forms a single shingle. A null or blank text has an empty
    sketch.
    """

    def sketch_tokens(tokens: Column) -> Column:
        last_start = F.greatest(F.size(tokens) - (shingle_words - 1), F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start,
                F.least(chunk_start + (_SHINGLES_PER_CHUNK - 1), last_start),
            )
            hashes = F.transform(
                starts, lambda start: F.xxhash64(F.slice(tokens, start, shingle_words))
            )
            return merge(acc, hashes, k)

        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(tokens) > 0, F.aggregate(chunk_starts, _empty_sketch(), merge_chunk)
        )

    return _coalesce_empty(bind_once(words(F.lower(text)), sketch_tokens))


def merge(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union. A null sketch is treated as empty."""
    return F.slice(
        F.sort_array(F.array_union(_coalesce_empty(a), _coalesce_empty(b))), 1, k
    )


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the sketches in `column` into one per group of `keys`, including null keys.

    Each task emits only its `k` smallest hashes per group, so groups can be of any size. Empty
    input gives an empty result.
    """
    hashes = df.select(
        F.struct(*keys).alias("group"), F.explode_outer(column).alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    return (
        hashes.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        .select("group.*", F.col("hashes").alias(column))
    )


def estimate_jaccard(a: Column | str, b: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both sketches are empty."""
    intersection = F.array_intersect(_coalesce_empty(a), _coalesce_empty(b))
    return bind_once(
        merge(a, b, k),
        lambda sample: _overlap_ratio(sample, intersection, if_empty=F.lit(1.0)),
    )


def estimate_containment(
    a: Column | str, b: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles of `a` that are also in `b`; 1 if `a` is empty.

    Only hashes up to the k-th smallest of `b` can be tested for membership. If `a` has none in
    that range, e.g. when it is much shorter than `b`, there is no sample and the result is null.
    """
    a, b = _coalesce_empty(a), _coalesce_empty(b)

    def filter_up_to(threshold: Column) -> Column:
        return F.filter(a, lambda value: threshold.isNull() | (value <= threshold))

    if_empty = F.when(F.size(a) == 0, 1.0)
    return bind_once(
        bind_once(F.get(b, k - 1), filter_up_to),
        lambda sample: _overlap_ratio(sample, b, if_empty),
    )


def distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""

    def estimate_cardinality(min_hashes: Column) -> Column:
        hash_space_fraction = F.get(min_hashes, k - 1) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(k - 1), hash_space_fraction), F.size(min_hashes)
        )

    return bind_once(_coalesce_empty(hashes), estimate_cardinality)


def to_hex(hashes: Column | str) -> Column:
    """Serialize a sketch to a string with 16 lower-case hex digits per hash."""
    hex_hashes = F.transform(
        _coalesce_empty(hashes), lambda value: F.lpad(F.hex(value), 16, "0")
    )
    return F.lower(F.concat_ws("", hex_hashes))


def from_hex(text: Column | str) -> Column:
    """Parse a sketch serialized by `to_hex`."""
    hex_hashes = F.regexp_extract_all(text, F.lit(".{16}"), 0)
    return _coalesce_empty(
        F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("bigint"))
    )


def _overlap_ratio(sample: Column, members: Column, if_empty: Column) -> Column:
    match_count = F.size(F.array_intersect(sample, members))
    return F.coalesce(F.try_divide(match_count, F.size(sample)), if_empty)


def _empty_sketch() -> Column:
    return F.array().cast("array<bigint>")


def _coalesce_empty(hashes: Column | str) -> Column:
    return F.coalesce(hashes, _empty_sketch())
