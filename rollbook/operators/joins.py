"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.sizing import (
    cores,
    fills_all_cores,
    fits_broadcast,
    estimate_sort_partitions,
    get_parallelism,
)

_MAX_PARTITIONS = 1 << 24

# A Bloom filter has at most 2 ** _BLOCK_BITS blocks of _BLOCK_WORDS 64-bit words, which is 8 MB.
_BLOCK_BITS = 18
_BLOCK_WORDS = 4

# Groups with more rows than this are split across multiple partitions.
_ROWS_PER_GROUP = 1 << 19


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    Spark broadcasts a small lookup table automatically. For a large one, adaptive query execution
    splits the skewed keys, but only if the join has its own shuffle on both sides and the next
    operator does not rely on its output partitioning. Clearing the partitioning guarantees both.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(on), how)
    return _clear_partitioning(
        _clear_partitioning(df).join(_clear_partitioning(lookup_df), list(on), how)
    )


def grouped_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    group_col: str,
    source: DataFrame,
) -> DataFrame:
    """Run an inner `lookup_join` optimized for keys that repeat many times within a group.

    Shuffling by join key separates similar rows and compresses poorly. Instead, partition by
    `group_col` and replicate lookup rows to the partitions that need them. Oversized groups are
    split by join key. Group sizes come from the `source` of `df`, which is cheaper to read.
    """
    if fits_broadcast(lookup_df) or fits_broadcast(source):
        return lookup_join(df, lookup_df, on)
    num_partitions = max(cores(source), estimate_sort_partitions(source))
    sizes = source.groupBy(F.xxhash64(group_col).alias("group_digest")).count()
    skewed_groups = F.broadcast(
        sizes.filter(F.col("count") > _ROWS_PER_GROUP).toDF("group_digest", "crowd")
    )
    salt = F.pmod(F.xxhash64(*on), F.ceil(F.col("crowd") / _ROWS_PER_GROUP))
    partition_id = F.pmod(F.xxhash64("group_digest", salt), F.lit(num_partitions)).cast(
        "int"
    )
    with_sizes = df.withColumn("group_digest", F.xxhash64(group_col)).join(
        skewed_groups, "group_digest", "left"
    )
    partitioned = with_sizes.select(
        *df.columns, partition_id.alias("task_no")
    ).repartitionById(num_partitions, "task_no")
    # `partitioned` is read twice, and Spark reuses the exchange only if both branches use the same
    # columns. Make each column depend on a dummy count (always zero) that is kept or pruned with it.
    dummy_cols = {name: f"{name}_tie" for name in df.columns if name not in on}
    always_false = F.col("task_no") < 0
    dummy_counts = (
        F.count(F.when(always_false, F.col(name))).alias(dummy)
        for name, dummy in dummy_cols.items()
    )
    required_keys = (
        partitioned.groupBy(*on, "task_no").agg(*dummy_counts)
        if dummy_cols
        else partitioned.distinct()
    )
    replicated = lookup_join(required_keys, lookup_df, on).repartitionById(
        num_partitions, "task_no"
    )
    joined = partitioned.join(replicated.hint("shuffle_hash"), [*on, "task_no"])
    dependent_cols = {
        name: F.when(F.col(dummy) == 0, F.col(name))
        for name, dummy in dummy_cols.items()
    }
    return _clear_partitioning(
        joined.withColumns(dependent_cols).drop("task_no", *dummy_cols.values())
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may have a match in `lookup_df` and rows that definitely do not.

    A Bloom filter of the lookup keys is broadcast, so `df` is not shuffled. The filter size is
    capped, so the false positive rate rises beyond roughly ten million keys.
    """
    for name in on:
        # Equal values only produce the same hash if their data types match.
        if (key_type := dict(df.dtypes)[name]) != dict(lookup_df.dtypes)[name]:
            lookup_df = lookup_df.withColumn(name, F.col(name).try_cast(key_type))
    key_hash = F.xxhash64(*on)
    block = F.shiftrightunsigned("key_digest", 64 - _BLOCK_BITS)
    masks = {
        f"filter_word_{n}": F.expr(
            f"shiftleft(1L, int(shiftright(key_digest, {6 * n}) & 63))"
        )
        for n in range(_BLOCK_WORDS)
    }
    blocks = lookup_df.select(key_hash.alias("key_digest")).groupBy(
        block.alias("filter_block")
    )
    bloom_filter = F.broadcast(
        blocks.agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    bit_checks = (F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    might_contain = reduce(operator.and_, bit_checks, F.col("filter_block") == block)
    hashed = df.withColumn("key_digest", key_hash)
    return (
        hashed.join(bloom_filter, might_contain, "left_semi").drop("key_digest"),
        hashed.join(bloom_filter, might_contain, "left_anti").drop("key_digest"),
    )


def bloom_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `lookup_join` with a Bloom prefilter, for cases where most rows have no match.

    Nearly all unmatched rows skip the shuffle. `how` is 'inner', 'left', 'left_semi' or
    'left_anti'. Either side may be read twice.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, on, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, on)
    joined = lookup_join(candidates, lookup_df, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def bloom_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate a `df` with few duplicates, shuffling only a hash for nearly all unique rows."""
    if fits_broadcast(df):
        return df.distinct()
    candidates, unique_df = _split_duplicate_candidates(df)
    return unique_df.union(candidates.distinct())


def bloom_count_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate like `bloom_distinct` and add each row's occurrence count as `copies`."""
    row_count = F.count("*").alias("copies")
    if fits_broadcast(df):
        return df.groupBy(*df.columns).agg(row_count)
    candidates, unique_df = _split_duplicate_candidates(df)
    return unique_df.selectExpr("*", "1L AS copies").union(
        candidates.groupBy(*df.columns).agg(row_count)
    )


def join_to_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Inner-join `df` to the key columns of `lookup_df` when nearly all keys match exactly once.

    Distinct keys are compared first, so only rows whose key is missing or duplicated in
    `lookup_df` need the join. All other rows, on both sides, skip the shuffle. If given, `source`
    supplies the keys; it must contain every key in `df` and should be cheaper to read.
    """
    keys = lookup_df.select(*on)
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return lookup_join(df, keys, on).select(*df.columns)
    df = df.filter(reduce(operator.and_, map(F.isnotnull, on)))
    left_keys = (df if source is None else source).select(*on, F.lit(0).alias("copies"))
    counts = (
        left_keys.union(keys.selectExpr("*", "1"))
        .groupBy(*on)
        .agg(F.sum("copies").alias("copies"))
    )
    missing_or_duplicate_keys = counts.filter("copies != 1")
    candidates, matched_once = split_by_bloom_filter(df, missing_or_duplicate_keys, on)
    if keys.dtypes == df.select(*on).dtypes:
        # Equal keys of the same type pass the same filter, so no candidate row loses a match.
        keys, _ = split_by_bloom_filter(keys, missing_or_duplicate_keys, on)
    return _clear_partitioning(matched_once).unionByName(
        lookup_join(candidates, keys, on)
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, using salting to handle skew on both sides.

    Adaptive query execution detects skew from input sizes, so it misses keys with a large fan-out.
    `left` is salted by `spread_by`, and each `right` row is replicated only to the salts that occur
    for its key, so unskewed keys need little replication. Salting is skipped if the source tables
    of `right` are small; Spark broadcasts it if `right` itself also turns out to be small.
    """
    if fits_broadcast(right):
        partitioned = (
            left if fills_all_cores(left) else left.repartition(cores(left), *spread_by)
        )
        return partitioned.join(right, list(on))
    num_partitions = get_parallelism(left)
    salted = left.withColumn(
        "salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_partitions))
    )
    replicated = lookup_join(right, salted.select(*on, "salt").distinct(), on)
    return (
        salted.repartition(num_partitions, *on, "salt")
        .join(replicated, [*on, "salt"])
        .drop("salt")
    )


def _split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows that are definitely unique."""
    hashed = df.withColumn("row_digest", F.xxhash64(*df.columns))
    duplicate_hashes = hashed.groupBy("row_digest").count().filter("count > 1")
    candidates, unique_df = split_by_bloom_filter(
        hashed, duplicate_hashes, ["row_digest"]
    )
    return candidates.drop("row_digest"), _clear_partitioning(
        unique_df.drop("row_digest")
    )


def _clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning of `df` from the planner without moving any data."""
    return df.coalesce(_MAX_PARTITIONS)
